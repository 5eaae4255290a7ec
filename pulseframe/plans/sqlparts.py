"""Shared DuckDB SQL fragments for the reference statements beside each job.

The statements run in DuckDB over the landing tables registered as views
``exports``, ``raw_records`` and ``raw_workouts``. They restate each job's
result independently of the Spark code, so tests can compare the two.
"""

from __future__ import annotations

TIME_RE = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}'"
NUM_RE = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
DOC = "'apple_health_export/export.xml'"
SLEEP_LIST = ("'HKCategoryValueSleepAnalysisInBed', 'HKCategoryValueSleepAnalysisAsleepCore', "
              "'HKCategoryValueSleepAnalysisAsleepDeep', 'HKCategoryValueSleepAnalysisAwake', "
              "'HKCategoryValueSleepAnalysisAsleepREM', 'HKCategoryValueSleepAnalysisAsleepUnspecified'")
KNOWN_TOKENS = SLEEP_LIST + (
    ", 'HKCategoryValueNotApplicable', 'HKCategoryValueHeadphoneAudioExposureEventSevenDayLimit', "
    "'HKCategoryValueEnvironmentalAudioExposureEventMomentaryLimit', 'HKCategoryValueAppleStandHourIdle', "
    "'HKCategoryValueAppleStandHourStood'")


def inst(x: str) -> str:
    """Instant of a time text, null unless it has the exact shape."""
    return (f"(CASE WHEN regexp_full_match({x}, {TIME_RE}) "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S %z') END)")


def local(x: str) -> str:
    """Local wall time of a time text, null exactly when the instant is."""
    return f"(CASE WHEN {inst(x)} IS NOT NULL THEN try_strptime(substr({x}, 1, 19), '%Y-%m-%d %H:%M:%S') END)"


def secs(x: str) -> str:
    return f"epoch({inst(x)})::BIGINT"


def num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {NUM_RE}) THEN TRY_CAST({x} AS DOUBLE) END)"


def is_num(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, {NUM_RE}), false)"


def r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


def week_end(d: str) -> str:
    return f"({d} + (7 - isodow({d}))::INTEGER)"


def has_doc(m: str = "members") -> str:
    return f"coalesce(list_contains({m}, {DOC}), false)"


NEWEST = f"""newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {has_doc()} AS has_document,
           row_number() OVER (PARTITION BY subject_id ORDER BY modification_time DESC, path DESC) AS rn
    FROM exports) WHERE rn = 1)"""

CURRENT = """current_exports AS (SELECT export_id, subject_id FROM newest WHERE has_document)"""

CUR_RECORDS = """cur_records AS (
  SELECT * FROM raw_records WHERE parent_tag IS NULL AND export_id IN (SELECT export_id FROM current_exports))"""

CUR_WORKOUTS = """cur_workouts AS (
  SELECT * FROM raw_workouts WHERE export_id IN (SELECT export_id FROM current_exports))"""


def clean_records_cte(source: str = "cur_records", name: str = "clean_records",
                      sleep: str = f"coalesce(value IN ({SLEEP_LIST}), false)") -> str:
    shift = f"(CASE WHEN {sleep} THEN INTERVAL 4 HOUR ELSE INTERVAL 0 HOUR END)"
    return f"""{name} AS (
  SELECT subject_id, export_id, substr(type, 25) AS type,
         CASE WHEN {sleep} THEN 's' ELSE unit END AS unit,
         CASE WHEN {sleep} THEN ((({secs('end_date')} - {secs('start_date')}) % 86400) + 86400) % 86400
              ELSE {num('value')} END::DOUBLE AS value,
         {local('start_date')} + {shift} AS start_datetime,
         {local('end_date')} + {shift} AS end_datetime,
         {inst('end_date')} - {inst('start_date')} AS time_elapsed,
         ({local('start_date')} + {shift})::DATE AS start_date,
         ({local('end_date')} + {shift})::DATE AS end_date,
         value AS value2
  FROM {source})"""


def clean_workouts_cte(source: str = "cur_workouts", name: str = "clean_workouts") -> str:
    dist = "list_filter(statistics, lambda s: s.type = 'HKQuantityTypeIdentifierDistanceWalkingRunning')[-1]"
    elev = "list_filter(metadata, lambda m: m.key = 'HKElevationAscended')[-1].value"
    head = f"split_part({elev}, ' ', 1)"
    unit = f"(CASE WHEN strpos({elev}, ' ') > 0 THEN substr({elev}, strpos({elev}, ' ') + 1) END)"
    return f"""{name} AS (
  SELECT subject_id, export_id, substr(workout_activity_type, 22) AS workout_activity_type,
         round_even({num('duration')}, 0)::BIGINT AS duration, duration_unit,
         {local('start_date')} AS start_datetime, {local('end_date')} AS end_datetime,
         {r1(num(dist + '.sum'))} AS distance_walking_running,
         ({dist}).unit AS distance_walking_running_unit,
         {r1(f"coalesce({r1(num(head))}, 0) / 100")} AS elevation_ascended,
         CASE WHEN {unit} = 'cm' THEN 'm' ELSE {unit} END AS elevation_ascended_unit,
         {local('start_date')}::DATE AS start_date, {local('end_date')}::DATE AS end_date
  FROM {source})"""


WITH = ("WITH " + ",\n".join([NEWEST, CURRENT, CUR_RECORDS, CUR_WORKOUTS,
                               clean_records_cte(), clean_records_cte(name="readings", sleep="false"),
                               clean_workouts_cte()]) + "\n")


def _stage(token: str) -> str:
    return (f"{r1(f'sum(CASE WHEN value2 = {token!r} THEN coalesce(value, 0)::BIGINT END) / 3600')}")


SLEEP_AGGS = (f"{_stage('HKCategoryValueSleepAnalysisAsleepCore')} AS CoreSleepHours, "
              f"{_stage('HKCategoryValueSleepAnalysisAsleepDeep')} AS DeepSleepHours, "
              f"{_stage('HKCategoryValueSleepAnalysisAsleepREM')} AS REMSleepHours")

NIGHTS = f""", nights0 AS (
  SELECT subject_id, end_date AS EndDate, {SLEEP_AGGS}
  FROM clean_records WHERE end_date >= DATE '2024-01-01' GROUP BY ALL),
nights AS (SELECT *, CoreSleepHours + DeepSleepHours + REMSleepHours AS TotalSleepHours FROM nights0)
"""

_TRACKED = (("TraditionalStrengthTraining", "StrengthTrainingMinutes"), ("Running", "RunningMinutes"),
            ("HighIntensityIntervalTraining", "HIITMinutes"), ("CoreTraining", "CoreTrainingMinutes"))
_MINUTES = ", ".join(
    f"coalesce(sum(CASE WHEN workout_activity_type = '{a}' THEN duration END), 0)::BIGINT AS {m}"
    for a, m in _TRACKED)

WORKOUT_DAYS = f""", wdays0 AS (
  SELECT subject_id, end_date AS EndDate, {_MINUTES}
  FROM clean_workouts WHERE end_date IS NOT NULL GROUP BY ALL),
wdays AS (SELECT *, StrengthTrainingMinutes + RunningMinutes + HIITMinutes + CoreTrainingMinutes
                    AS TotalWorkoutMinutes FROM wdays0)
"""


def _kind_sum(kind: str) -> str:
    return f"sum(CASE WHEN type = '{kind}' THEN coalesce(value, 0)::DECIMAL(28,9) END)"


HEALTH_RECORD_CTE = f""", hr_rec AS (
  SELECT subject_id, end_date AS EndDate, {SLEEP_AGGS},
         {_kind_sum('RestingHeartRate')}::DOUBLE AS AvgRestingHeartRateBPM,
         round_even({_kind_sum('ActiveEnergyBurned')}, 0)::DOUBLE AS ActiveCaloriesBurned,
         round_even({_kind_sum('BasalEnergyBurned')}, 0)::DOUBLE AS BasalCaloriesBurned
  FROM clean_records WHERE end_date >= DATE '2024-01-01' GROUP BY ALL),
hr_wk AS (
  SELECT subject_id, end_date AS EndDate, {_MINUTES},
         sum(CASE WHEN workout_activity_type = 'Running' THEN distance_walking_running::DECIMAL(28,9) END)::DOUBLE AS miles,
         sum(CASE WHEN workout_activity_type = 'Running' THEN elevation_ascended::DECIMAL(28,9) END)::DOUBLE AS climb
  FROM clean_workouts WHERE end_date >= DATE '2024-01-01' GROUP BY ALL),
hr1 AS (
  SELECT r.subject_id, r.EndDate, dayname(r.EndDate) AS Weekday,
         CoreSleepHours, DeepSleepHours, REMSleepHours,
         CoreSleepHours + DeepSleepHours + REMSleepHours AS TotalSleepHours,
         AvgRestingHeartRateBPM, ActiveCaloriesBurned, BasalCaloriesBurned,
         ActiveCaloriesBurned + BasalCaloriesBurned AS TotalCaloriesBurned,
         coalesce(StrengthTrainingMinutes, 0) AS StrengthTrainingMinutes,
         coalesce(RunningMinutes, 0) AS RunningMinutes,
         coalesce(miles, 0.0) AS RunningMiles, coalesce(climb, 0.0) AS RunningMetersAscended,
         coalesce(HIITMinutes, 0) AS HIITMinutes, coalesce(CoreTrainingMinutes, 0) AS CoreTrainingMinutes
  FROM hr_rec r LEFT JOIN hr_wk w ON r.subject_id = w.subject_id AND r.EndDate = w.EndDate),
health_record AS (
  SELECT subject_id, EndDate, Weekday, CoreSleepHours, DeepSleepHours, REMSleepHours, TotalSleepHours,
         lead(CoreSleepHours) OVER w AS CoreSleepHoursNextNight,
         lead(DeepSleepHours) OVER w AS DeepSleepHoursNextNight,
         lead(REMSleepHours) OVER w AS REMSleepHoursNextNight,
         lead(TotalSleepHours) OVER w AS TotalSleepHoursNextNight,
         AvgRestingHeartRateBPM, ActiveCaloriesBurned, BasalCaloriesBurned, TotalCaloriesBurned,
         StrengthTrainingMinutes, RunningMinutes, RunningMiles, RunningMetersAscended, HIITMinutes,
         CoreTrainingMinutes,
         StrengthTrainingMinutes + RunningMinutes + HIITMinutes + CoreTrainingMinutes AS TotalWorkoutMinutes,
         {week_end('EndDate')} AS WeekEndingDate,
         (StrengthTrainingMinutes > 0)::BIGINT AS StrengthTrained, (RunningMinutes > 0)::BIGINT AS Ran,
         (HIITMinutes > 0)::BIGINT AS HIITTrained, (CoreTrainingMinutes > 0)::BIGINT AS CoreTrained,
         (StrengthTrainingMinutes + RunningMinutes + HIITMinutes + CoreTrainingMinutes > 0)::BIGINT AS Exercised
  FROM hr1 WINDOW w AS (PARTITION BY subject_id ORDER BY EndDate))
"""
