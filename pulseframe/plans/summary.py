"""Jobs over each subject's current export: cleaned tables, daily parts and the reports.

Every job takes the folder holding the landing tables and returns a lazy
DataFrame; nothing is collected. The four small reports and the unreadable rows
are written to tables first. Each has a DuckDB statement beside it that
states the same result over the same tables, used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulseframe.functions import vocab
from pulseframe.operators import clean as clean_ops
from pulseframe.operators import daily as daily_ops
from pulseframe.operators import inventory
from pulseframe.operators import reports as report_ops
from pulseframe.plans import refresh
from pulseframe.plans import sqlparts as S
from pulseframe.session import run_folder
from pulseframe.sinks import versions
from pulseframe.sources import tables


def cleaned_records(spark: SparkSession, tables_dir: str, archives: DataFrame | None = None,
                    since: dt.date | None = None, kinds=None) -> DataFrame:
    """Cleaned top-level records of the current exports.

    ``archives``: a sized current-archive list to share; ``since``: the first
    day the caller reports, pushed to the Parquet reader as a bound on the raw
    end-time text; ``kinds``: the record kinds the caller reads, pushed as a
    type-suffix test.
    """
    return clean_ops.clean_records(tables.current_records(spark, tables_dir, archives=archives, since=since,
                                                          kinds=kinds))


def cleaned_readings(spark: SparkSession, tables_dir: str, kinds, since: dt.date | None = None) -> DataFrame:
    """Cleaned records of numeric ``kinds``, in which a sleep-stage token is text like any other.

    Such a reading has no number and keeps its own date, as it is no sleep row.
    """
    return clean_ops.clean_records(tables.current_records(spark, tables_dir, since=since, kinds=kinds),
                                   sleep_values=())


def cleaned_workouts(spark: SparkSession, tables_dir: str, archives: DataFrame | None = None,
                     since: dt.date | None = None) -> DataFrame:
    """Cleaned workouts of the current exports (arguments as for records)."""
    return clean_ops.clean_workouts(tables.current_workouts(spark, tables_dir, archives=archives, since=since))


def cleaned_inputs(spark: SparkSession, tables_dir: str,
                   since: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned records and workouts sharing one size-checked current-archive list."""
    archives = tables.current_archives(spark, tables_dir)
    return (cleaned_records(spark, tables_dir, archives, since),
            cleaned_workouts(spark, tables_dir, archives, since))


# ------------------------------------------------------------------ cleaning

def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, sleep-adjusted measurements from every subject's current export.

    Rows with unreadable times or unknown tokens are also written, with the
    reason, to a quarantine table in a fresh folder under the shared work root.
    """
    archives = tables.current_archives(spark, tables_dir)
    unreadable = inventory.record_quarantine(tables.current_records(spark, tables_dir, archives=archives))
    versions.write_next(spark, run_folder(spark, "unreadable_records"), {None: unreadable})
    return cleaned_records(spark, tables_dir, archives)


CLEAN_RECORDS_SQL = S.WITH + """
SELECT subject_id, export_id, type, unit, value, start_datetime, end_datetime,
       time_elapsed, start_date, end_date, value2
FROM clean_records
"""


def clean_workouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat, typed, rounded workouts from every subject's current export."""
    return cleaned_workouts(spark, tables_dir)


CLEAN_WORKOUTS_SQL = S.WITH + """
SELECT subject_id, export_id, workout_activity_type, duration, duration_unit, start_datetime,
       end_datetime, distance_walking_running, distance_walking_running_unit,
       elevation_ascended, elevation_ascended_unit, start_date, end_date
FROM clean_workouts
"""

# ------------------------------------------------------------- daily parts

def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's observed record days from the report start, with weekday and week end."""
    return daily_ops.date_spine(cleaned_records(spark, tables_dir, since=vocab.REPORT_START))


DATE_SPINE_SQL = S.WITH + f"""
SELECT DISTINCT subject_id, end_date AS EndDate, dayname(end_date) AS Weekday,
       {S.week_end('end_date')} AS WeekEndingDate
FROM clean_records WHERE end_date >= DATE '2024-01-01'
"""


def next_night_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core, deep and REM sleep hours per subject and day, with the next observed night's."""
    return daily_ops.next_night_sleep(cleaned_records(spark, tables_dir, since=vocab.REPORT_START))


NEXT_NIGHT_SLEEP_SQL = S.WITH + S.NIGHTS + """
SELECT subject_id, EndDate, CoreSleepHours, DeepSleepHours, REMSleepHours, TotalSleepHours,
       lead(CoreSleepHours) OVER w AS CoreSleepHoursNextNight,
       lead(DeepSleepHours) OVER w AS DeepSleepHoursNextNight,
       lead(REMSleepHours) OVER w AS REMSleepHoursNextNight,
       lead(TotalSleepHours) OVER w AS TotalSleepHoursNextNight
FROM nights
WINDOW w AS (PARTITION BY subject_id ORDER BY EndDate)
"""


def daily_resting_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sum of resting heart-rate readings per subject, with the number of readings."""
    return daily_ops.daily_resting_heart_rate(cleaned_readings(spark, tables_dir, [vocab.RESTING_HEART_RATE],
                                                               vocab.REPORT_START))


DAILY_RESTING_HEART_RATE_SQL = S.WITH + """
SELECT subject_id, end_date AS EndDate,
       sum(coalesce(value, 0)::DECIMAL(28,9))::DOUBLE AS AvgRestingHeartRateBPM,
       count(*) AS readings
FROM readings
WHERE type = 'RestingHeartRate' AND end_date >= DATE '2024-01-01'
GROUP BY ALL
"""


def daily_calories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, basal and total energy burned per subject and day."""
    return daily_ops.daily_calories(cleaned_readings(spark, tables_dir, [vocab.ACTIVE_ENERGY, vocab.BASAL_ENERGY],
                                                     vocab.REPORT_START))


DAILY_CALORIES_SQL = S.WITH + """
, d AS (
  SELECT subject_id, end_date AS EndDate,
    round_even(sum(CASE WHEN type = 'ActiveEnergyBurned' THEN coalesce(value, 0)::DECIMAL(28,9) END), 0)::DOUBLE AS ActiveCaloriesBurned,
    round_even(sum(CASE WHEN type = 'BasalEnergyBurned' THEN coalesce(value, 0)::DECIMAL(28,9) END), 0)::DOUBLE AS BasalCaloriesBurned
  FROM readings
  WHERE type IN ('ActiveEnergyBurned', 'BasalEnergyBurned') AND end_date >= DATE '2024-01-01'
  GROUP BY ALL)
SELECT *, ActiveCaloriesBurned + BasalCaloriesBurned AS TotalCaloriesBurned FROM d
"""


def daily_workout_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of the four tracked activities per subject and workout day, total and flags."""
    return daily_ops.daily_workout_minutes(cleaned_workouts(spark, tables_dir))


DAILY_WORKOUT_MINUTES_SQL = S.WITH + S.WORKOUT_DAYS + """
SELECT *, (StrengthTrainingMinutes > 0)::BIGINT AS StrengthTrained, (RunningMinutes > 0)::BIGINT AS Ran,
       (HIITMinutes > 0)::BIGINT AS HIITTrained, (CoreTrainingMinutes > 0)::BIGINT AS CoreTrained,
       (TotalWorkoutMinutes > 0)::BIGINT AS Exercised
FROM wdays
"""


def daily_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles run and metres climbed per subject and run day."""
    return daily_ops.daily_running_totals(cleaned_workouts(spark, tables_dir))


DAILY_RUNNING_TOTALS_SQL = S.WITH + """
SELECT subject_id, end_date AS EndDate,
       coalesce(sum(distance_walking_running::DECIMAL(28,9))::DOUBLE, 0.0) AS RunningMiles,
       coalesce(sum(elevation_ascended::DECIMAL(28,9))::DOUBLE, 0.0) AS RunningMetersAscended
FROM clean_workouts WHERE workout_activity_type = 'Running' AND end_date IS NOT NULL
GROUP BY ALL
"""

# ---------------------------------------------------------------- reports

def _replaced(name: str, report: DataFrame) -> DataFrame:
    """Replace a report's table, in a fresh folder under the shared work root, and read it back."""
    return refresh.replace_report(report, name, run_folder(report.sparkSession, name))


def health_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 27-column daily summary per subject (the flagship report)."""
    return daily_ops.health_record(*cleaned_inputs(spark, tables_dir, since=vocab.REPORT_START))


HEALTH_RECORD_SQL = S.WITH + S.HEALTH_RECORD_CTE + "SELECT * FROM health_record\n"


def workouts_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workout minutes per subject, day and activity, for every activity and date."""
    return _replaced("workouts_grouped", report_ops.workouts_grouped(cleaned_workouts(spark, tables_dir)))


WORKOUTS_GROUPED_SQL = S.WITH + """
SELECT subject_id, end_date,
       CASE WHEN workout_activity_type = 'TraditionalStrengthTraining' THEN 'StrengthTraining'
            ELSE workout_activity_type END AS workout_activity_type,
       coalesce(sum(duration), 0)::BIGINT AS duration
FROM clean_workouts WHERE end_date IS NOT NULL AND workout_activity_type IS NOT NULL
GROUP BY ALL
"""


def vo2max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every VO2 max reading of each subject's current export."""
    return _replaced("vo2max", report_ops.vo2max(cleaned_readings(spark, tables_dir, [vocab.VO2_MAX])))


VO2MAX_SQL = S.WITH + "SELECT subject_id, end_date, value FROM readings WHERE type = 'VO2Max'\n"


def sleep_boxplots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly distribution of each subject's nightly total sleep hours."""
    return _replaced("sleep_boxplots", report_ops.sleep_boxplots(
        cleaned_records(spark, tables_dir, since=vocab.WEEKLY_REPORT_AFTER)))


SLEEP_BOXPLOTS_SQL = S.WITH + S.NIGHTS + f"""
SELECT subject_id, {S.week_end('EndDate')} AS WeekEndingDate,
       min(TotalSleepHours) AS Min, quantile_cont(TotalSleepHours, 0.25) AS Q1,
       quantile_cont(TotalSleepHours, 0.5) AS Median, quantile_cont(TotalSleepHours, 0.75) AS Q3,
       max(TotalSleepHours) AS Max
FROM nights
GROUP BY 1, 2 HAVING WeekEndingDate > DATE '2024-11-17'
"""


def regimen_boxplots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of daily strength minutes before and after the regimen change, per subject."""
    return _replaced("regimen_boxplots", report_ops.regimen_boxplots(
        *cleaned_inputs(spark, tables_dir, since=vocab.REPORT_START)))


REGIMEN_BOXPLOTS_SQL = S.WITH + S.HEALTH_RECORD_CTE + """
, r AS (SELECT subject_id, CASE WHEN EndDate < DATE '2024-12-31' THEN 'A' ELSE 'B' END AS Regimen,
               StrengthTrainingMinutes::DOUBLE AS m
        FROM health_record WHERE StrengthTrainingMinutes > 0)
SELECT subject_id, min(m) AS Min, quantile_cont(m, 0.25) AS Q1, quantile_cont(m, 0.5) AS Median,
       quantile_cont(m, 0.75) AS Q3, max(m) AS Max, Regimen
FROM r GROUP BY subject_id, Regimen
"""
