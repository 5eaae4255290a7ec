"""Training, sleep and fitness jobs per subject and across the population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseframe.functions import vocab
from pulseframe.operators import activity as act
from pulseframe.operators import daily as daily_ops
from pulseframe.operators import reports
from pulseframe.plans import sqlparts as S
from pulseframe.plans.summary import cleaned_inputs, cleaned_readings, cleaned_records, cleaned_workouts


def weekly_training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly training volume per subject: sessions, minutes, active days and activities."""
    return act.weekly_training_summary(cleaned_workouts(spark, tables_dir))


WEEKLY_TRAINING_SUMMARY_SQL = S.WITH + f"""
SELECT subject_id, {S.week_end('end_date')} AS WeekEndingDate, count(*) AS workouts,
       coalesce(sum(duration), 0)::BIGINT AS minutes,
       count(DISTINCT CASE WHEN duration > 0 THEN end_date END)::INTEGER AS active_days,
       list_sort(list_distinct(list(workout_activity_type))) AS activities
FROM clean_workouts WHERE end_date IS NOT NULL GROUP BY 1, 2
"""


def monthly_activity_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and sessions per subject, calendar month and activity."""
    return act.monthly_activity_minutes(cleaned_workouts(spark, tables_dir))


MONTHLY_ACTIVITY_MINUTES_SQL = S.WITH + """
, m AS (SELECT subject_id, date_trunc('month', end_date)::DATE AS month,
               CASE WHEN workout_activity_type = 'TraditionalStrengthTraining' THEN 'StrengthTraining'
                    ELSE workout_activity_type END AS workout_activity_type, duration
        FROM clean_workouts)
SELECT subject_id, month, workout_activity_type, count(*) AS workouts, coalesce(sum(duration), 0)::BIGINT AS minutes
FROM m WHERE month IS NOT NULL AND workout_activity_type IS NOT NULL GROUP BY ALL
"""


def exercise_next_night_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean next-night sleep on exercise days versus rest days, per subject."""
    health = daily_ops.health_record(*cleaned_inputs(spark, tables_dir, since=vocab.REPORT_START))
    return act.exercise_next_night_sleep(health)


EXERCISE_NEXT_NIGHT_SLEEP_SQL = S.WITH + S.HEALTH_RECORD_CTE + """
SELECT subject_id, Exercised, count(*) AS days, count(TotalSleepHoursNextNight) AS nights,
       avg(TotalSleepHoursNextNight) AS mean_next_night_hours
FROM health_record GROUP BY ALL
"""


def activity_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's longest run of consecutive days with exercise."""
    return act.activity_streaks(cleaned_workouts(spark, tables_dir))


ACTIVITY_STREAKS_SQL = S.WITH + """
, d AS (SELECT DISTINCT subject_id, end_date AS day FROM clean_workouts WHERE duration > 0 AND end_date IS NOT NULL),
g AS (SELECT subject_id, day, day - (row_number() OVER (PARTITION BY subject_id ORDER BY day))::INTEGER AS grp FROM d),
s AS (SELECT subject_id, grp, count(*)::INTEGER AS n, min(day) AS s, max(day) AS e FROM g GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY n DESC, s) AS rk,
             sum(n) OVER (PARTITION BY subject_id) AS total FROM s)
SELECT subject_id, n AS longest_streak_days, s AS streak_start, e AS streak_end, total::BIGINT AS active_days
FROM r WHERE rk = 1
"""


def rolling_7day_workout_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workout day's minutes and the trailing seven-day total per subject."""
    return act.rolling_7day_workout_minutes(cleaned_workouts(spark, tables_dir))


ROLLING_7DAY_WORKOUT_MINUTES_SQL = S.WITH + """
, d AS (SELECT subject_id, end_date AS day, coalesce(sum(duration), 0)::BIGINT AS minutes
        FROM clean_workouts WHERE end_date IS NOT NULL GROUP BY ALL)
SELECT subject_id, day, minutes,
       (sum(minutes) OVER (PARTITION BY subject_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))::BIGINT
         AS minutes_7d
FROM d
"""


def personal_bests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's longest run by distance and longest workout by time, with dates."""
    return act.personal_bests(cleaned_workouts(spark, tables_dir))


PERSONAL_BESTS_SQL = S.WITH + """
, runs AS (SELECT subject_id, distance_walking_running AS d, end_date AS day,
                  row_number() OVER (PARTITION BY subject_id ORDER BY distance_walking_running DESC, end_date NULLS LAST) AS rk
           FROM clean_workouts WHERE workout_activity_type = 'Running' AND distance_walking_running IS NOT NULL),
wk AS (SELECT subject_id, duration AS m, end_date AS day, workout_activity_type AS a,
              row_number() OVER (PARTITION BY subject_id ORDER BY duration DESC, end_date NULLS LAST,
                                 workout_activity_type NULLS LAST) AS rk
       FROM clean_workouts WHERE duration IS NOT NULL),
subj AS (SELECT DISTINCT subject_id FROM clean_workouts)
SELECT s.subject_id, r.d AS longest_run, r.day AS longest_run_day, w.m AS longest_workout_minutes,
       w.day AS longest_workout_day, w.a AS longest_workout_activity
FROM subj s LEFT JOIN runs r ON s.subject_id = r.subject_id AND r.rk = 1
LEFT JOIN wk w ON s.subject_id = w.subject_id AND w.rk = 1
"""


def vo2max_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VO2 max readings summarised per subject and month."""
    return act.vo2max_monthly(cleaned_readings(spark, tables_dir, [vocab.VO2_MAX]))


VO2MAX_MONTHLY_SQL = S.WITH + """
SELECT subject_id, date_trunc('month', end_date)::DATE AS month, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM readings WHERE type = 'VO2Max' AND value IS NOT NULL AND end_date IS NOT NULL GROUP BY 1, 2
"""


def workout_days_off_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workout days that the daily summary drops because no record ends on them."""
    return act.workout_days_off_spine(*cleaned_inputs(spark, tables_dir, since=vocab.REPORT_START))


WORKOUT_DAYS_OFF_SPINE_SQL = S.WITH + """
, rd AS (SELECT DISTINCT subject_id, end_date FROM clean_records WHERE end_date IS NOT NULL)
SELECT w.subject_id, w.end_date AS day, count(*) AS workouts, coalesce(sum(duration), 0)::BIGINT AS minutes,
       list_sort(list_distinct(list(workout_activity_type))) AS activities
FROM clean_workouts w
WHERE w.end_date >= DATE '2024-01-01'
  AND NOT EXISTS (SELECT 1 FROM rd WHERE rd.subject_id = w.subject_id AND rd.end_date = w.end_date)
GROUP BY 1, 2
"""


def next_night_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose next-night columns come from a later, non-adjacent record day."""
    return act.next_night_gaps(cleaned_records(spark, tables_dir, since=vocab.REPORT_START))


NEXT_NIGHT_GAPS_SQL = S.WITH + """
, d AS (SELECT DISTINCT subject_id, end_date AS EndDate FROM clean_records WHERE end_date >= DATE '2024-01-01'),
n AS (SELECT *, lead(EndDate) OVER (PARTITION BY subject_id ORDER BY EndDate) AS next_day FROM d)
SELECT subject_id, EndDate, next_day, (next_day - EndDate)::INTEGER AS gap_days FROM n WHERE next_day - EndDate > 1
"""


def population_weekly_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly distribution of nightly total sleep across all subjects together."""
    return act.population_weekly_sleep(cleaned_records(spark, tables_dir, since=vocab.WEEKLY_REPORT_AFTER))


_ALL_NIGHTS = f""", pn0 AS (
  SELECT subject_id, end_date AS EndDate, {S.SLEEP_AGGS}
  FROM clean_records WHERE end_date IS NOT NULL GROUP BY ALL),
pn AS (SELECT subject_id, {S.week_end('EndDate')} AS WeekEndingDate,
              CoreSleepHours + DeepSleepHours + REMSleepHours AS t FROM pn0)
"""

POPULATION_WEEKLY_SLEEP_SQL = S.WITH + _ALL_NIGHTS + """
SELECT WeekEndingDate, count(DISTINCT subject_id) AS subjects, count(t) AS nights, min(t) AS Min,
       quantile_cont(t, 0.25) AS Q1, quantile_cont(t, 0.5) AS Median, quantile_cont(t, 0.75) AS Q3, max(t) AS Max
FROM pn WHERE WeekEndingDate > DATE '2024-11-17' GROUP BY WeekEndingDate
"""


def population_regimen_boxplots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength-minute distribution before and after the regimen change, pooled over subjects."""
    return act.population_regimen_boxplots(*cleaned_inputs(spark, tables_dir, since=vocab.REPORT_START))


POPULATION_REGIMEN_BOXPLOTS_SQL = S.WITH + S.HEALTH_RECORD_CTE + """
, r AS (SELECT subject_id, CASE WHEN EndDate < DATE '2024-12-31' THEN 'A' ELSE 'B' END AS Regimen,
               StrengthTrainingMinutes::DOUBLE AS m
        FROM health_record WHERE StrengthTrainingMinutes > 0)
SELECT Regimen, count(DISTINCT subject_id) AS subjects, count(*) AS days, min(m) AS Min,
       quantile_cont(m, 0.25) AS Q1, quantile_cont(m, 0.5) AS Median, quantile_cont(m, 0.75) AS Q3, max(m) AS Max
FROM r GROUP BY Regimen
"""


def population_weekly_sleep_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate weekly quartiles of nightly total sleep across all subjects."""
    return act.population_weekly_sleep_approx(cleaned_records(spark, tables_dir, since=vocab.WEEKLY_REPORT_AFTER))


def workout_minutes_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of workout length per activity across all subjects."""
    return act.workout_minutes_quantiles_approx(cleaned_workouts(spark, tables_dir))


def next_night_sleep_correlates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which daily habits go with better sleep: their correlation with the next night's total, per subject."""
    return reports.next_night_sleep_correlates(
        daily_ops.health_record(*cleaned_inputs(spark, tables_dir, since=vocab.REPORT_START)))


NEXT_NIGHT_SLEEP_CORRELATES_SQL = S.WITH + S.HEALTH_RECORD_CTE + f"""
, followed AS (
  SELECT *, lead(EndDate) OVER (PARTITION BY subject_id ORDER BY EndDate) AS following FROM health_record),
pairs AS (
  SELECT subject_id, TotalSleepHoursNextNight AS sleep,
         unnest([{', '.join(f"{{'measure': '{h}', 'x': {h}::DOUBLE}}" for h in reports.HABITS)}], recursive := true)
  FROM followed WHERE following = EndDate + 1)
SELECT subject_id, measure, count(*) AS days,
       CASE WHEN stddev_pop(x) > 0 AND stddev_pop(sleep) > 0
            THEN covar_pop(x, sleep) / (stddev_pop(x) * stddev_pop(sleep)) END AS correlation
FROM pairs WHERE x IS NOT NULL AND sleep IS NOT NULL GROUP BY ALL
"""
