"""Heart-rate jobs over each subject's current export."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators import clean as clean_ops
from pulseframe.operators import rollups, vitals
from pulseframe.plans import sqlparts as S
from pulseframe.plans.summary import cleaned_readings
from pulseframe.session import run_folder
from pulseframe.sources import tables


def daily_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-rate samples per subject and day from the report start: count, min, mean, max."""
    return vitals.daily_heart_rate(cleaned_readings(spark, tables_dir, [vitals.HEART_RATE], vocab.REPORT_START))


DAILY_HEART_RATE_SQL = S.WITH + """
SELECT subject_id, end_date AS day, count(*) AS samples, min(value) AS min_bpm, avg(value) AS mean_bpm,
       max(value) AS max_bpm
FROM readings
WHERE type = 'HeartRate' AND value IS NOT NULL AND end_date >= DATE '2024-01-01'
GROUP BY subject_id, end_date
"""


def weekly_hrv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-rate variability per subject and week: readings, min, median and max SDNN."""
    return vitals.weekly_hrv(cleaned_readings(spark, tables_dir, [vitals.HRV], vocab.REPORT_START))


WEEKLY_HRV_SQL = S.WITH + f"""
SELECT subject_id, {S.week_end('end_date')} AS WeekEndingDate, count(*) AS readings, min(value) AS min_ms,
       quantile_cont(value, 0.5) AS median_ms, max(value) AS max_ms
FROM readings
WHERE type = 'HeartRateVariabilitySDNN' AND value IS NOT NULL AND end_date >= DATE '2024-01-01'
GROUP BY 1, 2
"""


def workout_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workout heart rate per subject, month and activity."""
    return vitals.workout_heart_rate(tables.current_workouts(spark, tables_dir))


WORKOUT_HEART_RATE_SQL = S.WITH + f"""
, h AS (
  SELECT subject_id, date_trunc('month', {S.local('end_date')}::DATE)::DATE AS month,
         CASE WHEN substr(workout_activity_type, 22) = 'TraditionalStrengthTraining' THEN 'StrengthTraining'
              ELSE substr(workout_activity_type, 22) END AS activity,
         list_filter(statistics, lambda s: s.type = 'HKQuantityTypeIdentifierHeartRate')[-1] AS st
  FROM cur_workouts),
v AS (SELECT subject_id, month, activity, {S.num('st.average')} AS a, {S.num('st.maximum')} AS m FROM h)
SELECT subject_id, month, activity, count(*) AS workouts, avg(a) AS mean_avg_bpm, max(m) AS max_bpm
FROM v WHERE month IS NOT NULL AND activity IS NOT NULL AND (a IS NOT NULL OR m IS NOT NULL)
GROUP BY 1, 2, 3
"""


def sleep_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights as sessions of consecutive sleep segments (60-minute gap), with time asleep and efficiency."""
    return vitals.sleep_sessions(tables.current_records(spark, tables_dir))


SLEEP_SESSIONS_SQL = S.WITH + f"""
, seg AS (
  SELECT DISTINCT subject_id, {S.secs('start_date')} AS s, {S.secs('end_date')} AS e,
         {S.local('start_date')} AS s_local, {S.local('end_date')} AS e_local, value
  FROM cur_records WHERE coalesce(value IN ({S.SLEEP_LIST}), false)),
seg2 AS (
  SELECT *, (e_local + INTERVAL 4 HOUR)::DATE AS night,
         CASE WHEN value LIKE '%Asleep%' THEN e END AS asleep_end,
         CASE WHEN value = 'HKCategoryValueSleepAnalysisAwake' THEN e END AS awake_end
  FROM seg WHERE s IS NOT NULL AND e IS NOT NULL),
m AS (
  SELECT *, CASE WHEN coalesce(s - max(e) OVER earlier > 3600, true) THEN 1 ELSE 0 END AS o,
         coalesce(greatest(asleep_end - greatest(s, coalesce(max(asleep_end) OVER earlier, s)), 0), 0) AS a,
         coalesce(greatest(awake_end - greatest(s, coalesce(max(awake_end) OVER earlier, s)), 0), 0) AS w
  FROM seg2 WINDOW earlier AS (PARTITION BY subject_id, night ORDER BY s, e, value
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
n AS (SELECT *, sum(o) OVER (PARTITION BY subject_id, night ORDER BY s, e, value
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM m),
g AS (
  SELECT subject_id, night, session, min(s) AS s0, max(e) AS e0, arg_min(s_local, s) AS session_start,
         arg_max(e_local, e) AS session_end, count(*) AS segments, sum(a)::DOUBLE AS a, sum(w)::DOUBLE AS w
  FROM n GROUP BY subject_id, night, session)
SELECT subject_id, night, session_start, session_end, segments,
       (e0 - s0)::DOUBLE / 60 AS span_minutes, a / 60 AS asleep_minutes, w / 60 AS awake_minutes,
       CASE WHEN e0 - s0 > 0 THEN a / (e0 - s0)::DOUBLE END AS efficiency
FROM g
"""


def daily_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Systolic and diastolic blood pressure per subject and day from the report start.

    Reads the records of blood-pressure cuffs, which land in a table of their own, with all others.
    """
    raw = tables.current_records(spark, tables_dir, since=vocab.REPORT_START, names=("raw_records", "cuff_records"),
                                 kinds=[vitals.SYSTOLIC, vitals.DIASTOLIC])
    texts = raw.select("*", raw["start_date"].alias("start_text"), raw["end_date"].alias("end_text"))
    return vitals.daily_blood_pressure(clean_ops.clean_records(texts, sleep_values=(), keep=[
        "start_text", "end_text", "source_name"]))


DAILY_BLOOD_PRESSURE_SQL = S.WITH + f"""
, bp AS (
  SELECT r.subject_id, r.export_id, r.source_name, r.start_date AS st, r.end_date AS et,
         ({S.local('r.end_date')})::DATE AS day, substr(r.type, 25) AS kind, {S.num('r.value')} AS v
  FROM (SELECT * FROM cur_records UNION ALL BY NAME
        SELECT * FROM cuff_records WHERE parent_tag IS NULL AND export_id IN (SELECT export_id FROM current_exports)) r
  WHERE substr(r.type, 25) IN ('BloodPressureSystolic', 'BloodPressureDiastolic')),
k AS (
  SELECT subject_id, export_id, source_name, st, et, day,
         avg(CASE WHEN kind = 'BloodPressureSystolic' THEN v END) AS s,
         avg(CASE WHEN kind = 'BloodPressureDiastolic' THEN v END) AS d, count(*) AS n
  FROM bp WHERE v IS NOT NULL AND day >= DATE '2024-01-01'
  GROUP BY subject_id, export_id, source_name, st, et, day)
SELECT subject_id, day, count(*) FILTER (WHERE s IS NOT NULL AND d IS NOT NULL) AS readings,
       avg(s) AS mean_systolic, avg(d) AS mean_diastolic, max(s) AS max_systolic, max(d) AS max_diastolic,
       coalesce(sum(CASE WHEN s IS NULL OR d IS NULL THEN n END), 0)::BIGINT AS unpaired_records
FROM k GROUP BY subject_id, day
"""


def heart_rate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per subject and day in each heart-rate zone."""
    return vitals.heart_rate_zones(tables.current_records(spark, tables_dir, kinds=[vitals.HEART_RATE]))


HEART_RATE_ZONES_SQL = S.WITH + f"""
, samples AS (
  SELECT subject_id, {S.secs('end_date')} AS t, max({S.num('value')}) AS bpm, max({S.local('end_date')}::DATE) AS day
  FROM cur_records
  WHERE substr(type, 25) = 'HeartRate' AND {S.num('value')} IS NOT NULL AND {S.inst('end_date')} IS NOT NULL
  GROUP BY 1, 2),
lasting AS (
  SELECT *, least(coalesce(lead(t) OVER (PARTITION BY subject_id ORDER BY t) - t, 600), 600) AS seconds FROM samples)
SELECT subject_id, day,
       CASE WHEN bpm < 100 THEN 1 WHEN bpm < 120 THEN 2 WHEN bpm < 140 THEN 3 WHEN bpm < 160 THEN 4 ELSE 5 END AS zone,
       sum(seconds) / 60.0 AS minutes
FROM lasting GROUP BY ALL
"""


def vitals_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which resting heart rate or its variability leaves the subject's own recent range."""
    kinds = [vocab.RESTING_HEART_RATE, vitals.HRV]
    return vitals.vitals_baseline(tables.current_records(spark, tables_dir, kinds=kinds), kinds)


VITALS_BASELINE_SQL = S.WITH + f"""
, days AS (
  SELECT subject_id, substr(type, 25) AS kind, {S.local('end_date')}::DATE AS day,
         sum({S.num('value')}::DECIMAL(38,14))::DOUBLE / count(*) AS value
  FROM cur_records
  WHERE substr(type, 25) IN ('RestingHeartRate', 'HeartRateVariabilitySDNN') AND {S.num('value')} IS NOT NULL
    AND {S.inst('end_date')} IS NOT NULL
  GROUP BY 1, 2, 3),
based AS (
  SELECT *, count(*) OVER w AS n, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.5) OVER w AS q2,
         quantile_cont(value, 0.75) OVER w AS q3
  FROM days WINDOW w AS (PARTITION BY subject_id, kind ORDER BY day
                         RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT subject_id, kind, day, value, n, q1, q2, q3,
       CASE WHEN n >= 7 THEN value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) END AS unusual
FROM based
"""


HEART_KINDS = (vitals.HEART_RATE, vocab.RESTING_HEART_RATE, vitals.HRV)


def store_daily_summaries(spark: SparkSession, tables_dir: str, location: str, since: dt.date | None = None,
                          kinds: Sequence[str] = HEART_KINDS) -> None:
    """Summarise the readings of every subject's current export by day, in a table under ``location``.

    With ``since`` only raw rows that end on that day or later are read, and only the
    summaries of those days are written; all earlier days stay as they are.
    """
    rows = (tables.current_records(spark, tables_dir, since=since, kinds=kinds)
            .select("subject_id", C.record_kind("type").alias("kind"), C.local_date("end_date").alias("day"),
                    C.number("value").alias("value"))
            .where(F.col("kind").isin(*kinds) & F.col("value").isNotNull() & F.col("day").isNotNull()))
    if since:
        rows = rows.where(F.col("day") >= F.lit(since))
    (rollups.daily_summaries(rows).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(location))


def read_daily_summaries(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(rollups.DAILY_SUMMARY).parquet(location)


def vitals_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly quartiles of heart readings, per person and for everybody, from daily summaries."""
    location = run_folder(spark, "daily_summaries")
    store_daily_summaries(spark, tables_dir, location)
    return rollups.period_quartiles(read_daily_summaries(spark, location))
