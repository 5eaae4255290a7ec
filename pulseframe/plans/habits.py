"""How people train and sleep over time: fitness at each workout, changes of regimen, weekly orders, bedtimes, and
people who appear under two ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators import asof, identities, profiles, regimens, sequences, vitals
from pulseframe.operators.overlaps import STEP_COUNT
from pulseframe.plans import sqlparts as S
from pulseframe.sources import tables


def vo2max_at_workout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cardio fitness reading in force at the start of each workout."""
    archives = tables.current_archives(spark, tables_dir)
    end = C.epoch_seconds("end_date")
    readings = (tables.current_records(spark, tables_dir, archives=archives, kinds=[vocab.VO2_MAX])
                .where(C.record_kind("type") == vocab.VO2_MAX)
                .select("subject_id", end.alias("at"), C.number("value").alias("value"))
                .where("at is not null and value is not null"))
    workouts = tables.current_workouts(spark, tables_dir, archives).select(
        "subject_id", C.activity_name("workout_activity_type").alias("activity"),
        C.epoch_seconds("start_date").alias("at"))
    return asof.latest_before(workouts, readings, "subject_id").select(
        "subject_id", "activity", F.timestamp_seconds("at").alias("start"), F.col("latest.value").alias("vo2max"),
        F.timestamp_seconds("latest.at").alias("measured"))


VO2MAX_AT_WORKOUT_SQL = S.WITH + f"""
, r AS (SELECT subject_id, {S.inst('end_date')} AS measured, max({S.num('value')}) AS vo2max FROM cur_records
        WHERE substr(type, 25) = 'VO2Max' AND {S.num('value')} IS NOT NULL AND {S.inst('end_date')} IS NOT NULL
        GROUP BY 1, 2),
w AS (SELECT subject_id, substr(workout_activity_type, 22) AS activity, {S.inst('start_date')} AS start
      FROM cur_workouts)
SELECT w.subject_id, activity, start, vo2max, measured
FROM w ASOF LEFT JOIN r ON w.subject_id = r.subject_id AND w.start >= r.measured
"""


def regimen_change_points(spark: SparkSession, tables_dir: str, start: dt.date = vocab.REPORT_START) -> DataFrame:
    """When each subject's strength training changed, as runs of like training days."""
    rows = tables.current_workouts(spark, tables_dir, since=start).select(
        "subject_id", C.local_date("end_date").alias("day"),
        C.activity_name("workout_activity_type").alias("activity"),
        F.coalesce(C.whole_minutes("duration"), F.lit(0)).alias("minutes"))
    days = (rows.where((F.col("activity") == vocab.STRENGTH_ACTIVITY) & (F.col("day") >= F.lit(start)))
            .groupBy("subject_id", "day").agg(F.sum("minutes").alias("minutes")).where("minutes > 0"))
    return regimens.change_points(days)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities that people commonly do one after another within a week."""
    end = C.parse_time("end_date")
    workouts = (tables.current_workouts(spark, tables_dir)
                .select("subject_id", C.activity_name("workout_activity_type").alias("activity"), end.alias("end"))
                .where("activity is not null and end.local is not null")
                .select("subject_id", "activity", F.to_date("end.local").alias("day"), F.col("end.epoch").alias("at")))
    return sequences.common_sequences(sequences.weekly_sequences(workouts))


def bedtime_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How steady each subject's bedtimes are, month by month."""
    return vitals.bedtime_regularity(tables.current_records(spark, tables_dir))


BEDTIME_REGULARITY_SQL = S.WITH + f"""
, s AS (SELECT subject_id, ({S.local('end_date')} + INTERVAL 4 HOUR)::DATE AS night, {S.secs('start_date')} AS t,
               epoch({S.local('start_date')}::TIME) AS clock
        FROM cur_records
        WHERE value IN ({S.SLEEP_LIST}) AND {S.inst('start_date')} IS NOT NULL AND {S.inst('end_date')} IS NOT NULL),
n AS (SELECT subject_id, night, arg_min(clock, (t, clock)) * pi() / 43200 AS a FROM s GROUP BY 1, 2),
m AS (SELECT subject_id, date_trunc('month', night)::DATE AS month, count(*) AS nights, avg(cos(a)) AS x, avg(sin(a)) AS y
      FROM n GROUP BY 1, 2),
r AS (SELECT *, least(sqrt(x * x + y * y), 1.0) AS r FROM m)
SELECT subject_id, month, nights,
       CASE WHEN r >= 1e-9 THEN (atan2(y, x) * 720 / pi() + 1440) % 1440 END AS mean_bedtime,
       CASE WHEN r >= 1e-9 THEN sqrt(-2 * ln(r)) * 720 / pi() END AS spread
FROM r
"""


def day_profiles(spark: SparkSession, tables_dir: str, count: int = 4) -> DataFrame:
    """Days grouped by the hours in which people walk: early, late or evenly active, say."""
    end = C.local_time("end_date")
    steps = (tables.current_records(spark, tables_dir, kinds=[STEP_COUNT])
             .where(C.record_kind("type") == STEP_COUNT)
             .select("subject_id", end.alias("end"), C.number("value").alias("steps"))
             .where("steps > 0 and end is not null")
             .select("subject_id", F.to_date("end").alias("day"), F.hour("end").alias("hour"), "steps"))
    return profiles.day_profiles(profiles.day_shapes(steps), count)


def linked_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who are present under two subject ids, in all archives and those of the later sign-up."""
    records, signup = (tables.read_table(spark, tables_dir, name) for name in ("raw_records", "signup_records"))
    return identities.linked_subjects(records.union(signup))


LINKED_SUBJECTS_SQL = """
WITH r AS (SELECT DISTINCT subject_id, type, start_date, end_date, value
           FROM (SELECT * FROM raw_records UNION ALL BY NAME SELECT * FROM signup_records)
           WHERE parent_tag IS NULL AND type IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
                 AND value IS NOT NULL),
n AS (SELECT subject_id, count(*) AS n FROM r GROUP BY 1),
p AS (SELECT a.subject_id AS subject_a, b.subject_id AS subject_b, count(*) AS shared
      FROM r a JOIN r b USING (type, start_date, end_date, value) WHERE a.subject_id < b.subject_id GROUP BY 1, 2)
SELECT subject_a, subject_b, shared, shared / (x.n + y.n - shared) AS similarity
FROM p JOIN n x ON x.subject_id = subject_a JOIN n y ON y.subject_id = subject_b
WHERE shared / (x.n + y.n - shared) >= 0.5
"""
