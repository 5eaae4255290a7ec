"""Jobs that count what several devices or apps recorded at the same time once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseframe.functions import vocab
from pulseframe.operators import overlaps
from pulseframe.plans import sqlparts as S
from pulseframe.sources import tables


def step_totals_by_source_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily steps per subject, with overlapping readings of several devices counted once."""
    return overlaps.step_totals(tables.current_records(spark, tables_dir, kinds=[overlaps.STEP_COUNT]))


STEP_TOTALS_BY_SOURCE_PRIORITY_SQL = S.WITH + f"""
, step_readings AS (
  SELECT DISTINCT subject_id, source_name, {S.secs('start_date')} AS s, {S.secs('end_date')} AS e, end_date,
         {S.local('end_date')}::DATE AS day, {S.num('value')} AS v
  FROM cur_records
  WHERE substr(type, 25) = 'StepCount' AND {S.num('value')} IS NOT NULL
    AND {S.inst('start_date')} <= {S.inst('end_date')}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY
      CASE source_name WHEN 'Watch' THEN 1 WHEN 'Phone' THEN 2 ELSE 3 END, source_name NULLS LAST,
      s, e DESC, v DESC, end_date DESC) AS place
  FROM step_readings),
points AS (SELECT subject_id, s AS t FROM ranked UNION SELECT subject_id, e FROM ranked),
pieces AS (SELECT subject_id, t AS a, lead(t) OVER (PARTITION BY subject_id ORDER BY t) AS b FROM points),
owned AS (
  SELECT p.subject_id, min(r.place) AS place, any_value(p.b - p.a) AS seconds
  FROM pieces p JOIN ranked r ON r.subject_id = p.subject_id AND r.s <= p.a AND r.e >= p.b
  GROUP BY p.subject_id, p.a),
free AS (SELECT subject_id, place, sum(seconds) AS seconds FROM owned GROUP BY ALL),
held AS (
  SELECT DISTINCT i.subject_id, i.place FROM ranked i JOIN ranked h
    ON h.subject_id = i.subject_id AND h.place < i.place AND h.s <= i.s AND h.e >= i.s
  WHERE i.s = i.e)
SELECT r.subject_id, r.day,
       sum(CASE WHEN r.s < r.e THEN r.v * coalesce(f.seconds, 0) / (r.e - r.s)
                WHEN h.place IS NULL THEN r.v ELSE 0 END)::DOUBLE AS steps
FROM ranked r LEFT JOIN free f USING (subject_id, place) LEFT JOIN held h USING (subject_id, place)
GROUP BY 1, 2
"""


def workout_sessions_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training session once, next to the minutes that the reports count for it."""
    return overlaps.merged_sessions(tables.current_workouts(spark, tables_dir))


WORKOUT_SESSIONS_MERGED_SQL = S.WITH + f"""
, w AS (
  SELECT subject_id, substr(workout_activity_type, 22) AS activity, {S.inst('start_date')} AS s,
         {S.inst('end_date')} AS e, {S.local('end_date')}::DATE AS day, source_name,
         coalesce(round_even({S.num('duration')}, 0)::BIGINT, 0) AS reported
  FROM cur_workouts WHERE {S.inst('start_date')} <= {S.inst('end_date')}),
marked AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY subject_id, activity ORDER BY s, e
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM w),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY subject_id, activity ORDER BY s, e, opens DESC
                                   ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT subject_id, activity, min(s) AS session_start, max(e) AS session_end,
       arg_max(day, (e, day)) AS day, round_even(epoch(max(e) - min(s)) / 60, 0)::BIGINT AS minutes,
       sum(reported)::BIGINT AS reported_minutes, count(*) AS workouts,
       list_sort(coalesce(list(DISTINCT source_name) FILTER (source_name IS NOT NULL), [])) AS sources
FROM numbered GROUP BY subject_id, activity, session
"""


def active_energy_in_workouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day's active energy a subject burned during workouts."""
    return overlaps.energy_in_workouts(tables.current_records(spark, tables_dir, kinds=[vocab.ACTIVE_ENERGY]),
                                       tables.current_workouts(spark, tables_dir))


ACTIVE_ENERGY_IN_WORKOUTS_SQL = S.WITH + f"""
, r AS (
  SELECT subject_id, {S.local('end_date')}::DATE AS day, {S.secs('start_date')} AS s, {S.secs('end_date')} AS e,
         {S.num('value')} AS v, row_number() OVER () AS id
  FROM cur_records WHERE substr(type, 25) = 'ActiveEnergyBurned'),
w AS (SELECT DISTINCT subject_id, {S.secs('start_date')} AS s, {S.secs('end_date')} AS e FROM cur_workouts),
opened AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY subject_id ORDER BY s, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INTEGER AS opens
  FROM w WHERE s <= e),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY subject_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM opened),
busy AS (SELECT subject_id, min(s) AS s, max(e) AS e FROM numbered GROUP BY subject_id, n),
shares AS (
  SELECT r.id, any_value(r.subject_id) AS subject_id, any_value(r.day) AS day, any_value(r.v) AS v,
         CASE WHEN count(b.s) = 0 THEN 0 WHEN any_value(r.s = r.e) THEN 1
              ELSE sum(least(r.e, b.e) - greatest(r.s, b.s)) / any_value(r.e - r.s) END AS share
  FROM r LEFT JOIN busy b ON b.subject_id = r.subject_id AND b.s <= r.e AND b.e >= r.s
  WHERE r.s <= r.e AND r.v IS NOT NULL GROUP BY r.id)
SELECT subject_id, day, sum(v) AS active_calories, sum(CASE WHEN share > 0 THEN v * share ELSE 0 END) AS workout_calories
FROM shares GROUP BY ALL
"""
