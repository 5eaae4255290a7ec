"""Figures for others to see: their history as the reports showed them, and a summary that can be published."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators import anonymous
from pulseframe.plans import sqlparts as S
from pulseframe.session import materialise, run_folder
from pulseframe.sources import tables

log = logging.getLogger(__name__)

FIGURES = "export_id bigint, day date, ActiveCaloriesBurned double"
VERSION = "subject_id string, day date, ActiveCaloriesBurned double, valid_from timestamp, valid_to timestamp"
ARCHIVES = "export_id bigint"


def active_energy(records: DataFrame, owner: str, start: dt.date) -> DataFrame:
    """Active energy per ``owner`` (a column of raw records) and local end date, rounded to whole."""
    rows = records.where(C.record_kind("type") == vocab.ACTIVE_ENERGY).select(
        owner, C.local_date("end_date").alias("day"), F.coalesce(C.number("value"), F.lit(0.0)).alias("value"))
    return rows.where(F.col("day") >= F.lit(start)).groupBy(owner, "day").agg(
        C.exact_sum(F.col("value"), whole=True).alias("ActiveCaloriesBurned"))


# ------------------------------------------------------------------- history


def _runs(spark: SparkSession, location: str, part: str, schema: str, last: int) -> DataFrame:
    """What the runs up to ``last`` wrote of one part of the history."""
    if last == 0:
        return spark.createDataFrame([], f"{schema}, run int")
    return spark.read.schema(f"{schema}, run int").parquet(f"{location}/{part}").where(F.col("run") <= last)


def last_run(spark: SparkSession, location: str) -> int:
    """Number of the last complete run of a history; 0 before the first."""
    try:
        runs = spark.read.schema(f"{ARCHIVES}, run int").parquet(f"{location}/archives")
        return runs.agg(F.max("run")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def versions_of(figures: DataFrame, archives: DataFrame) -> DataFrame:
    """Each value that a subject's day had, and when it held.

    ``figures`` has one row per archive and day, ``archives`` is a listing in which
    each archive replaces the subject's previous one. Of archives with the same
    modification time only that with the greatest path counts.
    """
    newest = F.max(F.struct("path", "export_id"))["export_id"].alias("export_id")
    in_turn = Window.partitionBy("subject_id").orderBy("modification_time")
    listed = archives.groupBy("subject_id", "modification_time").agg(newest).select(
        "*", F.row_number().over(in_turn).alias("turn"), F.lead("modification_time").over(in_turn).alias("replaced"))
    # Successive archives with the same figure share the difference of the two counts.
    same = Window.partitionBy("subject_id", "day", "ActiveCaloriesBurned").orderBy("turn")
    return (figures.join(listed, "export_id").withColumn("stretch", F.col("turn") - F.row_number().over(same))
            .groupBy("subject_id", "day", "ActiveCaloriesBurned", "stretch")
            .agg(F.min("modification_time").alias("valid_from"), F.max_by("replaced", "turn").alias("valid_to"))
            .drop("stretch"))


def read_history(spark: SparkSession, location: str, last: int | None = None) -> DataFrame:
    """The history under ``location``, as it is now or as run ``last`` left it."""
    last = last_run(spark, location) if last is None else last
    newest = F.max_by(F.struct("ActiveCaloriesBurned", "valid_to", "dropped"), "run").alias("newest")
    return (_runs(spark, location, "versions", f"{VERSION}, dropped boolean", last)
            .groupBy("subject_id", "day", "valid_from").agg(newest).where("not newest.dropped")
            .select("subject_id", "day", "newest.ActiveCaloriesBurned", "valid_from", "newest.valid_to"))


def add_to_history(spark: SparkSession, tables_dir: str, location: str, exports: DataFrame | None = None,
                   start: dt.date = vocab.REPORT_START) -> int | None:
    """Take the archives that are not in yet into the history under ``location``; returns the run's number, if any.

    ``exports`` is the listing of archives, by default the landed one. Raw rows are read
    of new archives only: the figures of earlier ones are kept next to the history. A run
    appends the versions that it opens, closes or drops, and leaves all others alone.
    An archive that arrives late finds its place by its modification time. The list of a
    run's archives is written last; a run that stopped before that is repeated.
    """
    exports = tables.read_table(spark, tables_dir, "exports") if exports is None else exports
    last = last_run(spark, location)
    readable = exports.where(tables.has_document("members"))
    new = materialise(readable.join(_runs(spark, location, "archives", ARCHIVES, last), "export_id", "left_anti")
                      .select("export_id", "subject_id"))
    if new.isEmpty():
        return None
    run = last + 1

    def write(rows: DataFrame, part: str) -> None:
        rows.write.mode("overwrite").parquet(f"{location}/{part}/run={run}")

    raw = tables.read_table(spark, tables_dir, "raw_records").where(
        F.col("parent_tag").isNull() & tables.ends_on_or_after(start) & tables.type_may_be([vocab.ACTIVE_ENERGY]))
    write(active_energy(tables.restrict_to(raw, tables.sized_archives(new)), "export_id", start), "figures")
    people = tables.sized_archives(new.select("subject_id").distinct())
    theirs = readable.join(people, "subject_id", "left_semi")
    wanted = materialise(versions_of(_runs(spark, location, "figures", FIGURES, run), theirs))
    held = read_history(spark, location, last).join(people, "subject_id", "left_semi").select(*wanted.columns)
    dropped = held.join(wanted, ["subject_id", "day", "valid_from"], "left_anti").select(*wanted.columns)
    write(wanted.subtract(held).withColumn("dropped", F.lit(False))
          .unionByName(dropped.withColumn("dropped", F.lit(True))), "versions")
    write(new.select("export_id").coalesce(1), "archives")
    return run


def daily_figures_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that the reports have shown for a day's active energy, and when it held."""
    location = run_folder(spark, "figures_history")
    add_to_history(spark, tables_dir, location)
    return read_history(spark, location)


DAILY_FIGURES_HISTORY_SQL = f"""
WITH a AS (SELECT subject_id, modification_time AS began, arg_max(export_id, path) AS export_id
           FROM exports WHERE {S.has_doc()} GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER w AS turn, lead(began) OVER w AS replaced
      FROM a WINDOW w AS (PARTITION BY subject_id ORDER BY began)),
f AS (SELECT export_id, {S.local('end_date')}::DATE AS day,
             round_even(sum(coalesce({S.num('value')}, 0)::DECIMAL(28,9)), 0)::DOUBLE AS figure
      FROM raw_records WHERE parent_tag IS NULL AND substr(type, 25) = 'ActiveEnergyBurned' GROUP BY 1, 2),
c AS (SELECT o.*, day, figure,
             lag(figure) OVER d IS NOT DISTINCT FROM figure AND lag(turn) OVER d = turn - 1 AS same
      FROM f JOIN o USING (export_id) WHERE day >= DATE '2024-01-01'
      WINDOW d AS (PARTITION BY subject_id, day ORDER BY turn)),
g AS (SELECT *, count(*) FILTER (NOT coalesce(same, false)) OVER (PARTITION BY subject_id, day ORDER BY turn) AS run
      FROM c)
SELECT subject_id, day, any_value(figure) AS ActiveCaloriesBurned, min(began) AS valid_from,
       arg_max_null(replaced, turn) AS valid_to
FROM g GROUP BY subject_id, day, run
"""


# ------------------------------------------------------------------- publishing


def anonymous_summary(spark: SparkSession, tables_dir: str, k: int = 5,
                      start: dt.date = vocab.REPORT_START) -> DataFrame:
    """Everybody's daily active energy in groups of at least ``k`` people, without ids.

    How many people and person-days are withheld, for want of ``k`` people, goes to the log.
    """
    records = tables.current_records(spark, tables_dir, since=start, kinds=[vocab.ACTIVE_ENERGY])
    days = materialise(active_energy(records, "subject_id", start).withColumnRenamed("ActiveCaloriesBurned", "value"))
    groups = materialise(anonymous.grouped_days(days, k))
    left = anonymous.withheld(days, groups).first()
    log.warning("withheld: %d people, %d person-days", left.people, left.person_days)
    return groups.withColumnRenamed("mean_value", "mean_energy")
