"""Operators for keeping outputs current without recomputing everything.

Archive roles (newest, previous) are picked per subject from the small exports
table; raw rows are then tagged with their archive's role through a join that
the planner broadcasts while the archive list is small. Differences between two
archives are found with one group-by over both (a multiset comparison), never
with a join of raw rows against raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators import clean as clean_ops
from pulseframe.operators import daily as daily_ops
from pulseframe.operators.joins import broadcast_if_small, join_small
from pulseframe.session import materialise
from pulseframe.sources import tables

HISTORY_KEYS = tuple(tables.RECORD_IDENTITY)
CHANGE_COLUMNS = ("type", "source_name", "unit", "start_date", "end_date", "value")
WORKOUT_CHANGE_COLUMNS = ("workout_activity_type", "duration", "duration_unit", "source_name", "start_date",
                          "end_date", "statistics", "metadata")
# Records, of some 500 bytes each, that one task of a merge sorts.
ROWS_PER_TASK = 250_000


def subjects_updated_since(exports: DataFrame, since: dt.datetime) -> DataFrame:
    """Subjects whose newest archive arrived strictly after ``since``.

    Columns: subject_id, export_id, has_document, previous_export_id (the newest
    archive at or before ``since``, null if none).
    """
    newest = tables.newest_archives(exports).where(F.col("modification_time") > F.lit(since))
    before = tables.newest_archives(exports.where(F.col("modification_time") <= F.lit(since)))
    prev = before.select("subject_id", F.col("export_id").alias("previous_export_id"))
    return newest.join(prev, "subject_id", "left").select("subject_id", "export_id", "has_document",
                                                          "previous_export_id")


def archive_roles(exports: DataFrame) -> DataFrame:
    """Newest ('new') and second-newest ('old') readable archive of each subject.

    Order is modification_time then path. Columns: export_id, subject_id, role,
    old_modified (the old archive's modification time, on both rows).
    """
    readable = tables.readable_exports(exports)
    w = Window.partitionBy("subject_id").orderBy(F.desc("modification_time"), F.desc("path"))
    ranked = readable.select("export_id", "subject_id", "modification_time", F.row_number().over(w).alias("_rk"))
    ranked = ranked.where(F.col("_rk") <= 2)
    old_time = F.max(F.when(F.col("_rk") == 2, F.col("modification_time"))).over(Window.partitionBy("subject_id"))
    return ranked.select("export_id", "subject_id",
                         F.when(F.col("_rk") == 1, F.lit("new")).otherwise(F.lit("old")).alias("role"),
                         old_time.alias("old_modified")).where(F.col("old_modified").isNotNull())


def utc_date(ts) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def compared_days(raw_records: DataFrame, roles: DataFrame) -> DataFrame:
    """Every day with records in a subject's old or new archive, and whether the record multisets differ.

    ``raw_records``: top-level raw rows; ``roles``: from :func:`archive_roles`.
    Output: subject_id, day, rows_old, rows_new, late, changed.
    """
    tagged = join_small(raw_records, roles.select("export_id", "role", "old_modified"), "export_id")
    day = clean_ops.record_day("end_date", "value")
    rows = tagged.select("subject_id", day.alias("day"), "role", "old_modified", *CHANGE_COLUMNS) \
        .where(F.col("day").isNotNull())
    per_row = rows.groupBy("subject_id", "day", *CHANGE_COLUMNS).agg(
        F.count(F.when(F.col("role") == "old", F.lit(1))).alias("_o"),
        F.count(F.when(F.col("role") == "new", F.lit(1))).alias("_n"),
        F.max("old_modified").alias("_old_modified"))
    per_day = per_row.groupBy("subject_id", "day").agg(
        F.sum("_o").cast("long").alias("rows_old"), F.sum("_n").cast("long").alias("rows_new"),
        F.max(F.col("_o") != F.col("_n")).alias("changed"), F.max("_old_modified").alias("_old_modified"))
    return per_day.select("subject_id", "day", "rows_old", "rows_new",
                          (F.col("day") < utc_date(F.col("_old_modified"))).alias("late"), "changed")


def changed_days(raw_records: DataFrame, roles: DataFrame) -> DataFrame:
    """The :func:`compared_days` whose records differ."""
    return compared_days(raw_records, roles).where("changed").drop("changed")


def changed_workout_days(raw_workouts: DataFrame, roles: DataFrame) -> DataFrame:
    """Workout end days whose workout multiset differs between old and new archive."""
    tagged = join_small(raw_workouts, roles.select("export_id", "role"), "export_id")
    rows = tagged.select("subject_id", C.local_date("end_date").alias("day"), "role",
                         *[F.col(c) for c in WORKOUT_CHANGE_COLUMNS]).where(F.col("day").isNotNull())
    per_row = rows.groupBy("subject_id", "day", *WORKOUT_CHANGE_COLUMNS).agg(
        F.count(F.when(F.col("role") == "old", F.lit(1))).alias("_o"),
        F.count(F.when(F.col("role") == "new", F.lit(1))).alias("_n"))
    return per_row.where(F.col("_o") != F.col("_n")).select("subject_id", "day").distinct()


def merge_history(history: DataFrame, raw_records: DataFrame, archives: DataFrame) -> DataFrame:
    """A history of distinct records (exact text of the identity columns, nulls equal) with those of more archives.

    ``raw_records`` are the records of ``archives`` (export_id, modification_time),
    none of which the history holds yet. Copies and archive counts add up; the
    first archive is the earliest one. Rows are dealt out by the identity columns
    once, which serves both groupings and leaves them in that order. The number of
    tasks follows the rows, so that each sorts its share in memory.
    """
    first = F.struct("first_modified", "first_export_id")
    new = join_small(raw_records, archives.select("export_id", "modification_time"), "export_id").select(
        *HISTORY_KEYS, F.lit(1).cast("long").alias("copies"), F.lit(1).cast("long").alias("archives"),
        F.col("modification_time").alias("first_modified"), F.col("export_id").alias("first_export_id"), "export_id")
    rows = history.withColumn("export_id", F.lit(None).cast("long")).unionByName(new)
    rows = rows.repartition(1 + rows.count() // ROWS_PER_TASK, *HISTORY_KEYS)
    per_archive = rows.groupBy(*HISTORY_KEYS, "export_id").agg(
        F.sum("copies").alias("copies"), F.max("archives").alias("archives"), F.min(first).alias("first"))
    return per_archive.groupBy(*HISTORY_KEYS).agg(
        F.sum("copies").alias("copies"), F.sum("archives").alias("archives"), F.min("first").alias("first")).select(
        *HISTORY_KEYS, "copies", "archives", "first.first_modified", "first.first_export_id")


def days_to_recompute(new_days: DataFrame, changed: DataFrame) -> DataFrame:
    """New record days whose summary row can differ: changed days and each one's preceding day.

    A day's next-night columns read the next record day, so the record day
    just before any changed day (inserted, removed or altered) is recomputed too.
    """
    marks = (new_days.select("subject_id", "day", F.lit(1).alias("_spine"), F.lit(0).alias("_chg"))
             .unionByName(changed.select("subject_id", "day", F.lit(0).alias("_spine"), F.lit(1).alias("_chg")))
             .groupBy("subject_id", "day").agg(F.max("_spine").alias("_spine"), F.max("_chg").alias("_chg")))
    w = Window.partitionBy("subject_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev_spine = F.last(F.when(F.col("_spine") == 1, F.col("day")), ignorenulls=True).over(w)
    marked = marks.select("subject_id", "day", "_spine", "_chg", prev_spine.alias("_prev"))
    touched = marked.where(F.col("_chg") == 1)
    own = touched.where(F.col("_spine") == 1).select("subject_id", "day")
    before = touched.where(F.col("_prev").isNotNull()).select("subject_id", F.col("_prev").alias("day"))
    return own.unionByName(before).distinct()


def recompute_daily(records: DataFrame, workouts: DataFrame, touched: DataFrame, days: DataFrame,
                    start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Daily summary rows for the touched days only, with correct next-night columns.

    ``days``: the subjects' record days from ``start`` (subject_id, day). Rows
    are restricted to the touched days and the record day after each, so the
    next-night window sees the right neighbour.
    """
    w = Window.partitionBy("subject_id").orderBy("day")
    nxt = days.select("subject_id", "day", F.lead("day").over(w).alias("_next"))
    wanted = touched.join(nxt, ["subject_id", "day"])
    scope = (wanted.select("subject_id", "day")
             .unionByName(wanted.where(F.col("_next").isNotNull()).select("subject_id", F.col("_next").alias("day")))
             .distinct())
    # The days are few beside the records, which are then filtered where they are read.
    scope = broadcast_if_small(materialise(scope.withColumnRenamed("day", "end_date")))
    rec = records.join(scope, ["subject_id", "end_date"], "left_semi")
    wk = workouts.join(scope, ["subject_id", "end_date"], "left_semi")
    summary = daily_ops.health_record(rec, wk, start)
    return summary.join(touched.withColumnRenamed("day", "EndDate"), ["subject_id", "EndDate"], "left_semi")


def merge_daily(old: DataFrame, recomputed: DataFrame, removed: DataFrame) -> DataFrame:
    """Old summary rows minus those replaced or removed, plus the recomputed rows."""
    drop = (recomputed.select("subject_id", "EndDate")
            .unionByName(removed.select("subject_id", F.col("day").alias("EndDate"))).distinct())
    return old.join(drop, ["subject_id", "EndDate"], "left_anti").unionByName(recomputed)
