"""Incremental jobs: per-subject upserts, a cumulative record history and changed days.

Library jobs (``refresh_subjects``, ``merge_into_history``) take explicit table
locations; the query functions below run them against a fresh folder under
the shared work root so each call is independent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions import vocab
from pulseframe.operators import clean as clean_ops
from pulseframe.operators import daily as daily_ops
from pulseframe.operators import incremental as inc
from pulseframe.plans import refresh
from pulseframe.plans import sqlparts as S
from pulseframe.session import materialise, run_folder
from pulseframe.sinks import tables as sinks
from pulseframe.sinks import versions
from pulseframe.sources import tables

# Time of the previous run assumed by the query functions.
DEFAULT_SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)



# ------------------------------------------------------------ subject upsert

STATE_SCHEMA = T.StructType([T.StructField("since", T.TimestampType()), T.StructField("written_at", T.TimestampType())])


def people_to_rebuild(spark: SparkSession, tables_dir: str, subjects: DataFrame) -> DataFrame:
    """Everybody whose report rows can change when the archives of ``subjects`` (subject_id) do.

    An archive can hold rows that name another person, so these are the given
    subjects and all people named in any of their archives. People whose newest
    archive lacks the document are left out, as their rows stay.
    """
    exports = tables.read_table(spark, tables_dir, "exports")
    theirs = tables.sized_archives(exports.join(subjects.select("subject_id"), "subject_id", "left_semi")
                                   .select("export_id", "subject_id"))
    people = subjects.select("subject_id")
    for name in ("raw_records", "raw_workouts"):
        people = people.union(tables.restrict_to(tables.read_table(spark, tables_dir, name), theirs)
                              .select("subject_id"))
    unreadable = tables.newest_archives(exports).where(~F.col("has_document"))
    return people.distinct().join(unreadable, "subject_id", "left_anti")


def replace_subjects(spark: SparkSession, tables_dir: str, root: str, listing: DataFrame,
                     fmt: str = "parquet") -> None:
    """Rebuild the rows of the listed subjects (subject_id, has_document) in all five report tables.

    Everybody named in their archives is rebuilt with them, from all current
    archives (see ``people_to_rebuild``). These people's rows are replaced in
    every table (anti-join on subject, then union); listed subjects without the
    document keep their old rows. Each merged table is materialised before it
    replaces the old one, so a rerun after a stop repeats the same merges and
    leaves no duplicates.
    """
    people = tables.sized_archives(materialise(
        people_to_rebuild(spark, tables_dir, listing.where(F.col("has_document")))))
    archives = tables.current_archives(spark, tables_dir)

    def current(name: str) -> DataFrame:
        rows = tables.restrict_to(tables.read_table(spark, tables_dir, name), archives)
        return rows.join(people, "subject_id", "left_semi")

    fresh = refresh.stage_reports(current("raw_records").where(F.col("parent_tag").isNull()), current("raw_workouts"))
    locations = refresh.table_locations(root)
    for name, new_rows in fresh.items():
        old = versions.read_current(spark, locations[name], sinks.REPORT_SCHEMAS[name], fmt=fmt)
        merged = materialise(old.join(people, "subject_id", "left_anti").unionByName(new_rows))
        versions.write_next(spark, locations[name], {None: merged}, fmt, {None: refresh.SORT_KEYS[name]})


def refresh_subjects(spark: SparkSession, tables_dir: str, root: str, since: dt.datetime | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Rebuild the five reports only for subjects whose newest archive arrived after ``since``.

    Without ``since`` the time that the last run recorded under ``root`` counts
    (or ``DEFAULT_SINCE`` before the first). The new time is recorded only after
    all tables are merged. Returns the listing (subject_id, export_id,
    has_document, previous_export_id).
    """
    if since is None:
        last = versions.read_current(spark, f"{root}/_state", STATE_SCHEMA, fmt=fmt).agg(
            F.unix_micros(F.max("since"))).first()[0]
        since = DEFAULT_SINCE if last is None else EPOCH + dt.timedelta(microseconds=last)
    exports = tables.read_table(spark, tables_dir, "exports")
    listing = materialise(inc.subjects_updated_since(exports, since))
    replace_subjects(spark, tables_dir, root, listing, fmt)
    newest_seen = exports.agg(F.max("modification_time").alias("since"))
    state = newest_seen.select(F.greatest("since", F.lit(since)).alias("since"),
                               F.current_timestamp().alias("written_at"))
    versions.write_next(spark, f"{root}/_state", {None: state}, fmt)
    return listing


def subject_refresh_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental refresh of the subjects whose newest archive arrived after the last run.

    The tables as the previous run (at ``DEFAULT_SINCE``) left them are built
    first from the archives known then; the upsert then replaces just the
    listed subjects' rows.
    """
    root = run_folder(spark, "subject_refresh")
    exports = tables.read_table(spark, tables_dir, "exports")
    before = exports.where(F.col("modification_time") <= F.lit(DEFAULT_SINCE))
    refresh.refresh_reports(spark, tables_dir, refresh.table_locations(root), exports=before)
    return refresh_subjects(spark, tables_dir, root, DEFAULT_SINCE)


SUBJECT_REFRESH_UPSERT_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY modification_time DESC, path DESC) AS rk
  FROM exports),
prev AS (
  SELECT subject_id, export_id AS previous_export_id,
         row_number() OVER (PARTITION BY subject_id ORDER BY modification_time DESC, path DESC) AS rk
  FROM exports WHERE modification_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT r.subject_id, r.export_id, {S.has_doc('r.members')} AS has_document, p.previous_export_id
FROM ranked r LEFT JOIN prev p ON r.subject_id = p.subject_id AND p.rk = 1
WHERE r.rk = 1 AND r.modification_time > TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

# ------------------------------------------------------------ record history

HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in inc.HISTORY_KEYS]
    + [T.StructField("copies", T.LongType()), T.StructField("archives", T.LongType()),
       T.StructField("first_modified", T.TimestampType()), T.StructField("first_export_id", T.LongType())])
PROCESSED_SCHEMA = T.StructType([T.StructField("export_id", T.LongType())])


def merge_into_history(spark: SparkSession, tables_dir: str, history_location: str, archives: DataFrame,
                       fmt: str = "parquet") -> DataFrame:
    """Merge the records of archives not merged before into the cumulative history table.

    ``archives``: readable archives (export_id, modification_time) to take in.
    The history and the list of archives merged so far are one committed
    version (parts ``data`` and ``processed``); archives already listed are
    skipped, so a rerun with the same archives changes nothing, and a stop
    before the commit leaves the previous version current.
    """
    done = versions.read_current(spark, history_location, PROCESSED_SCHEMA, part="processed", fmt=fmt)
    todo = materialise(archives.select("export_id", "modification_time").join(done, "export_id", "left_anti"))
    raw = tables.read_table(spark, tables_dir, "raw_records").where(F.col("parent_tag").isNull())
    history = versions.read_current(spark, history_location, HISTORY_SCHEMA, part="data", fmt=fmt)
    merged = inc.merge_history(history, raw, todo)
    processed = materialise(done.unionByName(todo.select("export_id")).distinct())
    versions.write_next(spark, history_location, {"data": merged, "processed": processed}, fmt,
                        {"data": ["subject_id"]})
    return versions.read_current(spark, history_location, HISTORY_SCHEMA, part="data", fmt=fmt)


def records_dedup_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One de-duplicated record history per subject, merged from all readable archives.

    Older archives are merged first and each subject's newest readable archive
    second, the way a scheduled job meets them.
    """
    loc = run_folder(spark, "record_history")
    readable = tables.readable_exports(tables.read_table(spark, tables_dir, "exports"))
    newest = tables.newest_archives(readable).select("export_id")
    older = readable.join(newest, "export_id", "left_anti")
    merge_into_history(spark, tables_dir, loc, older)
    merged = merge_into_history(spark, tables_dir, loc, readable)
    return merged.select(*inc.HISTORY_KEYS, "copies", "archives", "first_export_id")


RECORDS_DEDUP_MERGE_SQL = f"""
WITH r AS (
  SELECT raw_records.*, e.modification_time FROM raw_records JOIN exports e USING (export_id)
  WHERE parent_tag IS NULL AND {S.has_doc('e.members')})
SELECT subject_id, type, source_name, source_version, device, unit, creation_date, start_date, end_date, value,
       count(*) AS copies, count(DISTINCT export_id) AS archives,
       arg_min(export_id, (modification_time, export_id)) AS first_export_id
FROM r GROUP BY subject_id, type, source_name, source_version, device, unit, creation_date, start_date, end_date, value
"""

# ---------------------------------------------------------------- changed days

def changed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose records differ between each subject's newest and previous readable archive."""
    roles = inc.archive_roles(tables.read_table(spark, tables_dir, "exports"))
    raw = tables.read_table(spark, tables_dir, "raw_records").where(F.col("parent_tag").isNull())
    return inc.changed_days(raw, roles)


def _day_sql(end: str = "end_date", value: str = "value") -> str:
    shift = f"(CASE WHEN coalesce({value} IN ({S.SLEEP_LIST}), false) THEN INTERVAL 4 HOUR ELSE INTERVAL 0 HOUR END)"
    return f"({S.local(end)} + {shift})::DATE"


CHANGED_DAYS_SQL = f"""
WITH ranked AS (
  SELECT export_id, subject_id, modification_time,
         row_number() OVER (PARTITION BY subject_id ORDER BY modification_time DESC, path DESC) AS rk
  FROM exports WHERE {S.has_doc()}),
roles AS (
  SELECT n.export_id AS new_id, o.export_id AS old_id, o.modification_time AS old_mod, n.subject_id
  FROM ranked n JOIN ranked o ON n.subject_id = o.subject_id AND n.rk = 1 AND o.rk = 2),
rows AS (
  SELECT ro.subject_id, {_day_sql('r.end_date', 'r.value')} AS day, r.export_id = ro.new_id AS is_new, ro.old_mod,
         r.type, r.source_name, r.unit, r.start_date, r.end_date, r.value
  FROM raw_records r JOIN roles ro ON r.export_id IN (ro.new_id, ro.old_id)
  WHERE r.parent_tag IS NULL),
per_row AS (
  SELECT subject_id, day, count(*) FILTER (WHERE NOT is_new) AS o, count(*) FILTER (WHERE is_new) AS n,
         max(old_mod) AS old_mod
  FROM rows WHERE day IS NOT NULL
  GROUP BY subject_id, day, type, source_name, unit, start_date, end_date, value)
SELECT subject_id, day, sum(o)::BIGINT AS rows_old, sum(n)::BIGINT AS rows_new,
       day < (max(old_mod) AT TIME ZONE 'UTC')::DATE AS late
FROM per_row GROUP BY subject_id, day HAVING bool_or(o <> n)
"""

# ------------------------------------------------------ incremental summary

def update_daily_summary(old_summary: DataFrame, raw_records: DataFrame, raw_workouts: DataFrame,
                         roles: DataFrame, start: dt.date = vocab.REPORT_START) -> DataFrame:
    """Bring a daily summary built from each subject's old archive up to its new archive.

    Only changed subject-days and the record day before each are recomputed;
    the rest of ``old_summary`` is kept. ``raw_records`` are top-level rows.
    """
    new_ids = tables.sized_archives(roles.where(F.col("role") == "new").select("export_id", "subject_id"))
    compared = materialise(inc.compared_days(raw_records, roles))
    rec_days = compared.where("changed").select("subject_id", "day")
    wk_days = inc.changed_workout_days(raw_workouts, roles)
    changed = rec_days.unionByName(wk_days).distinct()
    records = clean_ops.clean_records(tables.restrict_to(raw_records, new_ids))
    workouts = clean_ops.clean_workouts(tables.restrict_to(raw_workouts, new_ids))
    new_days = compared.where((F.col("rows_new") > 0) & (F.col("day") >= F.lit(start))).select("subject_id", "day")
    touched = materialise(inc.days_to_recompute(new_days, changed))
    recomputed = materialise(inc.recompute_daily(records, workouts, touched, new_days, start))
    return inc.merge_daily(old_summary, recomputed, changed)


def health_record_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary kept current by recomputing only changed subject-days.

    The summary as it stood on each subject's previous readable archive is the
    starting point ("old"); every current export is "new". Subjects with no
    previous archive have only new rows, so all their days count as changed.
    Subjects whose newest archive lacks the document have no rows, as in the
    full summary.
    """
    exports = tables.read_table(spark, tables_dir, "exports")
    current = tables.current_exports(exports)
    old = (inc.archive_roles(exports).where(F.col("role") == "old")
           .join(current.select("subject_id"), "subject_id", "left_semi"))
    roles = current.select("export_id", "subject_id", F.lit("new").alias("role"),
                           F.lit(None).cast("timestamp").alias("old_modified")).unionByName(old)
    # No row ending before the report start can change a reported day (the
    # previous day of a changed day before the start is not reported either).
    recent = tables.ends_on_or_after(vocab.REPORT_START)
    raw_records = tables.read_table(spark, tables_dir, "raw_records").where(F.col("parent_tag").isNull() & recent)
    raw_workouts = tables.read_table(spark, tables_dir, "raw_workouts").where(recent)
    old_ids = tables.sized_archives(old.select("export_id", "subject_id"))
    old_summary = materialise(daily_ops.health_record(
        clean_ops.clean_records(tables.restrict_to(raw_records, old_ids)),
        clean_ops.clean_workouts(tables.restrict_to(raw_workouts, old_ids))))
    return update_daily_summary(old_summary, raw_records, raw_workouts, roles)
