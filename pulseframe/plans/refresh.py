"""The full refresh: newest archive per subject in, the five report tables out.

``refresh_reports`` is the job a data team schedules. It reads the parsed
landing tables, cleans the current exports, builds the five reports, binds each
to its declared schema and replaces the tables. All five results are
materialised (checkpointed to the shared checkpoint folder) before the first
table is touched, so an input that fails to read leaves every existing table
as it was, and a rerun after a stop rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions import vocab
from pulseframe.operators import clean as clean_ops
from pulseframe.operators import daily as daily_ops
from pulseframe.operators import inventory
from pulseframe.operators import reports as report_ops
from pulseframe.operators.quantiles import FIVE_NUMBER, exact_quantiles
from pulseframe.plans import sqlparts as S
from pulseframe.session import materialise, run_folder
from pulseframe.sinks import tables as sinks
from pulseframe.sinks import versions
from pulseframe.sources import tables

SORT_KEYS = {
    "health_record": ["subject_id", "EndDate"],
    "workouts_grouped": ["subject_id", "end_date", "workout_activity_type"],
    "vo2max": ["subject_id", "end_date"],
    "sleep_boxplots": ["subject_id", "WeekEndingDate"],
    "regimen_boxplots": ["subject_id", "Regimen"],
}


def build_reports(raw_records: DataFrame, raw_workouts: DataFrame,
                  start: dt.date = vocab.REPORT_START) -> dict[str, DataFrame]:
    """The daily summary, grouped workouts and VO2 max tables from current raw rows (lazy).

    The daily summary reads only rows that can end on ``start`` or later (a
    bound the Parquet reader applies); VO2 max has no cutoff but reads only
    rows whose type can be VO2 max. The weekly and regimen reports come from
    the daily summary afterwards (see ``reports_from_daily``).
    """
    recent = raw_records.where(tables.ends_on_or_after(start))
    health = daily_ops.health_record(clean_ops.clean_records(recent),
                                     clean_ops.clean_workouts(raw_workouts.where(tables.ends_on_or_after(start))),
                                     start)
    return {"health_record": health,
            "workouts_grouped": report_ops.workouts_grouped(clean_ops.clean_workouts(raw_workouts)),
            "vo2max": report_ops.vo2max(clean_ops.clean_records(vo2max_candidates(raw_records), sleep_values=()))}


def vo2max_candidates(raw_records: DataFrame) -> DataFrame:
    """Raw rows whose type can name VO2 max (a type-suffix test the Parquet reader applies)."""
    return raw_records.where(tables.type_may_be([vocab.VO2_MAX]))


def reports_from_daily(health: DataFrame, weekly_after: dt.date = vocab.WEEKLY_REPORT_AFTER,
                       split: dt.date = vocab.REGIMEN_SPLIT) -> dict[str, DataFrame]:
    """The weekly sleep and regimen distributions derived from a (materialised) daily summary."""
    weeks = health.select("subject_id", "WeekEndingDate", "TotalSleepHours") \
        .where(F.col("WeekEndingDate") > F.lit(weekly_after))
    sleep = exact_quantiles(weeks, ["subject_id", "WeekEndingDate"], "TotalSleepHours", FIVE_NUMBER)
    days = health.where(F.col("StrengthTrainingMinutes") > 0).select(
        "subject_id", report_ops.regimen_label("EndDate", split).alias("Regimen"), "StrengthTrainingMinutes")
    regimen = exact_quantiles(days, ["subject_id", "Regimen"], "StrengthTrainingMinutes", FIVE_NUMBER)
    return {"sleep_boxplots": sleep, "regimen_boxplots": regimen}


def stage_reports(raw_records: DataFrame, raw_workouts: DataFrame) -> dict[str, DataFrame]:
    """Build and materialise the five reports from current raw rows, each bound to its declared schema."""
    staged = {name: materialise(sinks.conform(df, sinks.REPORT_SCHEMAS[name]))
              for name, df in build_reports(raw_records, raw_workouts).items()}
    for name, df in reports_from_daily(staged["health_record"]).items():
        staged[name] = materialise(sinks.conform(df, sinks.REPORT_SCHEMAS[name]))
    return {name: staged[name] for name in vocab.REPORT_TABLES}


def refresh_reports(spark: SparkSession, tables_dir: str, targets: dict[str, str],
                    rejected_location: str | None = None, exports: DataFrame | None = None,
                    fmt: str = "parquet", options: dict[str, str] | None = None,
                    versioned: bool = True, quarantine_location: str | None = None) -> DataFrame:
    """Replace the five report tables from each subject's newest archive.

    ``targets`` maps each report name to its location (an unknown or missing
    key is an error). Subjects whose newest archive lacks the document are
    written to ``rejected_location`` when given; rows that cleaning cannot
    read go to ``quarantine_location`` (parts ``records`` and ``workouts``).
    Tables are written as
    committed versions (see ``sinks.versions``; read them with
    ``read_reports``), or overwritten in place with ``versioned=False``.
    Returns (table_name, rows).
    """
    for name in vocab.REPORT_TABLES:
        sinks.resolve_table(targets, name)
    exports = exports if exports is not None else tables.read_table(spark, tables_dir, "exports")
    newest = tables.newest_archives(exports)
    current = tables.sized_archives(newest.where(F.col("has_document")).select("export_id", "subject_id"))
    raw_records = tables.read_table(spark, tables_dir, "raw_records").where(F.col("parent_tag").isNull())
    raw_records = tables.restrict_to(raw_records, current)
    raw_workouts = tables.restrict_to(tables.read_table(spark, tables_dir, "raw_workouts"), current)
    staged = stage_reports(raw_records, raw_workouts)
    if quarantine_location:
        versions.write_next(spark, quarantine_location,
                            {"records": inventory.record_quarantine(raw_records),
                             "workouts": inventory.workout_quarantine(raw_workouts)}, fmt, options=options)
    if rejected_location:
        rejected = newest.where(~F.col("has_document")).select("subject_id", "export_id", "path",
                                                               "modification_time")
        _write(rejected, rejected_location, fmt, options, ["subject_id"], versioned)
    counts = [(name, _write(df, sinks.resolve_table(targets, name), fmt, options, SORT_KEYS[name], versioned))
              for name, df in staged.items()]
    return spark.createDataFrame(counts, sinks.LOAD_COUNTS_SCHEMA)


def _write(df: DataFrame, location: str, fmt: str, options: dict[str, str] | None, sort_by: list[str],
           versioned: bool) -> int:
    if not versioned:
        return sinks.overwrite_table(df, location, fmt, options, sort_by)
    _, rows = versions.write_next(df.sparkSession, location, {None: df}, fmt, {None: sort_by}, options)
    return rows[None]


def replace_report(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace one report table with ``df`` (a committed version) and read it back."""
    schema = sinks.REPORT_SCHEMAS[name]
    _write(sinks.conform(df, schema), location, "parquet", None, SORT_KEYS[name], versioned=True)
    return versions.read_current(df.sparkSession, location, schema)


def table_locations(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in vocab.REPORT_TABLES}


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take each subject's newest archive and replace the five report tables; rows per table.

    The tables are written under a fresh folder of the shared work root.
    """
    root = run_folder(spark, "refresh_all")
    return refresh_reports(spark, tables_dir, table_locations(root), rejected_location=f"{root}/_rejected",
                           quarantine_location=f"{root}/_quarantine")


REFRESH_ALL_SQL = S.WITH + S.HEALTH_RECORD_CTE + """
, wg AS (SELECT DISTINCT subject_id, end_date,
                CASE WHEN workout_activity_type = 'TraditionalStrengthTraining' THEN 'StrengthTraining'
                     ELSE workout_activity_type END AS a
         FROM clean_workouts WHERE end_date IS NOT NULL AND workout_activity_type IS NOT NULL)
SELECT 'health_record' AS table_name, count(*) AS rows FROM health_record
UNION ALL SELECT 'workouts_grouped', count(*) FROM wg
UNION ALL SELECT 'vo2max', count(*) FROM clean_records WHERE type = 'VO2Max'
UNION ALL SELECT 'sleep_boxplots', count(*) FROM (SELECT DISTINCT subject_id, WeekEndingDate FROM health_record
                                                  WHERE WeekEndingDate > DATE '2024-11-17')
UNION ALL SELECT 'regimen_boxplots', count(*) FROM (
  SELECT DISTINCT subject_id, EndDate < DATE '2024-12-31' FROM health_record WHERE StrengthTrainingMinutes > 0)
"""


def read_reports(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The current (latest committed) version of each report table under ``root``."""
    return {name: versions.read_current(spark, loc, sinks.REPORT_SCHEMAS[name], fmt=fmt)
            for name, loc in table_locations(root).items()}

