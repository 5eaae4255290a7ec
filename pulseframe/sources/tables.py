"""Readers for the parsed landing tables and the choice of each person's current archive.

The landing area is described by three tables: ``exports`` (one row per archive
file), ``raw_records`` and ``raw_workouts`` (one row per XML element, every
attribute kept as text). Readers pin explicit schemas so no job infers types,
and every job selects only the columns it needs so Parquet reads stay pruned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions import vocab
from pulseframe.operators.joins import broadcast_if_small

STAT_STRUCT = T.StructType([
    T.StructField(n, T.StringType())
    for n in ("type", "start_date", "end_date", "average", "minimum", "maximum", "sum", "unit")
])
META_STRUCT = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("subject_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("export_date", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("members", T.ArrayType(T.StringType())),
])

RAW_RECORDS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("subject_id", T.StringType()),
    T.StructField("parent_tag", T.StringType()),
] + [T.StructField(n, T.StringType()) for n in (
    "type", "source_name", "source_version", "device", "unit",
    "creation_date", "start_date", "end_date", "value")])

RAW_WORKOUTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("subject_id", T.StringType()),
] + [T.StructField(n, T.StringType()) for n in (
    "workout_activity_type", "duration", "duration_unit", "source_name", "source_version",
    "device", "creation_date", "start_date", "end_date")] + [
    T.StructField("statistics", T.ArrayType(STAT_STRUCT)),
    T.StructField("metadata", T.ArrayType(META_STRUCT)),
])

# Cuffs and the later sign-up deliver their records in tables of their own.
SCHEMAS = {"exports": EXPORTS_SCHEMA, "raw_records": RAW_RECORDS_SCHEMA, "raw_workouts": RAW_WORKOUTS_SCHEMA,
           "cuff_records": RAW_RECORDS_SCHEMA, "signup_records": RAW_RECORDS_SCHEMA}

# The record columns that identify one reading as exact text.
RECORD_IDENTITY = ("subject_id", "type", "source_name", "source_version", "device", "unit",
                   "creation_date", "start_date", "end_date", "value")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table with its pinned schema, in whatever runs it was written."""
    rows = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return rows.select(*SCHEMAS[name].fieldNames())


def has_document(members: str | Column = "members", member: str = vocab.DOCUMENT_MEMBER) -> Column:
    """True when an archive's member list holds the XML document (exact, case-sensitive)."""
    m = F.col(members) if isinstance(members, str) else members
    return F.coalesce(F.exists(m, lambda x: F.coalesce(x == F.lit(member), F.lit(False))), F.lit(False))


def newest_archives(exports: DataFrame) -> DataFrame:
    """Each subject's newest archive, readable or not.

    Newest is the latest ``modification_time``, ties to the greatest ``path`` in
    binary order. A max over a struct is an ordinary aggregate, so this is a
    map-side-combined group-by rather than a window sort: a person with many
    archives costs one partial-aggregate row per task.

    Columns: subject_id, export_id, path, modification_time, has_document, archives.
    """
    pick = F.max(F.struct(
        F.col("modification_time"), F.col("path"), F.col("export_id"),
        has_document("members").alias("has_document"),
    )).alias("_newest")
    return (exports.groupBy("subject_id")
            .agg(pick, F.count(F.lit(1)).alias("archives"))
            .select("subject_id", "_newest.export_id", "_newest.path", "_newest.modification_time",
                    "_newest.has_document", "archives"))


def current_exports(exports: DataFrame) -> DataFrame:
    """The current export of each subject: its newest archive, when that holds the document.

    A subject whose newest archive is broken has no current export; an older good
    archive is not used instead. Columns: export_id, subject_id.
    """
    return newest_archives(exports).where(F.col("has_document")).select("export_id", "subject_id")


def restrict_to(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Keep the rows whose ``export_id`` is in a set of archives (a left semi join).

    Archive lists have at most one row per subject; pass one prepared by
    :func:`sized_archives` (or :func:`current_archives`) to have it broadcast
    after a size check, so raw rows are filtered in the scan stage without
    being shuffled. When the raw tables are stored partitioned by
    ``export_id`` the same join prunes files through dynamic partition pruning.
    """
    return rows.join(archives.select("export_id"), "export_id", "left_semi")


def sized_archives(archives: DataFrame) -> DataFrame:
    """An archive list counted once and marked for broadcast while it is small."""
    return broadcast_if_small(archives)


def current_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subject's current export (export_id, subject_id), sized for joining."""
    return sized_archives(current_exports(read_table(spark, tables_dir, "exports")))


def ends_on_or_after(day: dt.date | None) -> Column:
    """A Parquet-pushable bound on the raw end-time text for rows that can land on ``day`` or later.

    Readable time text starts with its ISO date, so comparing the text with
    the day before ``day`` (one day of slack for the sleep shift) keeps every
    row whose local, possibly shifted, end date is ``day`` or later. It is a
    plain string comparison, so the Parquet reader prunes row groups with it.
    """
    if day is None:
        return F.lit(True)
    return F.col("end_date") >= F.lit((day - dt.timedelta(days=1)).isoformat())


def type_may_be(kinds) -> Column:
    """A Parquet-pushable test that keeps every raw record whose kind can be one of ``kinds``.

    The kind is the type text after its first 24 characters, so the type must
    end with it; the exact kind test still follows after cleaning.
    """
    test = None
    for kind in kinds:
        part = F.col("type").endswith(kind)
        test = part if test is None else (test | part)
    return test if test is not None else F.lit(True)


def current_records(spark: SparkSession, tables_dir: str, top_level: bool = True,
                    archives: DataFrame | None = None, since: dt.date | None = None,
                    kinds=None, names: Sequence[str] = ("raw_records",)) -> DataFrame:
    """Raw record rows of every subject's current export (top-level elements by default).

    ``since``: only rows that can end on that day or later are needed;
    ``kinds``: only rows whose kind can be one of these are needed;
    ``names``: the tables of records to read.
    """
    raw = reduce(DataFrame.unionByName, [read_table(spark, tables_dir, name) for name in names])
    raw = raw.where(ends_on_or_after(since))
    if kinds:
        raw = raw.where(type_may_be(kinds))
    if top_level:
        raw = raw.where(F.col("parent_tag").isNull())
    return restrict_to(raw, archives if archives is not None else current_archives(spark, tables_dir))


def current_workouts(spark: SparkSession, tables_dir: str, archives: DataFrame | None = None,
                     since: dt.date | None = None) -> DataFrame:
    """Raw workout rows of every subject's current export (``since`` as for records)."""
    raw = read_table(spark, tables_dir, "raw_workouts").where(ends_on_or_after(since))
    return restrict_to(raw, archives if archives is not None else current_archives(spark, tables_dir))


def readable_exports(exports: DataFrame) -> DataFrame:
    """Archives that hold the document, with their order key per subject."""
    return exports.where(has_document("members"))
