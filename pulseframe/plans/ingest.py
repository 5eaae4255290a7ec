"""Parse a landing area of zipped exports into the three landing tables.

The tables ``exports``, ``raw_records`` and ``raw_workouts`` lie under a tables
folder, where every other job reads them, and are partitioned by the run that
wrote their rows. ``ingest_landing`` builds them anew from all archives;
``ingest_new_archives`` adds a run with those that are not in yet. Parsed elements
are written once and split by tag on read, so each archive is parsed exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions import vocab
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import materialise, run_folder
from pulseframe.sources import archives, tables


def ingest_landing(spark: SparkSession, landing_dir: str, tables_dir: str) -> dict[str, int]:
    """Write the landing tables for every archive under ``landing_dir``; returns row counts.

    A damaged zip file is listed in ``exports`` without members, so refreshes
    skip and report it. A landing area without any archive is an error, and so
    is malformed XML in an archive that holds the document (the task fails and
    nothing is written).
    """
    listed = archives.list_archives(spark, landing_dir)
    exports = materialise(archives.archive_info(listed).select(*tables.EXPORTS_SCHEMA.fieldNames()))
    if exports.isEmpty():
        raise FileNotFoundError(f"no export archives under {landing_dir}")
    readable = exports.where(tables.has_document("members"))
    staging = run_folder(spark, "ingest")
    archives.scan_archives(readable).write.mode("overwrite").parquet(staging)
    elements = spark.read.parquet(staging)
    outputs: dict[str, DataFrame] = {
        "exports": exports,
        "raw_records": archives.records_of(elements),
        "raw_workouts": archives.workouts_of(elements),
    }
    counts = {}
    for name, df in outputs.items():
        df.withColumn("run", F.lit(0)).write.mode("overwrite").partitionBy("run").parquet(
            tables.table_path(tables_dir, name))
        counts[name] = tables.read_table(spark, tables_dir, name).count()
    return counts


def archives_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``exports`` with the run that took each archive in; empty before the first run."""
    schema = T.StructType([*tables.EXPORTS_SCHEMA.fields, T.StructField("run", T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(tables.table_path(tables_dir, "exports"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ingest_new_archives(spark: SparkSession, landing_dir: str, tables_dir: str,
                        member: str = vocab.DOCUMENT_MEMBER) -> int | None:
    """Parse the archives under ``landing_dir`` that no earlier run handled and add their rows to the landing tables.

    Returns the number of the run, or None when there is nothing new.

    Truncated and unreadable archives don't stop the others: they are listed in
    ``exports`` without the document among their members and leave no rows, so all
    jobs skip and report them. Files of earlier runs stay untouched. A run's rows
    of ``exports`` are written last and as one file, and only archives listed there
    count as handled. A run that stops before that is repeated under the same number
    and writes the same partitions again, so nothing is lost or there twice.
    """
    handled = archives_by_run(spark, tables_dir)
    listed = archives.list_archives(spark, landing_dir)
    new = materialise(listed.join(handled.select("export_id"), "export_id", "left_anti"))
    if new.isEmpty():
        return None
    run = 1 + (handled.agg(F.max("run")).first()[0] or 0)
    exports = materialise(archives.archive_info(new, member))
    staging = run_folder(spark, "ingest")
    archives.scan_archives(exports.where(tables.has_document("members", member)), member, mark_damaged=True) \
        .write.parquet(staging)
    elements = spark.read.parquet(staging)
    damaged = broadcast_if_small(elements.where(F.col("tag") == archives.DAMAGED).select("export_id"))
    whole = elements.join(damaged, "export_id", "left_anti")

    def write(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{tables.table_path(tables_dir, name)}/run={run}")

    write(archives.records_of(whole), "raw_records")
    write(archives.workouts_of(whole), "raw_workouts")
    members = F.when(F.col("damaged"), F.array_remove("members", member)).otherwise(F.col("members"))
    write(exports.join(damaged.withColumn("damaged", F.lit(True)), "export_id", "left")
          .withColumn("members", members).select(*tables.EXPORTS_SCHEMA.fieldNames()).coalesce(1), "exports")
    return run


def ingest_report(spark: SparkSession, tables_dir: str, member: str = vocab.DOCUMENT_MEMBER) -> DataFrame:
    """What became of each archive.

    Columns: export_id, subject_id, path, run, status ('loaded' or 'rejected'), and
    record_rows and workout_rows, the rows that the landing tables hold from it.
    """
    def rows(name: str, count: str) -> DataFrame:
        return tables.read_table(spark, tables_dir, name).groupBy("export_id").agg(F.count("*").alias(count))

    status = F.when(tables.has_document("members", member), "loaded").otherwise("rejected")
    return (archives_by_run(spark, tables_dir).join(rows("raw_records", "record_rows"), "export_id", "left")
            .join(rows("raw_workouts", "workout_rows"), "export_id", "left").fillna(0, ["record_rows", "workout_rows"])
            .select("export_id", "subject_id", "path", "run", status.alias("status"), "record_rows", "workout_rows"))
