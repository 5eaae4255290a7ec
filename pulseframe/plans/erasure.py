"""Carry out deletion requests: landed and derived tables without the people listed.

The tables are written to a new folder that never held the people's rows, and
the derived tables are built anew from what is left there, because a person's
archive can hold rows that name somebody else. Once the job is through, other
jobs read the new folder and the old one can be removed as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.plans import incremental, refresh
from pulseframe.session import materialise, run_folder
from pulseframe.sinks import tables as sinks
from pulseframe.sources import tables

REQUESTS = ("9c2e4b71-5d0a-4fff-b3e8-0a1d6c7f2e90",)  # people to erase unless others are named
LANDED = ("exports", "raw_records", "raw_workouts")


def erase_landed(spark: SparkSession, tables_dir: str, target_dir: str,
                 subjects: Sequence[str] = REQUESTS) -> DataFrame:
    """Write the three landed tables without the ``subjects`` (exact ids) to ``target_dir``.

    Rows go that name one of them or belong to one of their archives; all
    others stay as they are, repeats included. Returns table_name,
    rows_before, rows_erased and rows_left.
    """
    listed = F.coalesce(F.col("subject_id").isin(*subjects), F.lit(False))
    archives = tables.sized_archives(materialise(
        tables.read_table(spark, tables_dir, "exports").where(listed).select("export_id")))
    counts = []
    for name in LANDED:
        rows = tables.read_table(spark, tables_dir, name)
        left = sinks.overwrite_table(rows.where(~listed).join(archives, "export_id", "left_anti").select(*rows.columns),
                                     tables.table_path(target_dir, name))
        before = rows.count()
        counts.append((name, before, before - left, left))
    return spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")


def erase_subjects(spark: SparkSession, tables_dir: str, target_dir: str,
                   subjects: Sequence[str] = REQUESTS) -> DataFrame:
    """Write all tables without the ``subjects`` to ``target_dir``, a new folder for this request.

    The landed tables come first, then the five report tables and the record
    history (``record_history``). A stopped job is run again with the same
    folder. Returns the counts of :func:`erase_landed`.
    """
    counts = erase_landed(spark, tables_dir, target_dir, subjects)
    refresh.refresh_reports(spark, target_dir, refresh.table_locations(target_dir))
    incremental.merge_into_history(spark, target_dir, f"{target_dir}/record_history",
                                   tables.readable_exports(tables.read_table(spark, target_dir, "exports")))
    return counts


def subject_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the people in ``REQUESTS``; the tables go to a fresh folder of the shared work root."""
    return erase_subjects(spark, tables_dir, run_folder(spark, "erasure"))


_LISTED = ", ".join(f"'{s}'" for s in REQUESTS)

SUBJECT_ERASURE_SQL = f"""
WITH gone AS (SELECT export_id FROM exports WHERE subject_id IN ({_LISTED})),
r AS (
  SELECT 'exports' AS table_name, subject_id, export_id FROM exports
  UNION ALL SELECT 'raw_records', subject_id, export_id FROM raw_records
  UNION ALL SELECT 'raw_workouts', subject_id, export_id FROM raw_workouts)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_erased,
       count(*) FILTER (WHERE NOT erased) AS rows_left
FROM (SELECT table_name, subject_id IN ({_LISTED}) OR export_id IN (SELECT export_id FROM gone) AS erased FROM r)
GROUP BY table_name
"""
