"""Tables kept as committed versions, for jobs that rewrite a table from its own contents.

A merge (replace some subjects' rows, add new history) reads the current
table and writes the next one. Writing it in place would lose rows if the job
stopped after the old files were removed. Instead every write goes to a new
folder ``<location>/v=<n>`` and becomes current only when a row for ``n`` is
appended to ``<location>/_commits`` afterwards. A stopped job leaves an
uncommitted folder that the rerun overwrites, so reruns neither lose nor
duplicate rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                               T.StructField("committed_at", T.TimestampType())])


def committed_version(spark: SparkSession, location: str) -> int | None:
    """The latest committed version of a table, or None before the first commit."""
    try:
        commits = spark.read.schema(COMMITS_SCHEMA).parquet(f"{location}/_commits")
    except AnalysisException:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None or row.v is None else int(row.v)


def version_path(location: str, version: int, part: str | None = None) -> str:
    base = f"{location}/v={version}"
    return base if part is None else f"{base}/{part}"


def read_current(spark: SparkSession, location: str, schema: T.StructType, part: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """The latest committed version (empty with ``schema`` before the first commit)."""
    version = committed_version(spark, location)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(version_path(location, version, part))


def write_next(spark: SparkSession, location: str, parts: dict[str | None, DataFrame], fmt: str = "parquet",
               sort_by: dict[str | None, list[str]] | None = None,
               options: dict[str, str] | None = None) -> tuple[int, dict[str | None, int]]:
    """Write the next version of a table (one or more named parts) and commit it.

    Returns the version number and the rows written per part (observed during
    the writes). The frames may read the current version, which stays as it is.
    """
    version = (committed_version(spark, location) or 0) + 1
    rows = {}
    for part, df in parts.items():
        obs = Observation()
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        keys = (sort_by or {}).get(part)
        if keys:
            out = out.sortWithinPartitions(*keys)
        out.write.format(fmt).options(**(options or {})).mode("overwrite").save(version_path(location, version, part))
        rows[part] = int(obs.get["rows"])
    commit = spark.range(1).select(F.lit(version).cast("long").alias("version"),
                                   F.current_timestamp().alias("committed_at"))
    commit.coalesce(1).write.mode("append").parquet(f"{location}/_commits")
    return version, rows
