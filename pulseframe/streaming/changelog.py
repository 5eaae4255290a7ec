"""An upsert table kept as a change log of micro-batches (merge on read).

Each micro-batch writes its changed rows into its own ``batch_id=<n>``
folder, overwriting that folder if the batch is retried after a failure, so a
batch is applied exactly once. The current table is the latest version of
every key: one group-by with a max over (batch_id, row), which Spark computes
with partial aggregation. ``compact`` folds the log into a single snapshot
batch when it grows long.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, location: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows as the log entry ``batch_id``."""
    batch.write.mode("overwrite").parquet(f"{location}/batch_id={batch_id}")


def _log(spark: SparkSession, location: str) -> DataFrame | None:
    try:
        return spark.read.parquet(location)
    except AnalysisException:
        return None


def current(spark: SparkSession, location: str, keys: list[str], before_batch: int | None = None,
            empty_schema: str | None = None) -> DataFrame:
    """The latest row of every key (optionally as of before ``before_batch``).

    Before the first batch the log does not exist; ``empty_schema`` then gives
    the (empty) result's schema.
    """
    log = _log(spark, location)
    if log is None:
        if empty_schema is None:
            raise FileNotFoundError(f"no change log at {location}")
        return spark.createDataFrame([], empty_schema)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, location: str, keys: list[str], snapshot_location: str) -> DataFrame:
    """Write the current table as one snapshot (to a new location) and return it."""
    snap = current(spark, location, keys)
    snap.write.mode("overwrite").parquet(snapshot_location)
    return spark.read.parquet(snapshot_location)
