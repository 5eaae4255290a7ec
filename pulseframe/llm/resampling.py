"""Quality selection by importance resampling.

Two generative models count hashed one- and two-token n-grams: one over a target
set of good documents, one over the whole corpus. The log ratio of a text's
probability under the two is its importance weight. Adding Gumbel noise and
keeping the ``k`` largest sums draws ``k`` documents without replacement in
proportion to their weights.

Counting and scoring read each text once, in tasks of bounded memory. The cut
between kept and left-out documents is found from counts per range of sums, so
documents are never sorted in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import work_root

BUCKETS = 10_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each bucket's one- and two-token n-grams occur in a text."""
    tokens = _TOKEN.findall(text or "")
    one = np.fromiter((crc32(t.encode("utf-8", "surrogatepass")) for t in tokens), np.uint64, len(tokens))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.bincount((np.concatenate([one, two >> np.uint64(20)]) % np.uint64(BUCKETS)).astype(np.int64),
                       minlength=BUCKETS)


def log_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in the documents that ``target`` lists over its share in all of ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, is_target in zip(batch["text"], batch["is_target"], strict=True):
                counts = ngram_counts(text)
                raw += counts
                if is_target:
                    good += counts
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": raw, "target": good})[raw > 0]

    listed = target.select(F.col("doc_id").alias("_listed")).where("_listed is not null").distinct()
    rows = (docs.join(broadcast_if_small(listed), F.col("doc_id") == F.col("_listed"), "left")
            .select("text", F.col("_listed").isNotNull().alias("is_target"))
            .mapInPandas(count, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())
    shares = np.ones((2, BUCKETS))  # add one to every count, so that no share is 0
    for bucket, raw, target in rows:
        shares[:, bucket] += target, raw
    shares /= shares.sum(axis=1, keepdims=True)
    return np.log(shares[0]) - np.log(shares[1])


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id and log_weight of every row of ``docs``; null and empty texts weigh 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "log_weight": [float(ngram_counts(t) @ shared.value) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(each, "doc_id bigint, log_weight double")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Gumbel noise that depends on the id and the seed alone, so a rerun task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def cut_of_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of ``column``, from counts per range (infinity for k = 0)."""
    if k <= 0:
        return float("inf")
    value = F.col(column)
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low is not None and low < high:
        # Rounding may put a value at an edge into the next range, so ranges keep their true ends.
        place = F.least(F.floor((value - low) / (high - low) * bins), F.lit(bins - 1))
        ranges = (rows.where(value.between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
                  .orderBy(F.desc("place")).collect())
        for r in ranges:
            if k <= r.n:
                low, high = r.low, r.high
                break
            k -= r.n
        else:
            return low
    return float("-inf") if low is None else low


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """doc_id, log_weight, draw and kept of every row of ``docs`` (doc_id, text).

    ``target`` lists the doc_ids of good documents, which form the target model. The ``share`` of rows with the largest draws is
    kept; rows that tie with the last of them (repeats of one doc_id) are too.
    """
    work_root(docs.sparkSession)
    drawn = (weigh(docs, log_ratios(docs, target))
             .withColumn("draw", F.col("log_weight") + gumbel(F.col("doc_id"), seed)).checkpoint())
    cut = cut_of_largest(drawn, "draw", round(share * drawn.count()))
    return drawn.withColumn("kept", F.col("draw") >= F.lit(cut))


def quality_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw from all documents towards those labelled good, as large a share as is good among the labelled."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    good = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                    labels.where("quality = 1"), share=good or 0.0)
