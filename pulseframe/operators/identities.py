"""People who are present under two ids, found by the readings that both ids share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import materialise

READING = ["type", "start_date", "end_date", "value"]
HASHES, BAND = 40, 2


def linked_subjects(records: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of subject ids of which at least ``least`` of all their readings are shared.

    A reading is a distinct combination of type, start, end and value among an
    id's top-level ``records``; rows with a null in it are left out. Columns:
    subject_a (the smaller id), subject_b, shared and similarity (shared readings by
    those of either id).

    Every id gets a MinHash signature, made with the readings' partial aggregation.
    Ids that agree in a band of two values become candidates, and their readings are
    then counted exactly. A pair at a similarity of 0.5 is missed once in 300 times,
    more similar ones less often. Readings are compared by 64-bit hashes.
    """
    draw = random.Random(1)
    readings = materialise(records.where(F.col("parent_tag").isNull()).dropna(subset=["subject_id", *READING])
                           .select("subject_id", F.xxhash64(*READING).alias("reading")).distinct())
    # A hash XORed with a random number is as good as another hash, and cheaper.
    least_hashes = [F.min(F.col("reading").bitwiseXOR(F.lit(draw.getrandbits(64) - (1 << 63)))) for _ in range(HASHES)]
    signed = materialise(readings.groupBy("subject_id").agg(F.count("*").alias("n"),
                                                            F.array(*least_hashes).alias("signature")))
    bands = F.array(*[F.xxhash64(F.lit(i), *[F.col("signature")[i + j] for j in range(BAND)])
                      for i in range(0, HASHES, BAND)])
    banded = signed.select("subject_id", "n", F.explode(bands).alias("band"))
    other = banded.select(F.col("subject_id").alias("subject_b"), F.col("n").alias("n_b"), "band")
    pairs = materialise(banded.withColumnsRenamed({"subject_id": "subject_a", "n": "n_a"}).join(other, "band")
                        .where("subject_a < subject_b").drop("band").distinct())
    first = readings.withColumnRenamed("subject_id", "subject_a").join(broadcast_if_small(pairs), "subject_a")
    both = first.join(readings.withColumnRenamed("subject_id", "subject_b"), ["subject_b", "reading"])
    counted = both.groupBy("subject_a", "subject_b", "n_a", "n_b").agg(F.count("*").alias("shared"))
    similarity = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    return counted.select("subject_a", "subject_b", "shared", similarity.alias("similarity")).where(
        F.col("similarity") >= least)
