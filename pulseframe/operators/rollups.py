"""Stored daily summaries of readings, and the weeks and months made from them.

A day's summary holds a quantile sketch, which can be merged with others, next to
the exact count, minimum and maximum. Raw rows are therefore read once, however
many periods are asked for later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions import columns as C

# Size of a sketch: quantiles are off by about 0.25 % of the readings, also after merging.
SKETCH_SIZE = 2000
DAILY_SUMMARY = "subject_id string, kind string, readings bigint, least double, greatest double, sketch binary, day date"


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One summary per subject, kind and day of ``readings`` (subject_id, kind, day, value)."""
    return readings.groupBy("subject_id", "kind", "day").agg(
        F.count("value").alias("readings"), F.min("value").alias("least"), F.max("value").alias("greatest"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"), F.min("least").alias("least"), F.max("greatest").alias("greatest"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def period_quartiles(summaries: DataFrame) -> DataFrame:
    """Quartiles per week and month of daily summaries, for each subject and, with a null subject_id, for everybody.

    A week ends on Sunday. Everybody's sketches are merged from those per subject, in
    part before the shuffle, so a task never holds more than a few sketches at once.
    """
    periods = F.array(F.struct(F.lit("week").alias("period"), C.week_ending("day").alias("period_end")),
                      F.struct(F.lit("month").alias("period"), F.last_day("day").alias("period_end")))
    keys = ["kind", "period", "period_end"]
    each = _merged(summaries.select("*", F.inline(periods)), "subject_id", *keys)
    everybody = _merged(each, *keys).withColumn("subject_id", F.lit(None).cast("string"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
                 for name, q in (("Q1", 0.25), ("Median", 0.5), ("Q3", 0.75))]
    return each.unionByName(everybody).select("subject_id", *keys, "readings", F.col("least").alias("Min"), *quartiles,
                                              F.col("greatest").alias("Max"))
