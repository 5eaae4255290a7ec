"""The target model counts every good document."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulseframe.llm import resampling


def test_all_good_documents_count(spark):
    """Where every document is good, both models are the same and no text weighs anything."""
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id") % 7).alias("text"))
    drawn = resampling.resample(docs.repartition(4), docs, 0.5)
    assert drawn.agg(F.max(F.abs("log_weight"))).first()[0] == 0
