"""As-of joins: the latest earlier reading for each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, readings: DataFrame, by: str, span: int = 30 * 86400) -> DataFrame:
    """``events`` with ``latest``, the last of ``readings`` at or before each one, or null.

    Both have ``by`` and ``at`` (whole seconds; null for an event without a known
    time), readings also ``value``, of which the greatest at one moment counts.
    ``latest`` is a struct of at and value.

    Rows are ordered within ``span`` seconds at a time. What was in force when a
    span began comes from one summary row per span, so that no task orders the
    whole history of one ``by``.
    """
    columns = [c for c in events.columns if c != by]
    reading = F.struct("at", "value")
    timeline = events.select(by, "at", F.struct(*columns).alias("event")).unionByName(
        readings.groupBy(by, "at").agg(F.max("value").alias("value")).select(by, "at", reading.alias("latest")),
        allowMissingColumns=True).withColumn("span", F.floor(F.col("at") / span))
    earlier = Window.partitionBy(by).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (timeline.groupBy(by, "span").agg(F.max("latest").alias("last"))
             .select(F.col(by).alias("_by"), F.col("span").alias("_span"), F.max("last").over(earlier).alias("before")))
    # Rows of one moment see each other, as the window's frame ends with the current moment.
    within = F.max("latest").over(Window.partitionBy(by, "span").orderBy("at"))
    known = timeline.select(by, "span", "event", within.alias("latest")).where("event is not null")
    same = F.col(by).eqNullSafe(F.col("_by")) & F.col("span").eqNullSafe(F.col("_span"))
    return known.join(spans, same, "left").select(by, "event.*", F.coalesce("latest", "before").alias("latest"))
