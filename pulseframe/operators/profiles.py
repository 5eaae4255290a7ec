"""Groups of days by the hours in which people move."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.session import materialise

HOURS = 24
STARTS = 6  # k-means runs from different first centres, of which the best counts


def day_shapes(steps: DataFrame) -> DataFrame:
    """Total steps and the share of each clock hour, from rows of subject_id, day, hour and steps."""
    hourly = steps.groupBy("subject_id", "day", "hour").agg(C.exact_sum(F.col("steps")).alias("steps"))
    daily = hourly.groupBy("subject_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "steps"))).alias("hours"))
    by_hour = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                          lambda h: F.coalesce(F.try_element_at("hours", h), F.lit(0.0)))
    total = F.aggregate("by_hour", F.lit(0.0), lambda a, x: a + x)
    return (daily.select("subject_id", "day", by_hour.alias("by_hour")).withColumn("steps", total)
            .select("subject_id", "day", "steps", F.transform("by_hour", lambda x: x / F.col("steps")).alias("shape")))


def day_profiles(shapes: DataFrame, profiles: int = 4) -> DataFrame:
    """The profile (1 to ``profiles``) of each day of ``shapes``; lower numbers move earlier in the day.

    Days are sorted before they are clustered, and the starts are fixed, so a rerun gives the same.
    """
    rows = materialise(shapes.withColumn("features", array_to_vector("shape"))
                       .repartition("subject_id").sortWithinPartitions("subject_id", "day"))
    out = ["subject_id", "day", "steps"]
    if rows.isEmpty():
        return rows.select(*out, F.lit(None).cast("int").alias("profile"))
    models = [KMeans(k=profiles, seed=seed, maxIter=100, tol=1e-6).fit(rows) for seed in range(STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    mean_hour = [sum(hour * share for hour, share in enumerate(centre)) for centre in best.clusterCenters()]
    order = sorted(range(len(mean_hour)), key=mean_hour.__getitem__)
    number = F.array(*[F.lit(order.index(i) + 1) for i in range(len(order))])
    return best.transform(rows).select(*out, F.get(number, F.col("prediction")).alias("profile"))
