"""Common orders of activities within a week, by sequential pattern mining."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.session import materialise


def weekly_sequences(workouts: DataFrame) -> DataFrame:
    """activities (ARRAY<STRING>, in order of time) of each subject and week, Monday to Sunday.

    ``workouts`` has subject_id, activity, day and at (the end in seconds). Activities
    that end at one moment count once each, in alphabetical order.
    """
    ordered = F.array_sort(F.collect_set(F.struct("at", "activity")))
    return (workouts.groupBy("subject_id", F.date_trunc("week", "day").alias("week"))
            .agg(ordered["activity"].alias("activities")))


def common_sequences(weeks: DataFrame, share: float = 0.05, least: int = 3) -> DataFrame:
    """Patterns of two or more activities that many ``weeks`` (activities) hold in this order, with gaps or without.

    Columns: pattern, weeks (at least ``least`` and ``share`` of all) and share.
    """
    weeks = materialise(weeks.select(F.transform("activities", lambda a: F.array(a)).alias("sequence")))
    total, longest = weeks.agg(F.count("*"), F.max(F.size("sequence"))).first()
    if not total:
        return weeks.sparkSession.createDataFrame([], "pattern array<string>, weeks bigint, share double")
    # Exact for shares such as 5 %, whose product with a whole number can lie just beside a whole one.
    needed = max(math.ceil(round(share * total, 6)), least)
    if needed > total:
        return weeks.sparkSession.createDataFrame([], "pattern array<string>, weeks bigint, share double")
    found = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=max(longest, 1),
                       sequenceCol="sequence").findFrequentSequentialPatterns(weeks)
    return found.where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("pattern"), F.col("freq").alias("weeks"), (F.col("freq") / total).alias("share"))
