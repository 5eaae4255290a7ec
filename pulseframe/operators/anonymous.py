"""Summaries that can be published, since every row covers at least ``k`` people.

The plane of day and value is cut into rectangles: first into runs of days, then
each run into ranges of values. Every run is closed as soon as it covers ``k``
people, and what is left over at the end joins the last one. No rectangle can
then be cut further: whatever lies before (or after) a cut is part of a run that
was still too small.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def closed_runs(places: Iterable[Iterable[str]], k: int) -> list[int]:
    """The number of the run that each place belongs to, given the people found at each.

    Fewer than ``k`` people in all make no run; every place then gets -1.
    """
    runs, covered, run = [], set(), 0
    for found in places:
        covered.update(found)
        runs.append(run)
        if len(covered) >= k:
            covered, run = set(), run + 1
    return [min(r, run - 1) for r in runs]


def _with_runs(rows: DataFrame, within: list[str], along: str, name: str, k: int) -> DataFrame:
    """``rows`` with the number of their run of ``along`` inside each group ``within``.

    Of each place only ``k`` people are looked at, which is enough to close a run, so a
    task gets at most ``k`` short rows for each day, or each value of a run of days.
    """
    place = [*within, along]
    first = Window.partitionBy(*place).orderBy("subject_id")
    few = (rows.select(*place, "subject_id").distinct().withColumn("nth", F.row_number().over(first))
           .where(F.col("nth") <= k).groupBy(*place).agg(F.collect_list("subject_id").alias("people")))

    def number(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(along)
        return group.drop(columns="people").assign(**{name: closed_runs(group["people"], k)})

    types = dict(rows.dtypes)
    schema = ", ".join([*[f"{c} {types[c]}" for c in place], f"{name} int"])
    return rows.join(few.groupBy(*within).applyInPandas(number, schema), place)


def grouped_days(days: DataFrame, k: int = 5) -> DataFrame:
    """Groups of person-days that cover at least ``k`` people each, without their ids.

    ``days`` has one row per subject_id and day with a value. Columns: first_day, last_day,
    lowest, highest, people, person_days and mean_value. The ranges of two groups never
    overlap in both day and value. With fewer than ``k`` people in all there is no row.
    """
    by_day = _with_runs(days.select("subject_id", "day", "value"), [], "day", "slice", k).where("slice >= 0")
    return (_with_runs(by_day, ["slice"], "value", "part", k).groupBy("slice", "part")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.min("value").alias("lowest"),
                 F.max("value").alias("highest"), F.countDistinct("subject_id").alias("people"),
                 F.count("*").alias("person_days"), F.avg("value").alias("mean_value"))
            .drop("slice", "part"))


def withheld(days: DataFrame, groups: DataFrame) -> DataFrame:
    """One row with the people and person_days of ``days`` that ``groups`` leaves out.

    Either everybody is covered or, when there are too few people, nobody.
    """
    covered = groups.agg(F.coalesce(F.sum("person_days"), F.lit(0)).alias("covered"))
    total = days.agg(F.countDistinct("subject_id").alias("people"), F.count("*").alias("person_days"))
    left = F.col("person_days") - F.col("covered")
    return total.join(F.broadcast(covered)).select(
        F.when(left > 0, F.col("people")).otherwise(0).alias("people"), left.alias("person_days"))
