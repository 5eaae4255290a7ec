"""Where a person's training changed: the best way to cut a series of training days into runs."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

EQUAL = 1e-7  # totals this close are equal

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_runs(minutes: np.ndarray) -> list[int]:
    """Where each run of the best segmentation starts.

    It has the least total of the squared differences from each run's mean and a
    penalty for every cut, which grows with the series' day-to-day noise and, slowly,
    with its length. Of equal totals the fewest cuts win, then the earliest.
    """
    n = len(minutes)
    x = minutes - np.round(minutes.mean())
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    penalty = 3 * np.log(n) * np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    # Best total and cuts of the days from each one to the end, and where the run that starts there ends.
    total, cuts, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    total[n], cuts[n] = -penalty, -1
    for start in range(n - 1, -1, -1):
        to = np.arange(start + 1, n + 1)
        added = squares[to] - squares[start] - (sums[to] - sums[start]) ** 2 / (to - start)
        each = added + penalty + total[to]
        best = to[each <= each.min() + EQUAL]
        ends[start] = best[cuts[best].argmin()]
        total[start], cuts[start] = each[ends[start] - start - 1], cuts[ends[start]] + 1
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


def change_points(training_days: DataFrame) -> DataFrame:
    """Runs of like training days per subject, from ``training_days`` (subject_id, day, minutes; a row per day).

    Columns: subject_id, regimen (from 1), first_day, last_day, training_days and
    mean_minutes. A task holds one number per day of one subject.
    """
    def runs(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = best_runs(days["minutes"].to_numpy(float))
        number = pd.Series(np.searchsorted(starts, np.arange(len(days)), side="right"), name="regimen")
        return days.groupby(number).agg(
            subject_id=("subject_id", "first"), first_day=("day", "first"), last_day=("day", "last"),
            training_days=("day", "size"), mean_minutes=("minutes", "mean")).reset_index()[
                ["subject_id", "regimen", "first_day", "last_day", "training_days", "mean_minutes"]]

    return training_days.select("subject_id", "day", "minutes").groupBy("subject_id").applyInPandas(
        runs, "subject_id string, regimen int, first_day date, last_day date, training_days bigint, mean_minutes double")
