"""The report tables derived next to the daily summary, and what goes with good sleep."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators import daily
from pulseframe.operators.quantiles import FIVE_NUMBER, exact_quantiles


def workouts_grouped(workouts: DataFrame, relabel: dict[str, str] = vocab.ACTIVITY_RELABEL) -> DataFrame:
    """Workout minutes per subject, day and activity, for every activity and date.

    Input: cleaned workouts. The strength activity is relabelled; minutes are
    summed with nulls skipped (0 when all are null). No date cutoff and no link
    to record days.
    """
    act = C.relabel("workout_activity_type", relabel)
    rows = workouts.select("subject_id", "end_date", act.alias("workout_activity_type"), "duration")
    rows = rows.where(F.col("end_date").isNotNull() & F.col("workout_activity_type").isNotNull())
    return (rows.groupBy("subject_id", "end_date", "workout_activity_type")
            .agg(F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("duration")))


def vo2max(records: DataFrame) -> DataFrame:
    """Every VO2 max reading (cleaned records), kept as is: no dedup, no cutoff."""
    return (records.where(F.col("type") == F.lit(vocab.VO2_MAX))
            .select("subject_id", "end_date", "value"))


def sleep_boxplots(records: DataFrame, start: dt.date | None = vocab.REPORT_START,
                   weekly_after: dt.date = vocab.WEEKLY_REPORT_AFTER) -> DataFrame:
    """Min, quartiles and max of nightly total sleep per subject and week.

    Weeks end on Sundays; only weeks ending after ``weekly_after`` are kept. A week
    whose nights all lack a total keeps its row with null statistics.
    """
    nights = _nightly_totals(records, start)
    weeks = nights.select("subject_id", C.week_ending("EndDate").alias("WeekEndingDate"), "TotalSleepHours")
    weeks = weeks.where(F.col("WeekEndingDate") > F.lit(weekly_after))
    return exact_quantiles(weeks, ["subject_id", "WeekEndingDate"], "TotalSleepHours", FIVE_NUMBER)


def _nightly_totals(records: DataFrame, start: dt.date | None) -> DataFrame:
    parts = daily.record_parts(records, start)
    return (parts.groupBy(*daily.K).agg(*daily.sleep_aggregates())
            .select(*daily.K, daily.total_sleep()))


def regimen_label(day: str = "EndDate", split: dt.date = vocab.REGIMEN_SPLIT):
    return F.when(F.col(day) < F.lit(split), F.lit("A")).otherwise(F.lit("B"))


def regimen_boxplots(records: DataFrame, workouts: DataFrame, start: dt.date | None = vocab.REPORT_START,
                     split: dt.date = vocab.REGIMEN_SPLIT) -> DataFrame:
    """Distribution of daily strength minutes before (A) and from (B) the split, per subject.

    Only record days with minutes above 0 count; a regimen without such days
    has no row.
    """
    days = daily.strength_days(records, workouts, start)
    days = days.where(F.col("StrengthTrainingMinutes") > F.lit(0))
    days = days.select("subject_id", regimen_label("EndDate", split).alias("Regimen"), "StrengthTrainingMinutes")
    out = exact_quantiles(days, ["subject_id", "Regimen"], "StrengthTrainingMinutes", FIVE_NUMBER)
    return out.select("subject_id", "Min", "Q1", "Median", "Q3", "Max", "Regimen")


# What a day's summary says about habits that may go with the night after it.
HABITS = ("TotalSleepHours", "AvgRestingHeartRateBPM", "ActiveCaloriesBurned", "BasalCaloriesBurned",
          "StrengthTrainingMinutes", "RunningMinutes", "HIITMinutes", "CoreTrainingMinutes", "TotalWorkoutMinutes",
          "RunningMiles", "RunningMetersAscended")


def next_night_sleep_correlates(daily: DataFrame, habits: Sequence[str] = HABITS) -> DataFrame:
    """Pearson correlation of each habit with the next night's total sleep, per subject.

    Takes the daily summary. ``days`` counts the days that have both figures
    and whose next observed day is the next calendar day. The correlation is
    null where either figure never changes, as with fewer than two days.
    """
    following = F.lead("EndDate").over(Window.partitionBy("subject_id").orderBy("EndDate"))
    nights = daily.withColumn("_gap", F.date_diff(following, F.col("EndDate"))).where("_gap = 1").select(
        "subject_id", F.col("TotalSleepHoursNextNight").alias("sleep"), F.inline(F.array(*[
            F.struct(F.lit(h).alias("measure"), F.col(h).cast("double").alias("x")) for h in habits])))
    pairs = nights.where(F.col("x").isNotNull() & F.col("sleep").isNotNull())
    return pairs.groupBy("subject_id", "measure").agg(
        F.count(F.lit(1)).alias("days"),
        F.try_divide(F.covar_pop("x", "sleep"), F.stddev_pop("x") * F.stddev_pop("sleep")).alias("correlation"))
