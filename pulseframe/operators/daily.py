"""The daily summary and its parts, keyed by (subject_id, EndDate).

A day exists when some cleaned record of any type ends on it (sleep rows on
their shifted date); workouts never add days. All per-day figures come from
conditional aggregates, so each part is one map-side-combined group-by, and the
full summary puts records and workouts through a single union + group-by
instead of a dozen joins. Only the next-night columns need a window, over the
already aggregated days of one subject (at most one row per calendar day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab

K = ["subject_id", "EndDate"]
SLEEP_COLS = [name for _, name in vocab.SLEEP_STAGE_COLUMNS]

HEALTH_RECORD_COLUMNS = (
    "subject_id", "EndDate", "Weekday", "CoreSleepHours", "DeepSleepHours", "REMSleepHours",
    "TotalSleepHours", "CoreSleepHoursNextNight", "DeepSleepHoursNextNight", "REMSleepHoursNextNight",
    "TotalSleepHoursNextNight", "AvgRestingHeartRateBPM", "ActiveCaloriesBurned", "BasalCaloriesBurned",
    "TotalCaloriesBurned", "StrengthTrainingMinutes", "RunningMinutes", "RunningMiles",
    "RunningMetersAscended", "HIITMinutes", "CoreTrainingMinutes", "TotalWorkoutMinutes", "WeekEndingDate",
    "StrengthTrained", "Ran", "HIITTrained", "CoreTrained", "Exercised",
)


def _on_or_after(day: Column, start: dt.date | None) -> Column:
    return day.isNotNull() if start is None else (day >= F.lit(start))


def calendar_columns(day: str = "EndDate") -> list[Column]:
    return [C.weekday_name(day).alias("Weekday"), C.week_ending(day).alias("WeekEndingDate")]


def date_spine(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Each subject's observed days from ``start``, with weekday and week end.

    Input: cleaned records. Output: subject_id, EndDate, Weekday, WeekEndingDate.
    """
    days = (records.select("subject_id", F.col("end_date").alias("EndDate"))
            .where(_on_or_after(F.col("EndDate"), start)).distinct())
    return days.select(*K, *calendar_columns())


def _sleep_stage_seconds(stage_token: str) -> Column:
    # A matching row with no readable duration counts 0; no matching row gives null.
    return F.when(F.col("value2") == F.lit(stage_token), F.coalesce(F.col("value"), F.lit(0.0)).cast("long"))


def _kind_value(kind: str) -> Column:
    return F.when(F.col("type") == F.lit(kind), F.coalesce(F.col("value"), F.lit(0.0)))


def record_parts(records: DataFrame, start: dt.date | None) -> DataFrame:
    """Per-row contributions of cleaned records to the daily summary (before grouping)."""
    cols = [F.col("subject_id"), F.col("end_date").alias("EndDate"), F.lit(1).alias("_record")]
    cols += [_sleep_stage_seconds(tok).alias(f"_{name}") for tok, name in vocab.SLEEP_STAGE_COLUMNS]
    cols += [_kind_value(vocab.RESTING_HEART_RATE).alias("_rhr"),
             _kind_value(vocab.ACTIVE_ENERGY).alias("_active"),
             _kind_value(vocab.BASAL_ENERGY).alias("_basal")]
    return records.select(*cols).where(_on_or_after(F.col("EndDate"), start))


def workout_parts(workouts: DataFrame, start: dt.date | None) -> DataFrame:
    """Per-row contributions of cleaned workouts to the daily summary (before grouping)."""
    act = F.col("workout_activity_type")
    cols = [F.col("subject_id"), F.col("end_date").alias("EndDate"), F.lit(0).alias("_record")]
    cols += [F.when(act == F.lit(a), F.col("duration")).alias(f"_{m}") for a, m, _ in vocab.TRACKED_ACTIVITIES]
    running = act == F.lit(vocab.RUNNING_ACTIVITY)
    cols += [F.when(running, F.col("distance_walking_running")).alias("_miles"),
             F.when(running, F.col("elevation_ascended")).alias("_climb")]
    return workouts.select(*cols).where(_on_or_after(F.col("EndDate"), start))


def sleep_aggregates() -> list[Column]:
    return [C.round1(F.sum(f"_{name}") / F.lit(3600.0)).alias(name) for name in SLEEP_COLS]


def total_sleep() -> Column:
    core, deep, rem = (F.col(n) for n in SLEEP_COLS)
    return (core + deep + rem).alias("TotalSleepHours")


def with_next_night(daily: DataFrame) -> DataFrame:
    """Copy the four sleep columns of the subject's next observed day into *NextNight.

    The next day is the next row in date order, whatever the gap; the last day
    gets nulls. The window partitions the aggregated days by subject.
    """
    w = Window.partitionBy("subject_id").orderBy("EndDate")
    nxt = [F.lead(n, 1).over(w).alias(f"{n}NextNight") for n in SLEEP_COLS + ["TotalSleepHours"]]
    return daily.select("*", *nxt)


def next_night_sleep(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Core, deep and REM sleep hours per subject and day, with the next observed night's.

    Input: cleaned records. A day lacking any row of a stage has a null stage and
    a null total.
    """
    parts = record_parts(records, start)
    daily = parts.groupBy(*K).agg(*sleep_aggregates()).select(*K, *SLEEP_COLS, total_sleep())
    return with_next_night(daily)


def health_record(records: DataFrame, workouts: DataFrame,
                  start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """The 27-column daily summary per subject (plus subject_id).

    Inputs: cleaned records and cleaned workouts. Semantics kept from the report:

    - sleep stage hours are rounded after the daily sum; the total adds the
      rounded stages and is null when one is missing;
    - ``AvgRestingHeartRateBPM`` is the daily *sum* of resting heart-rate values;
    - calories are exact daily sums rounded half to even; a day whose only
      energy rows lack a value gives 0, a day without such rows null;
    - workout minutes, miles and climb are zero-filled; only the four tracked
      activities enter the total and the flags;
    - days are record days only; a day with just a workout is not in the table.
    """
    recs = record_parts(records, start)
    wks = workout_parts(workouts, start)
    both = recs.unionByName(wks, allowMissingColumns=True)
    minutes = [F.coalesce(F.sum(f"_{m}"), F.lit(0)).cast("long").alias(m) for _, m, _ in vocab.TRACKED_ACTIVITIES]
    daily = (both.groupBy(*K).agg(
        F.max("_record").alias("_has_record"),
        *sleep_aggregates(),
        C.exact_sum(F.col("_rhr")).alias("AvgRestingHeartRateBPM"),
        C.exact_sum(F.col("_active"), whole=True).alias("ActiveCaloriesBurned"),
        C.exact_sum(F.col("_basal"), whole=True).alias("BasalCaloriesBurned"),
        *minutes,
        F.coalesce(C.exact_sum(F.col("_miles")), F.lit(0.0)).alias("RunningMiles"),
        F.coalesce(C.exact_sum(F.col("_climb")), F.lit(0.0)).alias("RunningMetersAscended"),
    ).where(F.col("_has_record") == F.lit(1)))
    total_minutes = sum((F.col(m) for _, m, _ in vocab.TRACKED_ACTIVITIES), F.lit(0).cast("long"))
    daily = daily.select(
        "*", total_sleep(),
        (F.col("ActiveCaloriesBurned") + F.col("BasalCaloriesBurned")).alias("TotalCaloriesBurned"),
        total_minutes.alias("TotalWorkoutMinutes"),
    )
    daily = with_next_night(daily)
    flags = [(F.col(m) > F.lit(0)).cast("long").alias(f) for _, m, f in vocab.TRACKED_ACTIVITIES]
    flags.append((F.col("TotalWorkoutMinutes") > F.lit(0)).cast("long").alias("Exercised"))
    out = daily.select("*", *calendar_columns(), *flags)
    return out.select(*HEALTH_RECORD_COLUMNS)


def daily_resting_heart_rate(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Daily sum (not mean) of resting heart-rate readings, and how many were summed."""
    rhr = records.where(F.col("type") == F.lit(vocab.RESTING_HEART_RATE))
    rhr = rhr.where(_on_or_after(F.col("end_date"), start))
    return (rhr.groupBy("subject_id", F.col("end_date").alias("EndDate"))
            .agg(C.exact_sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("AvgRestingHeartRateBPM"),
                 F.count(F.lit(1)).alias("readings")))


def daily_calories(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Active, basal and total energy per day: exact sums rounded half to even."""
    energy = records.where(F.col("type").isin(vocab.ACTIVE_ENERGY, vocab.BASAL_ENERGY))
    parts = record_parts(energy, start)
    out = parts.groupBy(*K).agg(
        C.exact_sum(F.col("_active"), whole=True).alias("ActiveCaloriesBurned"),
        C.exact_sum(F.col("_basal"), whole=True).alias("BasalCaloriesBurned"))
    return out.select("*", (F.col("ActiveCaloriesBurned") + F.col("BasalCaloriesBurned"))
                      .alias("TotalCaloriesBurned"))


def daily_workout_minutes(workouts: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Minutes of the four tracked activities per workout day, their total and 0/1 flags."""
    parts = workout_parts(workouts, start)
    minutes = [F.coalesce(F.sum(f"_{m}"), F.lit(0)).cast("long").alias(m) for _, m, _ in vocab.TRACKED_ACTIVITIES]
    daily = parts.groupBy(*K).agg(*minutes)
    total = sum((F.col(m) for _, m, _ in vocab.TRACKED_ACTIVITIES), F.lit(0).cast("long"))
    daily = daily.select("*", total.alias("TotalWorkoutMinutes"))
    flags = [(F.col(m) > F.lit(0)).cast("long").alias(f) for _, m, f in vocab.TRACKED_ACTIVITIES]
    flags.append((F.col("TotalWorkoutMinutes") > F.lit(0)).cast("long").alias("Exercised"))
    return daily.select("*", *flags)


def daily_running_totals(workouts: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Miles run and metres climbed per run day; nulls skipped, 0.0 when none."""
    runs = workouts.where(F.col("workout_activity_type") == F.lit(vocab.RUNNING_ACTIVITY))
    parts = workout_parts(runs, start)
    return parts.groupBy(*K).agg(
        F.coalesce(C.exact_sum(F.col("_miles")), F.lit(0.0)).alias("RunningMiles"),
        F.coalesce(C.exact_sum(F.col("_climb")), F.lit(0.0)).alias("RunningMetersAscended"))


def strength_days(records: DataFrame, workouts: DataFrame,
                  start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Strength-training minutes of every record day (0 when none).

    Record days and strength workouts go through one union + group-by; days
    that only have workouts are dropped.
    """
    recs = records.select("subject_id", F.col("end_date").alias("EndDate"), F.lit(1).alias("_record"),
                          F.lit(None).cast("long").alias("_m"))
    strength = workouts.where(F.col("workout_activity_type") == F.lit(vocab.STRENGTH_ACTIVITY))
    wks = strength.select("subject_id", F.col("end_date").alias("EndDate"), F.lit(0).alias("_record"),
                          F.col("duration").alias("_m"))
    both = recs.unionByName(wks).where(_on_or_after(F.col("EndDate"), start))
    return (both.groupBy(*K).agg(F.max("_record").alias("_has_record"),
                                 F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("StrengthTrainingMinutes"))
            .where(F.col("_has_record") == F.lit(1)).drop("_has_record"))
