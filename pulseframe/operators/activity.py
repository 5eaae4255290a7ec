"""Training-volume and fitness-trend jobs over cleaned workouts and records.

Per-subject windows here always run over already aggregated days (one row per
subject and calendar day), so a window partition is bounded by the number of
days in the history, never by the number of raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators import daily
from pulseframe.operators.quantiles import FIVE_NUMBER, approx_quantile_columns, exact_quantiles


def weekly_training_summary(workouts: DataFrame) -> DataFrame:
    """Per subject and week (ending Sunday): sessions, minutes, active days and activities."""
    rows = workouts.where(F.col("end_date").isNotNull()).select(
        "subject_id", C.week_ending("end_date").alias("WeekEndingDate"), "end_date", "duration",
        "workout_activity_type")
    return rows.groupBy("subject_id", "WeekEndingDate").agg(
        F.count(F.lit(1)).alias("workouts"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("minutes"),
        F.count_distinct(F.when(F.col("duration") > 0, F.col("end_date"))).cast("int").alias("active_days"),
        F.array_sort(F.collect_set("workout_activity_type")).alias("activities"))


def monthly_activity_minutes(workouts: DataFrame, relabel: dict[str, str] = vocab.ACTIVITY_RELABEL) -> DataFrame:
    act = C.relabel("workout_activity_type", relabel)
    rows = workouts.select("subject_id", C.month_start("end_date").alias("month"),
                           act.alias("workout_activity_type"), "duration")
    rows = rows.where(F.col("month").isNotNull() & F.col("workout_activity_type").isNotNull())
    return rows.groupBy("subject_id", "month", "workout_activity_type").agg(
        F.count(F.lit(1)).alias("workouts"), F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("minutes"))


def exercise_next_night_sleep(health: DataFrame) -> DataFrame:
    """Mean next-night total sleep on exercise days versus rest days, per subject.

    Input: the daily summary (its Exercised flag and next-night total).
    """
    return health.groupBy("subject_id", "Exercised").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("TotalSleepHoursNextNight").alias("nights"),
        F.avg("TotalSleepHoursNextNight").alias("mean_next_night_hours"))


def active_days(workouts: DataFrame) -> DataFrame:
    """Distinct (subject_id, day) with at least one workout of minutes above 0."""
    return (workouts.where((F.col("duration") > 0) & F.col("end_date").isNotNull())
            .select("subject_id", F.col("end_date").alias("day")).distinct())


def activity_streaks(workouts: DataFrame) -> DataFrame:
    """Each subject's longest run of consecutive active days (earliest on ties)."""
    days = active_days(workouts)
    w = Window.partitionBy("subject_id").orderBy("day")
    # Consecutive days share day - rank: the classic gaps-and-islands key.
    islands = days.select("subject_id", "day", F.date_sub("day", F.row_number().over(w).cast("int")).alias("_g"))
    streaks = islands.groupBy("subject_id", "_g").agg(
        F.count(F.lit(1)).cast("int").alias("_len"), F.min("day").alias("_start"), F.max("day").alias("_end"))
    best = F.min(F.struct((-F.col("_len")).alias("n"), F.col("_start").alias("s"), F.col("_end").alias("e")))
    return streaks.groupBy("subject_id").agg(best.alias("_b"), F.sum("_len").cast("long").alias("active_days")) \
        .select("subject_id", (-F.col("_b.n")).cast("int").alias("longest_streak_days"),
                F.col("_b.s").alias("streak_start"), F.col("_b.e").alias("streak_end"), "active_days")


def rolling_7day_workout_minutes(workouts: DataFrame) -> DataFrame:
    """Each workout day's minutes and the sum over that day and the six before it."""
    per_day = (workouts.where(F.col("end_date").isNotNull())
               .groupBy("subject_id", F.col("end_date").alias("day"))
               .agg(F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("minutes")))
    w = Window.partitionBy("subject_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return per_day.select("subject_id", "day", "minutes", F.sum("minutes").over(w).cast("long").alias("minutes_7d"))


def personal_bests(workouts: DataFrame) -> DataFrame:
    """Each subject's longest run by distance and longest workout by minutes, with dates.

    Ties take the earliest day (then the smallest activity). A max-by over a
    struct is a plain aggregate, so no per-subject sort is needed.
    """
    running = F.col("workout_activity_type") == F.lit(vocab.RUNNING_ACTIVITY)
    dist = F.when(running, F.col("distance_walking_running"))
    run_key = F.when(dist.isNotNull(), F.struct((-dist).alias("d"), F.col("end_date").isNull().alias("dn"),
                                                F.col("end_date").alias("day")))
    mins = F.col("duration")
    wk_key = F.when(mins.isNotNull(), F.struct(
        (-mins).alias("m"), F.col("end_date").isNull().alias("dn"), F.col("end_date").alias("day"),
        F.col("workout_activity_type").isNull().alias("an"), F.col("workout_activity_type").alias("act")))
    best = workouts.groupBy("subject_id").agg(F.min(run_key).alias("_r"), F.min(wk_key).alias("_w"))
    return best.select(
        "subject_id", (-F.col("_r.d")).alias("longest_run"), F.col("_r.day").alias("longest_run_day"),
        (-F.col("_w.m")).cast("long").alias("longest_workout_minutes"), F.col("_w.day").alias("longest_workout_day"),
        F.col("_w.act").alias("longest_workout_activity"))


def vo2max_monthly(records: DataFrame) -> DataFrame:
    rows = records.where((F.col("type") == F.lit(vocab.VO2_MAX)) & F.col("value").isNotNull()
                         & F.col("end_date").isNotNull())
    return rows.groupBy("subject_id", C.month_start("end_date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def workout_days_off_spine(records: DataFrame, workouts: DataFrame,
                           start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Workout days from ``start`` that no record ends on (the daily summary drops them).

    One union + group-by instead of an anti-join: days with a record marker are
    filtered out after aggregation.
    """
    recs = records.select("subject_id", F.col("end_date").alias("day"), F.lit(1).alias("_record"),
                          F.lit(None).cast("long").alias("duration"), F.lit(None).cast("string").alias("act"))
    wks = workouts.select("subject_id", F.col("end_date").alias("day"), F.lit(0).alias("_record"),
                          "duration", F.col("workout_activity_type").alias("act"))
    both = recs.unionByName(wks).where(F.col("day") >= F.lit(start) if start else F.col("day").isNotNull())
    out = both.groupBy("subject_id", "day").agg(
        F.max("_record").alias("_has_record"),
        F.count(F.when(F.col("_record") == 0, F.lit(1))).alias("workouts"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("minutes"),
        F.array_sort(F.collect_set("act")).alias("activities"))
    return out.where(F.col("_has_record") == 0).drop("_has_record")


def next_night_gaps(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Record days whose next record day is more than one calendar day later."""
    days = daily.date_spine(records, start).select("subject_id", "EndDate")
    w = Window.partitionBy("subject_id").orderBy("EndDate")
    nxt = days.select("subject_id", "EndDate", F.lead("EndDate").over(w).alias("next_day"))
    gap = F.datediff("next_day", "EndDate")
    return nxt.where(gap > 1).select("subject_id", "EndDate", "next_day", gap.cast("int").alias("gap_days"))


# ------------------------------------------------------------- population

def nightly_totals(records: DataFrame, start: dt.date | None = None) -> DataFrame:
    """(subject_id, EndDate, TotalSleepHours) for every record day from ``start``."""
    parts = daily.record_parts(records, start)
    return (parts.groupBy(*daily.K).agg(*daily.sleep_aggregates())
            .select(*daily.K, daily.total_sleep()))


def _first_of(group: str) -> Column:
    """1 on each subject's first day in a group, else 0; summed up, it counts subjects."""
    return (F.row_number().over(Window.partitionBy("subject_id", group).orderBy("EndDate")) == 1).cast("int")


def population_weekly_sleep(records: DataFrame, weekly_after: dt.date = vocab.WEEKLY_REPORT_AFTER) -> DataFrame:
    """Weekly distribution of nightly total sleep pooled over all subjects (exact)."""
    nights = nightly_totals(records, weekly_after)
    weeks = nights.select("subject_id", "EndDate", C.week_ending("EndDate").alias("WeekEndingDate"), "TotalSleepHours")
    weeks = weeks.where(F.col("WeekEndingDate") > F.lit(weekly_after))
    weeks = weeks.withColumn("subjects", _first_of("WeekEndingDate"))
    return exact_quantiles(weeks, ["WeekEndingDate"], "TotalSleepHours", FIVE_NUMBER, "nights", ["subjects"]).select(
        "WeekEndingDate", "subjects", "nights", "Min", "Q1", "Median", "Q3", "Max")


def population_regimen_boxplots(records: DataFrame, workouts: DataFrame,
                                start: dt.date | None = vocab.REPORT_START,
                                split: dt.date = vocab.REGIMEN_SPLIT) -> DataFrame:
    """Strength-minute distribution before (A) and from (B) the split, pooled over subjects."""
    days = daily.strength_days(records, workouts, start).where(F.col("StrengthTrainingMinutes") > 0)
    regimen = F.when(F.col("EndDate") < F.lit(split), F.lit("A")).otherwise(F.lit("B"))
    days = days.select("subject_id", "EndDate", regimen.alias("Regimen"), "StrengthTrainingMinutes")
    days = days.withColumn("subjects", _first_of("Regimen"))
    stats = exact_quantiles(days, ["Regimen"], "StrengthTrainingMinutes", FIVE_NUMBER, "days", ["subjects"])
    return stats.select("Regimen", "subjects", "days", "Min", "Q1", "Median", "Q3", "Max")


def population_weekly_sleep_approx(records: DataFrame, weekly_after: dt.date = vocab.WEEKLY_REPORT_AFTER,
                                   accuracy: int = 10000) -> DataFrame:
    """Weekly nightly-sleep quartiles over all subjects from mergeable sketches."""
    nights = nightly_totals(records, weekly_after)
    weeks = nights.select(C.week_ending("EndDate").alias("WeekEndingDate"), "TotalSleepHours")
    weeks = weeks.where((F.col("WeekEndingDate") > F.lit(weekly_after)) & F.col("TotalSleepHours").isNotNull())
    qs = approx_quantile_columns("TotalSleepHours", [("Q1", 0.25), ("Median", 0.5), ("Q3", 0.75)], accuracy)
    out = weeks.groupBy("WeekEndingDate").agg(F.count(F.lit(1)).alias("nights"),
                                              F.min("TotalSleepHours").alias("Min"),
                                              *qs, F.max("TotalSleepHours").alias("Max"))
    return out.select("WeekEndingDate", "nights", "Min", "Q1", "Median", "Q3", "Max")


def workout_minutes_quantiles_approx(workouts: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = workouts.where(F.col("workout_activity_type").isNotNull() & F.col("duration").isNotNull()) \
        .select(F.col("workout_activity_type").alias("activity"), "duration")
    qs = approx_quantile_columns("duration", [("q1_minutes", 0.25), ("median_minutes", 0.5),
                                              ("q3_minutes", 0.75)], accuracy)
    out = rows.groupBy("activity").agg(F.count(F.lit(1)).alias("workouts"),
                                       F.min("duration").alias("min_minutes"), *qs,
                                       F.max("duration").alias("max_minutes"))
    return out.select("activity", "workouts", "min_minutes", "q1_minutes", "median_minutes", "q3_minutes",
                      "max_minutes")
