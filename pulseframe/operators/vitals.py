"""Heart-rate and heart-rate-variability summaries from cleaned records and workouts."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators.quantiles import exact_quantiles

HEART_RATE = "HeartRate"
HRV = "HeartRateVariabilitySDNN"
HEART_RATE_STAT = "HKQuantityTypeIdentifierHeartRate"


def _readings(records: DataFrame, kind: str, start: dt.date | None) -> DataFrame:
    rows = records.where((F.col("type") == F.lit(kind)) & F.col("value").isNotNull() & F.col("end_date").isNotNull())
    return rows.where(F.col("end_date") >= F.lit(start)) if start else rows


def daily_heart_rate(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Heart-rate samples per subject and day: count, minimum, mean and maximum (beats per minute)."""
    rows = _readings(records, HEART_RATE, start)
    return rows.groupBy("subject_id", F.col("end_date").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_bpm"),
        F.avg("value").alias("mean_bpm"), F.max("value").alias("max_bpm"))


def weekly_hrv(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Heart-rate variability (SDNN, ms) per subject and week: readings, min, median, max.

    A subject-week holds a few readings a day, so its exact median comes from a
    small histogram.
    """
    rows = _readings(records, HRV, start).select(
        "subject_id", C.week_ending("end_date").alias("WeekEndingDate"), "value")
    probs = [("min_ms", None), ("median_ms", 0.5), ("max_ms", None)]
    return exact_quantiles(rows, ["subject_id", "WeekEndingDate"], "value", probs, count_name="readings")


def workout_heart_rate(raw_workouts: DataFrame, relabel: dict[str, str] = vocab.ACTIVITY_RELABEL) -> DataFrame:
    """Workout heart rate per subject, month and activity, from each workout's last heart-rate statistic.

    Columns: workouts (with a heart-rate statistic), mean_avg_bpm (mean of the
    workouts' averages), max_bpm (highest maximum).
    """
    stat = C.last_matching("statistics", lambda s: s["type"] == F.lit(HEART_RATE_STAT))
    rows = raw_workouts.select(
        "subject_id", C.month_start(C.local_date("end_date")).alias("month"),
        C.relabel(C.activity_name("workout_activity_type"), relabel).alias("activity"),
        C.number(stat["average"]).alias("_avg"), C.number(stat["maximum"]).alias("_max"))
    rows = rows.where(F.col("month").isNotNull() & F.col("activity").isNotNull()
                      & (F.col("_avg").isNotNull() | F.col("_max").isNotNull()))
    return rows.groupBy("subject_id", "month", "activity").agg(
        F.count(F.lit(1)).alias("workouts"), F.avg("_avg").alias("mean_avg_bpm"), F.max("_max").alias("max_bpm"))


def sleep_sessions(raw_records: DataFrame, gap_minutes: int = 60, sleep_values=vocab.SLEEP_VALUES,
                   shift_hours: int = vocab.SLEEP_SHIFT_HOURS) -> DataFrame:
    """Nights as sessions of sleep segments that follow each other within ``gap_minutes``.

    Input: raw top-level records. A segment belongs to the sleep day that its
    end lands on after the sleep shift. A person's distinct segments (start,
    end, stage) of one sleep day are ordered by start; a segment opens a new
    session when it starts more than the gap after all earlier ones have ended.
    Per session: sleep day, local start and end, segments, span, minutes asleep
    (core, deep, REM, unspecified) and awake, and asleep / span. Time that
    several devices report as asleep (or as awake) counts once.
    """
    sleep = raw_records.where(C.is_sleep_value("value", sleep_values))
    seg = sleep.select("subject_id", C.parse_time("start_date").alias("_s"), C.parse_time("end_date").alias("_e"),
                       "value").where(F.col("_s.epoch").isNotNull() & F.col("_e.epoch").isNotNull())
    seg = seg.select("subject_id", F.col("_s.epoch").alias("s"), F.col("_e.epoch").alias("e"),
                     F.col("_s.local").alias("s_local"), F.col("_e.local").alias("e_local"), "value").distinct()
    seg = seg.withColumn("night", F.to_date(F.col("e_local") + F.make_dt_interval(F.lit(0), F.lit(shift_hours))))
    order = Window.partitionBy("subject_id", "night").orderBy("s", "e", "value")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("e").over(before)
    opens = (prev_end.isNull() | (F.col("s") - prev_end > F.lit(gap_minutes * 60))).cast("int")

    def added(state):
        """Seconds that a segment adds to those that earlier segments of the same state cover."""
        covered = F.coalesce(F.max(F.when(state, F.col("e"))).over(before), F.col("s"))
        return F.when(state, F.greatest(F.col("e") - F.greatest("s", covered), F.lit(0))).otherwise(0).cast("double")

    marked = (seg.withColumn("_open", opens)
              .withColumn("_asleep", added(F.col("value").isin([v for v in sleep_values if "Asleep" in v])))
              .withColumn("_awake", added(F.col("value") == F.lit("HKCategoryValueSleepAnalysisAwake"))))
    marked = marked.withColumn("session", F.sum("_open").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = marked.groupBy("subject_id", "night", "session").agg(
        F.min("s").alias("_s"), F.max("e").alias("_e"),
        F.min_by("s_local", "s").alias("session_start"), F.max_by("e_local", "e").alias("session_end"),
        F.count(F.lit(1)).alias("segments"), F.sum("_asleep").alias("_asleep"), F.sum("_awake").alias("_awake"))
    span = (F.col("_e") - F.col("_s")).cast("double")
    return sessions.select(
        "subject_id", "night", "session_start", "session_end", "segments",
        (span / 60).alias("span_minutes"), (F.col("_asleep") / 60).alias("asleep_minutes"),
        (F.col("_awake") / 60).alias("awake_minutes"),
        F.when(span > 0, F.col("_asleep") / span).alias("efficiency"))


def bedtime_regularity(raw_records: DataFrame, sleep_values=vocab.SLEEP_VALUES,
                       shift_hours: int = vocab.SLEEP_SHIFT_HOURS) -> DataFrame:
    """Mean bedtime and its spread per subject and month, in minutes, from raw top-level records.

    A night's bedtime is the local clock time at which its first sleep record
    starts. Clock times are averaged as directions on a 24-hour circle, so 23:50
    and 00:10 are close. ``spread`` is the circular standard deviation. Both are null
    when the bedtimes cancel each other out.
    """
    start, end = C.parse_time("start_date"), C.parse_time("end_date")
    sleep = (raw_records.where(C.is_sleep_value("value", sleep_values))
             .select("subject_id", start.alias("s"), end.alias("e")).where("s.local is not null and e.local is not null"))
    night = F.to_date(F.col("e.local") + F.make_dt_interval(F.lit(0), F.lit(shift_hours)))
    clock = F.hour("s.local") * 3600 + F.minute("s.local") * 60 + F.second("s.local")
    nights = sleep.groupBy("subject_id", night.alias("night")).agg(
        F.min(F.struct(F.col("s.epoch"), clock.alias("clock")))["clock"].alias("clock"))
    angle = F.col("clock") * (2 * math.pi / 86400)
    months = nights.groupBy("subject_id", C.month_start("night").alias("month")).agg(
        F.count("*").alias("nights"), F.avg(F.cos(angle)).alias("x"), F.avg(F.sin(angle)).alias("y"))
    length, day = F.least(F.hypot("x", "y"), F.lit(1.0)), 1440 / (2 * math.pi)
    mean = F.pmod(F.atan2("y", "x") * day, F.lit(1440.0))
    return months.select("subject_id", "month", "nights",
                         F.when(length >= 1e-9, F.when(mean < 1440, mean).otherwise(0.0)).alias("mean_bedtime"),
                         F.when(length >= 1e-9, F.sqrt(-2 * F.log(length)) * day).alias("spread"))


SYSTOLIC = "BloodPressureSystolic"
DIASTOLIC = "BloodPressureDiastolic"


def daily_blood_pressure(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    """Systolic and diastolic blood pressure per subject and day, each over all of its readings.

    A reading is what one source wrote for one interval (same archive, source,
    start and end text); repeated copies are averaged within it. ``readings``
    counts those that hold both values, ``unpaired_records`` the records of
    the others. Pairing is a conditional aggregate per reading key, not a self
    join.
    """
    rows = records.where(F.col("type").isin(SYSTOLIC, DIASTOLIC) & F.col("value").isNotNull()
                         & F.col("end_date").isNotNull())
    if start is not None:
        rows = rows.where(F.col("end_date") >= F.lit(start))
    key = ["subject_id", "export_id", "source_name", "start_text", "end_text", "end_date"]
    per_reading = rows.groupBy(*key).agg(
        F.avg(F.when(F.col("type") == SYSTOLIC, F.col("value"))).alias("_sys"),
        F.avg(F.when(F.col("type") == DIASTOLIC, F.col("value"))).alias("_dia"),
        F.count(F.lit(1)).alias("_n"))
    paired = F.col("_sys").isNotNull() & F.col("_dia").isNotNull()
    return per_reading.groupBy("subject_id", F.col("end_date").alias("day")).agg(
        F.count(F.when(paired, F.lit(1))).alias("readings"),
        F.avg("_sys").alias("mean_systolic"),
        F.avg("_dia").alias("mean_diastolic"),
        F.max("_sys").alias("max_systolic"),
        F.max("_dia").alias("max_diastolic"),
        F.sum(F.when(~paired, F.col("_n")).otherwise(0)).cast("long").alias("unpaired_records"))


ZONE_BOUNDS = (100, 120, 140, 160)  # beats per minute at which the next zone starts


def heart_rate_zones(records: DataFrame, bounds: Sequence[float] = ZONE_BOUNDS, hold_minutes: int = 10) -> DataFrame:
    """Minutes per subject, day and heart-rate zone, from raw top-level ``records``.

    Zone 1 lies below the first bound. A sample lasts until the subject's next
    one, at most ``hold_minutes``; samples of one instant count as one with the
    highest rate. Samples are ordered within one UTC day at a time, so that a
    device with dense samples is spread over many tasks.
    """
    end, hold = C.parse_time("end_date"), hold_minutes * 60
    width = max(86400, hold)
    samples = (records.where(C.record_kind("type") == F.lit(HEART_RATE))
               .select("subject_id", end["epoch"].alias("at"), F.to_date(end["local"]).alias("day"),
                       C.number("value").alias("bpm"))
               .where("at IS NOT NULL AND bpm IS NOT NULL")
               .groupBy("subject_id", "at").agg(F.max("bpm").alias("bpm"), F.max("day").alias("day")))
    own = F.floor(F.col("at") / width)
    # The first samples of a part also go to the part before, where they end its last sample.
    parts = F.when(F.col("at") - own * width < hold, F.array(own - 1, own)).otherwise(F.array(own))
    after = F.lead("at").over(Window.partitionBy("subject_id", "part").orderBy("at"))
    lasting = (samples.withColumn("part", F.explode(parts))
               .withColumn("seconds", F.least(F.coalesce(after - F.col("at"), F.lit(hold)), F.lit(hold)))
               .where(F.col("part") == own))
    zone = sum(((F.col("bpm") >= F.lit(float(b))).cast("int") for b in bounds), F.lit(1))
    return lasting.groupBy("subject_id", "day", zone.alias("zone")).agg((F.sum("seconds") / 60).alias("minutes"))


def vitals_baseline(records: DataFrame, kinds: Sequence[str] = (vocab.RESTING_HEART_RATE, HRV), days: int = 28,
                    least_days: int = 7, reach: float = 1.5) -> DataFrame:
    """Each day's mean per subject and kind next to the quartiles of the ``days`` calendar days before.

    A day is unusual when its mean lies more than ``reach`` quartile ranges
    outside the quartiles; with fewer than ``least_days`` earlier days it is
    left open (null). ``records`` are raw top-level rows; the window runs over
    one row per day.
    """
    rows = records.select("subject_id", C.record_kind("type").alias("kind"), C.local_date("end_date").alias("day"),
                          C.number("value").alias("v"))
    daily = (rows.where(F.col("kind").isin(*kinds) & F.col("day").isNotNull() & F.col("v").isNotNull())
             .groupBy("subject_id", "kind", "day").agg((C.exact_sum(F.col("v")) / F.count("v")).alias("value")))
    recent = Window.partitionBy("subject_id", "kind").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    based = daily.select("*", F.count("value").over(recent).alias("baseline_days"),
                         F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(recent).alias("q"))
    low, high = F.col("q")[0], F.col("q")[2]
    outside = (F.col("value") < low - reach * (high - low)) | (F.col("value") > high + reach * (high - low))
    return based.select("subject_id", "kind", "day", "value", "baseline_days", low.alias("Q1"),
                        F.col("q")[1].alias("Median"), high.alias("Q3"),
                        F.when(F.col("baseline_days") >= least_days, outside).alias("unusual"))
