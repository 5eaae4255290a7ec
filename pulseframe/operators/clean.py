"""Cleaning of raw record and workout rows into typed measurements.

Both cleaners are pure projections (no shuffle): every output row comes from one
input row, so they stream through a scan in one code-generated stage and work
the same on a batch or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab

CLEAN_RECORD_COLUMNS = ("subject_id", "export_id", "type", "unit", "value", "start_datetime",
                        "end_datetime", "time_elapsed", "start_date", "end_date", "value2")

CLEAN_WORKOUT_COLUMNS = ("subject_id", "export_id", "workout_activity_type", "duration", "duration_unit",
                         "start_datetime", "end_datetime", "distance_walking_running",
                         "distance_walking_running_unit", "elevation_ascended", "elevation_ascended_unit",
                         "start_date", "end_date")


def record_day(end_text: Column | str = "end_date", value: Column | str = "value",
               sleep_values=vocab.SLEEP_VALUES, shift_hours: int = vocab.SLEEP_SHIFT_HOURS) -> Column:
    """Local date of a record's end, after moving sleep rows forward (the sleep day)."""
    end_local = C.local_time(end_text)
    return F.to_date(C.shift_hours(end_local, shift_hours, C.is_sleep_value(value, sleep_values)))


def record_problem(known_tokens=vocab.KNOWN_TOKENS) -> Column:
    """First reason a raw record cannot be cleaned, or null when it can.

    In order: 'missing_type', 'bad_time' (start or end unreadable),
    'unknown_token' (a value that is neither a number nor a known category
    token). A null value is no problem.
    """
    bad_time = ~C.is_readable_time("start_date") | ~C.is_readable_time("end_date")
    unknown = (F.col("value").isNotNull() & ~C.is_number("value")
               & ~F.coalesce(F.col("value").isin(list(known_tokens)), F.lit(False)))
    return (F.when(F.col("type").isNull(), F.lit("missing_type"))
            .when(bad_time, F.lit("bad_time"))
            .when(unknown, F.lit("unknown_token")))


def workout_problem() -> Column:
    """First reason a raw workout cannot be cleaned: missing activity, bad duration, bad time."""
    bad_time = ~C.is_readable_time("start_date") | ~C.is_readable_time("end_date")
    return (F.when(F.col("workout_activity_type").isNull(), F.lit("missing_activity"))
            .when(~C.is_number("duration"), F.lit("bad_duration"))
            .when(bad_time, F.lit("bad_time")))


def fail_on(df: DataFrame, problem: Column, what: str) -> DataFrame:
    """Fail the job on the first row where ``problem`` is not null."""
    check = F.when(problem.isNotNull(), F.raise_error(F.concat(F.lit(f"{what}: "), problem)))
    return df.where(F.coalesce(check.cast("boolean"), F.lit(True)))


def clean_records(raw: DataFrame, sleep_values=vocab.SLEEP_VALUES,
                  shift_hours: int = vocab.SLEEP_SHIFT_HOURS, strict: bool = False,
                  keep: list[str] | None = None) -> DataFrame:
    """Typed, sleep-adjusted measurements, one row per raw record row.

    - Times parse only from 'YYYY-MM-DD HH:MM:SS +HHMM' text; other text gives null.
    - Sleep rows (value is a sleep-stage token) move both ends ``shift_hours`` later,
      so a night belongs to the day it ends on with 20:00 as the boundary.
    - ``time_elapsed`` is end instant minus start instant (offsets respected).
    - ``value`` is, on sleep rows, the elapsed whole seconds modulo 86400; on
      other rows the value text as a double, null for category tokens and any
      other non-numeric text.
    - ``type`` drops its first 24 characters, whatever they are.
    - ``unit`` becomes 's' on sleep rows; ``value2`` keeps the raw value text.

    With ``strict`` a row with a missing type, an unreadable time or an
    unknown category token fails the job instead (see ``record_problem``).
    ``keep`` names further input columns to carry through unchanged.
    """
    if strict:
        raw = fail_on(raw, record_problem(), "unreadable record")
    parsed = raw.select("*", C.parse_time("start_date").alias("_ts"), C.parse_time("end_date").alias("_te"),
                        C.is_sleep_value("value", sleep_values).alias("_sleep"))
    sleep = F.col("_sleep")
    start_dt = C.shift_hours(F.col("_ts.local"), shift_hours, sleep)
    end_dt = C.shift_hours(F.col("_te.local"), shift_hours, sleep)
    elapsed = F.col("_te.epoch") - F.col("_ts.epoch")
    return parsed.select(
        "subject_id",
        "export_id",
        C.record_kind("type").alias("type"),
        F.when(sleep, F.lit("s")).otherwise(F.col("unit")).alias("unit"),
        F.when(sleep, F.pmod(elapsed, F.lit(86400)).cast("double"))
         .otherwise(C.number("value")).alias("value"),
        start_dt.alias("start_datetime"),
        end_dt.alias("end_datetime"),
        F.make_dt_interval(secs=elapsed.cast("decimal(18,6)")).alias("time_elapsed"),
        F.to_date(start_dt).alias("start_date"),
        F.to_date(end_dt).alias("end_date"),
        F.col("value").alias("value2"),
        *(keep or []),
    )


def distance_stat() -> Column:
    """The last distance statistic of a workout (a struct), or null."""
    return C.last_matching("statistics", lambda s: s["type"] == F.lit(vocab.DISTANCE_STAT_TYPE))


def elevation_text() -> Column:
    """Value text of the workout's last elevation metadata entry, or null."""
    entry = C.last_matching("metadata", lambda m: m["key"] == F.lit(vocab.ELEVATION_KEY))
    return entry["value"]


def clean_workouts(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Flat, typed, rounded workouts, one row per raw workout row.

    - ``workout_activity_type`` drops its first 21 characters.
    - ``duration`` is the text rounded half to even to whole minutes (null if unreadable).
    - Distance is the sum of the last distance statistic, rounded to one decimal,
      with that statistic's unit; null when there is none.
    - Elevation takes the last elevation metadata value, split at its first space
      into number and unit; the number is rounded, zero-filled, divided by 100
      and rounded again, and unit 'cm' is relabelled 'm'. Units are never converted.
    - Times are local wall times, their dates local dates; no sleep shift.

    With ``strict`` a workout with a missing activity, an unreadable duration
    or an unreadable time fails the job instead.
    """
    if strict:
        raw = fail_on(raw, workout_problem(), "unreadable workout")
    parsed = raw.select("*", C.parse_time("start_date").alias("_ts"), C.parse_time("end_date").alias("_te"),
                        distance_stat().alias("_dist"), elevation_text().alias("_elev"))
    head, elev_unit = C.split_number_unit(F.col("_elev"))
    start_dt, end_dt = F.col("_ts.local"), F.col("_te.local")
    return parsed.select(
        "subject_id",
        "export_id",
        C.activity_name("workout_activity_type").alias("workout_activity_type"),
        C.whole_minutes("duration").alias("duration"),
        "duration_unit",
        start_dt.alias("start_datetime"),
        end_dt.alias("end_datetime"),
        C.round1(C.number(F.col("_dist.sum"))).alias("distance_walking_running"),
        F.col("_dist.unit").alias("distance_walking_running_unit"),
        C.round1(F.coalesce(C.round1(C.number(head)), F.lit(0.0)) / F.lit(100.0)).alias("elevation_ascended"),
        C.relabel(elev_unit, vocab.ELEVATION_UNIT_RELABEL).alias("elevation_ascended_unit"),
        F.to_date(start_dt).alias("start_date"),
        F.to_date(end_dt).alias("end_date"),
    )
