"""Inventories and data-quality checks over raw landing rows.

These jobs describe what the exports contain and set aside rows that cleaning
cannot read. All are group-bys with map-side partial aggregation, so a person
holding a large share of all rows adds one partial row per task, not a hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators import clean
from pulseframe.operators.joins import join_small
from pulseframe.operators.quantiles import bucketed_exact_quantiles
from pulseframe.session import materialise
from pulseframe.sources import tables

RAW_RECORD_COLUMNS = ("export_id", "subject_id", "parent_tag", "type", "source_name", "source_version",
                      "device", "unit", "creation_date", "start_date", "end_date", "value")


# ---------------------------------------------------------------- archives

def archive_member_check(exports: DataFrame) -> DataFrame:
    """Archives without the XML document member, and whether each is its subject's newest."""
    newest = tables.newest_archives(exports).select(F.col("export_id").alias("_newest_id"), "subject_id")
    broken = exports.where(~tables.has_document("members"))
    out = broken.join(newest, "subject_id", "left")
    return out.select("export_id", "subject_id", "path",
                      F.size("members").cast("int").alias("member_count"),
                      F.coalesce(F.col("export_id") == F.col("_newest_id"), F.lit(False)).alias("is_newest"))


def export_inventory(exports: DataFrame, raw_records: DataFrame, raw_workouts: DataFrame) -> DataFrame:
    """Per archive: top-level and nested record rows, workout rows, and the days covered."""
    top = F.col("parent_tag").isNull()
    day = F.when(top, C.local_date("end_date"))
    recs = raw_records.groupBy("export_id").agg(
        F.count(F.when(top, F.lit(1))).alias("record_rows"),
        F.count(F.when(~top, F.lit(1))).alias("nested_rows"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    wks = raw_workouts.groupBy("export_id").agg(F.count(F.lit(1)).alias("workout_rows"))
    out = exports.select("export_id", "subject_id").join(recs, "export_id", "left").join(wks, "export_id", "left")
    return out.select("export_id", "subject_id",
                      F.coalesce("record_rows", F.lit(0)).alias("record_rows"),
                      F.coalesce("nested_rows", F.lit(0)).alias("nested_rows"),
                      F.coalesce("workout_rows", F.lit(0)).alias("workout_rows"),
                      "first_day", "last_day")


# --------------------------------------------------------------- quarantine

def record_quarantine(records: DataFrame) -> DataFrame:
    """Raw records that cleaning cannot read, with the first failing reason."""
    flagged = records.select("*", clean.record_problem().alias("reason")).where(F.col("reason").isNotNull())
    return flagged.select("subject_id", "export_id", "reason", "type", "start_date", "end_date", "value")


def workout_quarantine(workouts: DataFrame) -> DataFrame:
    """Raw workouts that cleaning cannot read, with the first failing reason."""
    flagged = workouts.select("*", clean.workout_problem().alias("reason")).where(F.col("reason").isNotNull())
    return flagged.select("subject_id", "export_id", "reason", "workout_activity_type", "duration",
                          "start_date", "end_date")


# --------------------------------------------------------------- duplicates

def exact_duplicate_records(records: DataFrame) -> DataFrame:
    """Per subject and type: groups of exactly repeated rows and the extra copies they add."""
    groups = records.groupBy(*RAW_RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return groups.groupBy("subject_id", "type").agg(
        F.count(F.lit(1)).alias("duplicate_groups"), F.sum(F.col("_n") - 1).cast("long").alias("extra_rows"))


def cross_source_duplicates(records: DataFrame) -> DataFrame:
    """Readings (same subject, type, times and value) reported by two or more sources."""
    keys = ["subject_id", "type", "start_date", "end_date", "value"]
    groups = records.groupBy(*keys).agg(F.count_distinct("source_name").alias("_sources"),
                                        F.count(F.lit(1)).alias("_rows"))
    shared = groups.where(F.col("_sources") >= 2)
    return shared.groupBy("subject_id", "type").agg(F.count(F.lit(1)).alias("shared_groups"),
                                                   F.sum("_rows").cast("long").alias("rows"))


def nested_correlation_records(records_all: DataFrame) -> DataFrame:
    """Records nested in Correlation elements, and how many have a top-level copy.

    The nested rows are a small share of the export, so the top-level rows are
    semi-joined against the nested keys, broadcast after a size check.
    """
    keys = ["export_id", "type", "start_date", "end_date", "value"]
    nested = records_all.where(F.col("parent_tag").isNotNull())
    top = records_all.where(F.col("parent_tag").isNull()).select(*keys)
    nested_keys = nested.select(*[F.col(k).alias(f"_n_{k}") for k in keys]).distinct()
    mirrored = (join_small(top, nested_keys, [top[k].eqNullSafe(nested_keys[f"_n_{k}"]) for k in keys],
                           "left_semi")
                .distinct().select(*[F.col(k).alias(f"_m_{k}") for k in keys], F.lit(1).alias("_mirrored")))
    cond = [nested[k].eqNullSafe(mirrored[f"_m_{k}"]) for k in keys]
    joined = nested.join(mirrored, cond, "left")
    return joined.groupBy("subject_id", "type").agg(
        F.count(F.lit(1)).alias("nested_rows"),
        F.count("_mirrored").alias("mirrored_rows"))


# ------------------------------------------------------------- inventories

def record_type_inventory(records: DataFrame) -> DataFrame:
    day = C.local_date("end_date")
    return records.groupBy("subject_id", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_name").alias("sources"),
        F.count(F.when(C.is_number("value"), F.lit(1))).alias("numeric_rows"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def source_device_breakdown(records: DataFrame) -> DataFrame:
    day = C.local_date("end_date")
    return records.groupBy("subject_id", "source_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("type").alias("types"),
        F.count("device").alias("with_device"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def utc_offset_changes(records: DataFrame) -> DataFrame:
    """Distinct UTC offsets per subject and how many rows span an offset change."""
    s_off, e_off = C.utc_offset("start_date"), C.utc_offset("end_date")
    per = records.groupBy("subject_id").agg(
        F.collect_set(s_off).alias("_s"), F.collect_set(e_off).alias("_e"),
        F.count(F.when(s_off.isNotNull() & e_off.isNotNull() & (s_off != e_off), F.lit(1))).alias("spanning_rows"))
    offsets = F.array_sort(F.array_union("_s", "_e"))
    return per.select("subject_id", offsets.alias("offsets"), F.size(offsets).cast("int").alias("n_offsets"),
                      "spanning_rows")


def record_lateness_profile(records: DataFrame) -> DataFrame:
    """How long after their end readings are written, per subject (seconds)."""
    late = C.epoch_seconds("creation_date") - C.epoch_seconds("end_date")
    # Raw rows are read once, for how often each lateness occurs; all figures come from that.
    seen = materialise(records.groupBy("subject_id", late.alias("lateness")).agg(F.count(F.lit(1)).alias("n")))

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    stats = seen.groupBy("subject_id").agg(
        F.sum("n").alias("rows"), rows_where(F.col("lateness").isNotNull()).alias("timed_rows"),
        rows_where(F.col("lateness") > 86400).alias("late_rows"),
        F.max("lateness").alias("max_lateness_seconds"))
    # Lateness is in seconds with mostly distinct values, so the median is
    # ranked per 10-minute bucket first and exactly only inside one bucket.
    median = bucketed_exact_quantiles(seen, ["subject_id"], "lateness", [("median_lateness_seconds", 0.5)], 600, "n")
    return stats.join(median, "subject_id", "left")


def daily_quantity_totals(records: DataFrame) -> DataFrame:
    """Daily count, exact sum, min and max of every numeric record kind per subject and unit."""
    day = C.local_date("end_date")
    rows = records.where(C.is_number("value") & day.isNotNull()).select(
        "subject_id", day.alias("day"), C.record_kind("type").alias("kind"), "unit",
        F.col("value").try_cast("double").alias("v"))
    return rows.groupBy("subject_id", "day", "kind", "unit").agg(
        F.count(F.lit(1)).alias("readings"), C.exact_sum(F.col("v")).alias("total"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"))


def daily_stand_hours(records: DataFrame, start: dt.date | None = vocab.REPORT_START) -> DataFrame:
    day = C.local_date("end_date")
    stand = records.where(C.record_kind("type") == F.lit(vocab.STAND_HOUR)).select("subject_id", day.alias("EndDate"), "value")
    if start is not None:
        stand = stand.where(F.col("EndDate") >= F.lit(start))
    else:
        stand = stand.where(F.col("EndDate").isNotNull())
    return stand.groupBy("subject_id", "EndDate").agg(
        F.count(F.when(F.col("value") == F.lit(vocab.STOOD_VALUE), F.lit(1))).alias("stood_hours"),
        F.count(F.when(F.col("value") == F.lit(vocab.IDLE_VALUE), F.lit(1))).alias("idle_hours"))


def daily_active_subjects(records: DataFrame) -> DataFrame:
    """Distinct subjects and rows per local end day (exact, two-level aggregate)."""
    day = C.local_date("end_date")
    per = (records.select("subject_id", day.alias("day")).where(F.col("day").isNotNull())
           .groupBy("day", "subject_id").agg(F.count(F.lit(1)).alias("_n")))
    return per.groupBy("day").agg(F.count(F.lit(1)).alias("subjects"), F.sum("_n").cast("long").alias("records"))


def daily_active_subjects_approx(raw_records: DataFrame, log_entries: int = 14) -> DataFrame:
    """Rows per day (exact) and distinct subjects per day (theta sketch of 2**``log_entries`` hashes).

    Each day keeps one fixed-size sketch, merged after the shuffle, so the cost
    does not grow with the number of subjects; it is exact until the sketch is full.
    """
    day = C.local_date("end_date")
    rows = raw_records.select("subject_id", day.alias("day")).where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("records"),
                                   F.theta_sketch_estimate(F.theta_sketch_agg("subject_id", log_entries)).alias("subjects"))


# --------------------------------------------------------- workout children

def elevation_unit_audit(workouts: DataFrame) -> DataFrame:
    entry = C.last_matching("metadata", lambda m: m["key"] == F.lit(vocab.ELEVATION_KEY))
    _, unit = C.split_number_unit(entry["value"])
    rows = workouts.where(entry.isNotNull()).select("subject_id", unit.alias("unit"))
    return rows.groupBy("subject_id", "unit").agg(F.count(F.lit(1)).alias("workouts"))


def workout_statistics_flat(workouts: DataFrame) -> DataFrame:
    """One typed row per statistics element of each workout (1-based position)."""
    rows = workouts.select("subject_id", "export_id", F.col("start_date").alias("workout_start"),
                           C.activity_name().alias("activity"),
                           F.posexplode("statistics").alias("_pos", "_s"))
    s = F.col("_s")
    return rows.select("subject_id", "export_id", "workout_start", "activity",
                       (F.col("_pos") + 1).cast("int").alias("position"),
                       s["type"].alias("type"), s["unit"].alias("unit"),
                       C.number(s["average"]).alias("average"), C.number(s["minimum"]).alias("minimum"),
                       C.number(s["maximum"]).alias("maximum"), C.number(s["sum"]).alias("sum"))


def workout_metadata_flat(workouts: DataFrame) -> DataFrame:
    """One row per metadata entry of each workout, with its number and unit split apart."""
    rows = workouts.select("subject_id", "export_id", F.col("start_date").alias("workout_start"),
                           F.posexplode("metadata").alias("_pos", "_m"))
    head, unit = C.split_number_unit(F.col("_m")["value"])
    return rows.select("subject_id", "export_id", "workout_start",
                       (F.col("_pos") + 1).cast("int").alias("position"),
                       F.col("_m")["key"].alias("key"), F.col("_m")["value"].alias("value"),
                       C.number(head).alias("number"), unit.alias("unit"))
