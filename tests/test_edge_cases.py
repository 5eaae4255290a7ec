"""Edge cases of the cleaning and report rules, on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseframe.operators import clean, daily, inventory, reports
from pulseframe.sinks import tables as sinks
from pulseframe.sources import tables

SUBJ = "s-1"
SLEEP = "HKCategoryTypeIdentifierSleepAnalysis"
CORE, DEEP, REM = (f"HKCategoryValueSleepAnalysis{s}" for s in ("AsleepCore", "AsleepDeep", "AsleepREM"))


def records(spark, rows):
    """rows: (type, value, start, end[, source_name])"""
    full = [(1, SUBJ, None, r[0], r[4] if len(r) > 4 else "Watch", "1.0", None, "Cal", r[3], r[2], r[3], r[1])
            for r in rows]
    return clean.clean_records(spark.createDataFrame(full, tables.RAW_RECORDS_SCHEMA))


def workouts(spark, rows):
    """rows: (activity, duration, end, statistics, metadata)"""
    full = [(1, SUBJ, "HKWorkoutActivityType" + a, d, "min", "Watch", "1.0", None, e, e, e, st, md)
            for a, d, e, st, md in rows]
    return clean.clean_workouts(spark.createDataFrame(full, tables.RAW_WORKOUTS_SCHEMA))


def test_sleep_across_a_daylight_saving_change_counts_real_seconds(spark):
    r = records(spark, [(SLEEP, CORE, "2024-03-10 01:00:00 -0500", "2024-03-10 04:00:00 -0400")]).first()
    assert r.value == 7200.0
    assert r.time_elapsed == dt.timedelta(seconds=7200)


def test_sleep_day_boundary_is_20h_local(spark):
    rows = records(spark, [(SLEEP, CORE, "2024-05-01 19:00:00 +0000", "2024-05-01 19:59:59 +0000"),
                           (SLEEP, CORE, "2024-05-01 19:00:00 +0000", "2024-05-01 20:00:00 +0000")]).collect()
    assert sorted(r.end_date for r in rows) == [dt.date(2024, 5, 1), dt.date(2024, 5, 2)]
    assert all(r.unit == "s" for r in rows)


def test_sleep_seconds_are_modulo_one_day(spark):
    rows = records(spark, [(SLEEP, CORE, "2024-05-01 00:00:00 +0000", "2024-05-02 01:00:00 +0000"),
                           (SLEEP, DEEP, "2024-05-01 00:01:00 +0000", "2024-05-01 00:00:00 +0000")]).collect()
    assert sorted(r.value for r in rows) == [3600.0, 86340.0]


def test_type_prefix_is_cut_by_position(spark):
    r = records(spark, [("HKDataTypeSleepDurationGoal", "8", "2024-05-01 00:00:00 +0000",
                         "2024-05-01 00:00:00 +0000")]).first()
    assert r.type == "oal"


def test_unreadable_times_and_tokens_become_null(spark):
    rows = records(spark, [("HKQuantityTypeIdentifierStepCount", "HKCategoryValueSomethingNew",
                            "2024-05-01 00:00:00 +0000", "2024-05-01 00:00:00 +0000"),
                           ("HKQuantityTypeIdentifierStepCount", "5", "2024-05-01T00:00:00", "2024-05-01 00:00:00"),
                           ("HKQuantityTypeIdentifierStepCount", "1e2", "2024-02-30 00:00:00 +0000",
                            "2024-05-01 00:00:00 +0000")]).collect()
    by_value = {r.value2: r for r in rows}
    assert by_value["HKCategoryValueSomethingNew"].value is None
    assert by_value["5"].end_datetime is None and by_value["5"].end_date is None
    assert by_value["1e2"].value == 100.0 and by_value["1e2"].start_date is None


def test_quarantine_reasons_in_order(spark):
    raw = spark.createDataFrame([
        (1, SUBJ, None, None, "W", "1", None, None, "x", "bad", "bad", "v"),
        (1, SUBJ, None, "T", "W", "1", None, None, "x", "2024-05-01 00:00:00", "2024-05-01 00:00:00 +0000", "1"),
        (1, SUBJ, None, "T", "W", "1", None, None, "x", "2024-05-01 00:00:00 +0000",
         "2024-05-01 00:00:00 +0000", "HKCategoryValueSomethingNew"),
        (1, SUBJ, None, "T", "W", "1", None, None, "x", "2024-05-01 00:00:00 +0000",
         "2024-05-01 00:00:00 +0000", None),
    ], tables.RAW_RECORDS_SCHEMA)
    reasons = sorted(r.reason for r in inventory.record_quarantine(raw).collect())
    assert reasons == ["bad_time", "missing_type", "unknown_token"]


def test_same_reading_from_two_devices_counts_twice(spark):
    t = "2024-05-01 07:00:00 +0000"
    recs = records(spark, [("HKQuantityTypeIdentifierRestingHeartRate", "60", t, t, "Watch"),
                           ("HKQuantityTypeIdentifierRestingHeartRate", "60", t, t, "Phone")])
    r = daily.daily_resting_heart_rate(recs).first()
    assert r.AvgRestingHeartRateBPM == 120.0 and r.readings == 2


def test_energy_without_values_sums_to_zero_not_null(spark):
    t = "2024-05-01 07:00:00 +0000"
    recs = records(spark, [("HKQuantityTypeIdentifierActiveEnergyBurned", None, t, t)])
    r = daily.daily_calories(recs).first()
    assert r.ActiveCaloriesBurned == 0.0 and r.BasalCaloriesBurned is None and r.TotalCaloriesBurned is None


def test_week_without_a_complete_night_keeps_a_null_row(spark):
    recs = records(spark, [(SLEEP, CORE, "2024-12-02 00:00:00 +0000", "2024-12-02 03:00:00 +0000")])
    rows = reports.sleep_boxplots(recs).collect()
    assert len(rows) == 1 and rows[0].WeekEndingDate == dt.date(2024, 12, 8)
    assert (rows[0].Min, rows[0].Q1, rows[0].Median, rows[0].Q3, rows[0].Max) == (None,) * 5


def test_weekly_cutoff_is_exclusive(spark):
    nights = []
    for day in ("2024-01-01", "2024-11-17", "2024-11-18"):
        nights += [(SLEEP, v, f"{day} 00:00:00 +0000", f"{day} 01:00:00 +0000") for v in (CORE, DEEP, REM)]
    recs = records(spark, nights)
    spine = {r.EndDate for r in daily.date_spine(recs).collect()}
    assert spine == {dt.date(2024, 1, 1), dt.date(2024, 11, 17), dt.date(2024, 11, 18)}
    weeks = [r.WeekEndingDate for r in reports.sleep_boxplots(recs).collect()]
    assert weeks == [dt.date(2024, 11, 24)]


def test_no_strength_after_the_split_gives_no_b_row(spark):
    t = "2024-12-01 07:00:00 +0000"
    recs = records(spark, [("HKQuantityTypeIdentifierStepCount", "1", t, t)])
    wks = workouts(spark, [("TraditionalStrengthTraining", "30", t, [], [])])
    rows = reports.regimen_boxplots(recs, wks).collect()
    assert [r.Regimen for r in rows] == ["A"]


def test_missing_workouts_give_zeros(spark):
    t = "2024-05-01 07:00:00 +0000"
    recs = records(spark, [("HKQuantityTypeIdentifierStepCount", "1", t, t)])
    empty = workouts(spark, [])
    r = daily.health_record(recs, empty).first()
    assert (r.StrengthTrainingMinutes, r.RunningMinutes, r.RunningMiles, r.RunningMetersAscended,
            r.TotalWorkoutMinutes, r.Exercised) == (0, 0, 0.0, 0.0, 0, 0)


def test_elevation_units_are_not_converted(spark):
    t = "2024-05-01 07:00:00 +0000"
    rows = workouts(spark, [("Running", "30", t, [], [("HKElevationAscended", "100 ft")]),
                            ("Running", "30", t, [], [("HKElevationAscended", "4525 cm")]),
                            ("Running", "30", t, [], [("HKElevationAscended", "1000")])]).collect()
    got = sorted((r.elevation_ascended, r.elevation_ascended_unit) for r in rows)
    assert got == [(1.0, "ft"), (10.0, None), (45.2, "m")]


def test_last_distance_statistic_wins(spark):
    t = "2024-05-01 07:00:00 +0000"
    stat = "HKQuantityTypeIdentifierDistanceWalkingRunning"
    stats = [(stat, t, t, None, None, None, "9.9", "mi"), (stat, t, t, None, None, None, "1.04", "km")]
    r = workouts(spark, [("Running", "31.5", t, stats, [])]).first()
    assert (r.duration, r.distance_walking_running, r.distance_walking_running_unit) == (32, 1.0, "km")


def test_half_minutes_round_to_even(spark):
    t = "2024-05-01 07:00:00 +0000"
    rows = workouts(spark, [("Running", d, t, [], []) for d in ("30.5", "31.5", "0.4", "abc")]).collect()
    assert sorted((r.duration for r in rows), key=lambda x: (x is None, x)) == [0, 30, 32, None]


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("s", dt.date(2024, 1, 1))], "subject_id string, end_date date")
    with pytest.raises(sinks.MissingColumnsError):
        sinks.conform(df, sinks.VO2MAX_SCHEMA)


def test_conform_orders_and_casts(spark):
    df = spark.createDataFrame([(41, dt.date(2024, 1, 1), "s")], "VALUE int, END_DATE date, subject_id string")
    out = sinks.conform(df, sinks.VO2MAX_SCHEMA)
    assert out.columns == ["subject_id", "end_date", "value"]
    assert out.first().value == 41.0


def test_results_do_not_depend_on_the_session_time_zone(spark):
    rows = [(SLEEP, CORE, "2024-03-10 01:00:00 -0500", "2024-03-10 04:00:00 -0400"),
            ("HKQuantityTypeIdentifierActiveEnergyBurned", "5", "2024-11-03 01:30:00 -0400",
             "2024-11-03 01:30:00 -0500")]
    tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append(sorted(map(tuple, records(spark, rows).drop("time_elapsed").collect()), key=str))
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
    assert out[0] == out[1] == out[2]


def test_shift_applies_to_both_ends(spark):
    r = records(spark, [(SLEEP, CORE, "2024-05-01 22:00:00 +0000", "2024-05-02 02:30:00 +0000")]) \
        .select("start_datetime", "end_datetime", F.col("value")).first()
    assert r.start_datetime == dt.datetime(2024, 5, 2, 2, 0)
    assert r.end_datetime == dt.datetime(2024, 5, 2, 6, 30)
    assert r.value == 16200.0


def test_strict_cleaning_fails_on_unreadable_rows(spark):
    raw = spark.createDataFrame([
        (1, SUBJ, None, "T", "W", "1", None, None, "x", "2024-05-01 00:00:00 +0000",
         "2024-05-01 00:00:00 +0000", "HKCategoryValueSomethingNew"),
    ], tables.RAW_RECORDS_SCHEMA)
    assert clean.clean_records(raw).count() == 1
    with pytest.raises(Exception, match="unknown_token"):
        clean.clean_records(raw, strict=True).collect()


def test_wall_times_in_a_session_daylight_saving_gap_parse_exactly(spark):
    # 02:30 on 2025-03-09 does not exist in New York; the text's own offset decides.
    rows = [(SLEEP, CORE, "2025-03-09 01:30:00 -0500", "2025-03-09 02:30:00 -0500")]
    tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = records(spark, rows).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
    assert r.value == 3600.0
    assert r.end_datetime == dt.datetime(2025, 3, 9, 6, 30)


def test_blood_pressure_pairs_by_source_and_interval(spark):
    from pulseframe.operators import vitals

    t1, t2 = "2024-05-01 07:00:00 +0000", "2024-05-01 19:00:00 +0000"
    sys_t, dia_t = "HKQuantityTypeIdentifierBloodPressureSystolic", "HKQuantityTypeIdentifierBloodPressureDiastolic"
    # Made-up readings: one pair, one repeated pair, one diastolic without a partner.
    raw = spark.createDataFrame([
        (1, SUBJ, None, sys_t, "Cuff", "1", None, "mmHg", t1, t1, t1, "120"),
        (1, SUBJ, None, dia_t, "Cuff", "1", None, "mmHg", t1, t1, t1, "80"),
        (1, SUBJ, None, sys_t, "Cuff", "1", None, "mmHg", t2, t2, t2, "130"),
        (1, SUBJ, None, sys_t, "Cuff", "1", None, "mmHg", t2, t2, t2, "130"),
        (1, SUBJ, None, dia_t, "Cuff", "1", None, "mmHg", t2, t2, t2, "90"),
        (1, SUBJ, None, dia_t, "Phone", "1", None, "mmHg", t2, t2, t2, "70"),
    ], tables.RAW_RECORDS_SCHEMA)
    cleaned = clean.clean_records(raw.withColumn("start_text", raw["start_date"])
                                  .withColumn("end_text", raw["end_date"]),
                                  keep=["start_text", "end_text", "source_name"])
    r = vitals.daily_blood_pressure(cleaned).first()
    assert (r.readings, r.mean_systolic, r.mean_diastolic, r.max_systolic, r.max_diastolic, r.unpaired_records) \
        == (2, 125.0, 80.0, 130.0, 90.0, 1)
