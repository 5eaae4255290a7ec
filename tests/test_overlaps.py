"""Overlapping readings of several devices count once. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pulseframe.operators import overlaps, vitals

COLUMNS = "subject_id string, type string, source_name string, start_date string, end_date string, value string"


def _reading(source, start, end, value, kind="StepCount", day="2025-01-05"):
    return ("p", "HKQuantityTypeIdentifier" + kind, source, f"{day} {start} +0000", f"{day} {end} +0000", value)


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 9)).map(lambda x: (x[0], x[0] + x[1])), max_size=12))
def test_uncovered_matches_second_by_second_count(spans):
    for i, ((start, end), free) in enumerate(zip(spans, overlaps.uncovered(spans), strict=True)):
        taken = {second for s, e in spans[:i] for second in range(s, e)}
        assert (free or 0) == len(set(range(start, end)) - taken)
        if start == end:
            assert (free is None) == any(s <= start <= e for s, e in spans[:i])


def test_steps_of_the_preferred_source_count(spark):
    rows = [_reading("Phone", "10:00:00", "11:00:00", "600"), _reading("Watch", "10:30:00", "11:00:00", "400"),
            _reading("Watch", "10:30:00", "11:00:00", "400"), _reading(None, "10:45:00", "10:45:00", "50"),
            _reading("Ring", "12:00:00", "12:00:00", "7"), _reading("Ring", "12:00:00", "12:00:00", "5"),
            _reading("Ring", "13:00:00", "12:00:00", "9"), _reading("Ring", "13:00:00", "14:00:00", "many"),
            _reading("Phone", "10:00:00", "10:10:00", "0", day="2025-01-06")]
    found = overlaps.step_totals(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.day.day, r.steps) for r in found} == {(5, 300.0 + 400.0 + 7.0), (6, 0.0)}
    assert overlaps.step_totals(spark.createDataFrame([], COLUMNS)).count() == 0


def test_one_python_call_counts_the_steps_of_many_days():
    """Days may be split over batches; those with readings that count for nothing are there too."""
    day = dt.date(1970, 1, 1)
    rows = [{"subject_id": f"p{i // 3}", "part": 0, "day": day, "s": 0, "e": 10 * (i % 3), "v": 6.0} for i in range(30)]
    rows.append({"subject_id": "q", "part": 1, "day": day, "s": 0, "e": 86400, "v": float("inf")})
    batches = (pa.RecordBatch.from_pylist(rows[i:i + 4]) for i in range(0, len(rows), 4))
    (found,) = overlaps._counted(batches)
    assert [tuple(r.values()) for r in found.to_pylist()] == [
        *((f"p{i}", day, 6.0 + 6.0 + 3.0) for i in range(10)), ("q", day, 0.0)]


def test_heart_rate_sample_lasts_past_midnight_until_the_next(spark):
    rows = [_reading("Watch", "23:58:00", "23:58:00", "130", "HeartRate"),
            _reading("Watch", "00:01:00", "00:01:00", "100", "HeartRate", "2025-01-06"),
            _reading("Phone", "00:01:00", "00:01:00", "90", "HeartRate", "2025-01-06")]
    found = vitals.heart_rate_zones(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.day, r.zone, r.minutes) for r in found} == {
        (dt.date(2025, 1, 5), 3, 3.0), (dt.date(2025, 1, 6), 2, 10.0)}


def test_energy_counts_for_workouts_by_its_share(spark):
    energy = [_reading("Watch", start, end, value, "ActiveEnergyBurned") for start, end, value in (
        ("10:00:00", "11:00:00", "60"), ("10:30:00", "10:30:00", "5"), ("12:00:00", "12:00:00", "7"),
        ("12:00:01", "12:00:01", "9"), ("13:00:00", "12:00:00", "1"), ("14:00:00", "15:00:00", "1e999"))]
    energy.append(("p", "HKQuantityTypeIdentifierActiveEnergyBurned", "Watch", "2025-01-06 23:00:00 +0000",
                   "2025-01-07 01:00:00 +0000", "100"))
    workouts = [("p", f"{start} +0000", f"{end} +0000") for start, end in (
        ("2025-01-05 10:15:00", "2025-01-05 10:45:00"), ("2025-01-05 10:30:00", "2025-01-05 10:45:00"),
        ("2025-01-05 10:20:00", "2025-01-05 10:30:00"), ("2025-01-05 11:30:00", "2025-01-05 12:00:00"),
        ("2025-01-06 23:30:00", "2025-01-07 00:30:00"), ("2025-01-07 09:00:00", "2025-01-06 09:00:00"))]
    found = overlaps.energy_in_workouts(spark.createDataFrame(energy, COLUMNS), spark.createDataFrame(
        workouts, "subject_id string, start_date string, end_date string")).collect()
    assert {(r.day.day, r.active_calories, r.workout_calories) for r in found} == {
        (5, float("inf"), 30.0 + 5.0 + 7.0), (7, 100.0, 50.0)}
