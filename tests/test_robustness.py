"""Input and settings as they occur outside the prepared tables."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import zipfile

import pytest
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.operators import daily, vitals
from pulseframe.plans import ingest
from pulseframe.streaming import jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_streams_read_files_and_folders(spark, sf0001, tmp_path):
    """A table that Spark wrote is a folder of part files; the stream gives the same rows."""
    spark.read.parquet(f"{sf0001}/raw_records.parquet").repartition(3).write.parquet(
        str(tmp_path / "raw_records.parquet"))
    one, parts = (jobs.vo2max_stream(spark, d) for d in (sf0001, str(tmp_path)))
    assert one.count() > 0 and one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()


@pytest.mark.parametrize("text, number, minutes", [("5\n", None, None), ("1e30", 1e30, None), ("2.5", 2.5, 2)])
def test_numbers_take_nothing_else(spark, text, number, minutes):
    row = spark.createDataFrame([(text, "2024-12-29 02:30:00 -0500\n")], "v string, t string").select(
        C.number("v").alias("n"), C.whole_minutes("v").alias("m"), C.is_time_text("t").alias("t")).first()
    assert (row.n, row.m, row.t) == (number, minutes, False)


def test_exact_sum_takes_any_size(spark):
    rows = spark.createDataFrame([(1, 0.5000000004), (2, 1e25), (2, 1.0), (3, None)], "k int, v double")
    got = {r.k: r.s for r in rows.groupBy("k").agg(C.exact_sum(F.col("v")).alias("s")).collect()}
    assert got == {1: 0.5000000004, 2: 1e25, 3: None}


def test_daily_energy_takes_any_size(spark):
    """One absurd value (made up) neither fails the day's sum nor touches other days."""
    day, other = dt.date(2025, 1, 5), dt.date(2025, 1, 6)
    rows = [("p", day, "ActiveEnergyBurned", 1e25), ("p", day, "ActiveEnergyBurned", 2.0),
            ("p", other, "ActiveEnergyBurned", 0.25), ("p", other, "ActiveEnergyBurned", 0.2500000004)]
    cleaned = spark.createDataFrame([(*r, None) for r in rows],
                                    "subject_id string, end_date date, type string, value double, value2 string")
    got = {r.EndDate: r.ActiveCaloriesBurned for r in daily.daily_calories(cleaned).collect()}
    assert got == {day: 1e25, other: 1.0}


def test_sleep_on_two_devices_counts_once(spark):
    asleep, day = "HKCategoryValueSleepAnalysisAsleepCore", "2024-12-29 0"
    rows = [("p", f"{day}0:00:00 +0000", f"{day}6:00:00 +0000", asleep),
            ("p", f"{day}0:05:00 +0000", f"{day}6:00:00 +0000", asleep)]
    night = vitals.sleep_sessions(spark.createDataFrame(
        rows, "subject_id string, start_date string, end_date string, value string")).collect()
    assert [(n.asleep_minutes, n.efficiency) for n in night] == [(360, 1)]


def _landing(folder):
    """One good archive and one cut short, both made up for the test."""
    for person in ("good", "cut"):
        os.makedirs(folder / person)
        path = folder / person / "export.zip"
        with zipfile.ZipFile(path, "w") as zf:
            zf.writestr("apple_health_export/export.xml", "<HealthData locale='en_US'><Record type='HKx' value='1'/>"
                        "</HealthData>")
    path.write_bytes(path.read_bytes()[:60])


def test_damaged_archives_do_not_stop_the_others(spark, tmp_path):
    _landing(tmp_path / "landing")
    counts = ingest.ingest_landing(spark, str(tmp_path / "landing"), str(tmp_path / "tables"))
    assert counts == {"exports": 2, "raw_records": 1, "raw_workouts": 0}


def test_example_runs_in_a_fresh_session(tmp_path):
    """Nothing is set beforehand, as in the README."""
    _landing(tmp_path / "landing")
    code = f"""
from pulseframe.session import build_session
from pulseframe.plans import ingest, refresh
spark = build_session("local[2]", extra={{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}})
ingest.ingest_landing(spark, {str(tmp_path / "landing")!r}, {str(tmp_path / "tables")!r})
print("TABLES", refresh.refresh_reports(spark, {str(tmp_path / "tables")!r},
                                        refresh.table_locations({str(tmp_path / "reports")!r})).count())
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300,
                          cwd=tmp_path, env=os.environ | {"PYTHONPATH": ROOT})
    assert "TABLES 5" in done.stdout, done.stderr[-2000:]
