"""Silence alerts across restarts and with late readings."""

from __future__ import annotations

import datetime as dt

import landing
import pytest

from pulseframe.sources import tables
from pulseframe.streaming import changelog, silences


@pytest.fixture
def device(spark, tmp_path):
    """Lands readings at the given hours of a made-up device and returns its silences, also in hours."""
    start = dt.datetime(2025, 1, 1)
    landed = iter(range(100))

    def send(*hours, subject="p", source="watch"):
        rows = [landing.record(subject, "StepCount", str(start + dt.timedelta(hours=h)), "1", source_name=source)
                for h in hours]
        schema = tables.RAW_RECORDS_SCHEMA
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1) \
            .write.parquet(str(tmp_path / f"raw_records{next(landed)}.parquet"))
        found = silences.watch_devices(spark, str(tmp_path), str(tmp_path / "state")).where(f"subject_id = '{subject}'")

        def hour(t):
            return None if t is None else (t - start).total_seconds() / 3600
        return sorted(((hour(r.last_reading), hour(r.resumed)) for r in found.collect()), key=str)
    return send


def test_alerts_are_raised_once_and_corrected(spark, tmp_path, device):
    assert device(0, 72, 72) == []  # exactly 72 hours are no silence
    assert device(200, subject="other") == []
    assert device(1) == [(72, None)]  # another device is far ahead
    log = spark.read.parquet(str(tmp_path / "state" / "alerts"))
    assert log.where("subject_id = 'p'").count() == 1
    assert device(300) == [(72, 300)]
    assert device(160) == [(160, 300), (72, 160)]  # a late reading splits the silence
    assert device(100, 230) == []
    alerts = changelog.current(spark, str(tmp_path / "state" / "alerts"), silences.ALERT_KEYS)
    assert alerts.where("subject_id = 'p' and withdrawn").count() == 2
