"""Archives arrive day by day: each is taken in once, and damaged ones don't stop the others."""

from __future__ import annotations

import os
import zipfile

import pyarrow as pa
import pytest

from pulseframe.plans import ingest
from pulseframe.sources import archives, tables

DOCUMENT = "apple_health_export/export.xml"
RECORD = '<Record type="HKQuantityTypeIdentifierStepCount" value="{}" endDate="2025-01-01 10:00:00 +0000"/>'


def land(folder, subject, name, values, cut=False):
    """One made-up archive; ``cut`` breaks its document off in the middle."""
    os.makedirs(folder / subject, exist_ok=True)
    text = "<HealthData>" + "".join(RECORD.format(v) for v in values) + '<Workout duration="5"/></HealthData>'
    with zipfile.ZipFile(folder / subject / name, "w") as archive:
        archive.writestr(DOCUMENT, text[:-40] if cut else text)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs
            if f.endswith(".parquet")}


def test_runs_add_only_new_archives(spark, tmp_path, monkeypatch):
    landing, target = tmp_path / "landing", str(tmp_path / "tables")
    land(landing, "a", "export.zip", [1, 2])
    land(landing, "b", "export.zip", [3] * 9, cut=True)
    (landing / "b" / "export (1).zip").write_bytes(b"no zip file")
    assert ingest.ingest_new_archives(spark, str(landing), target) == 1
    assert ingest.ingest_new_archives(spark, str(landing), target) is None
    before = files(target)

    # A run that stops before its archives are listed leaves rows that the next run writes again.
    land(landing, "b", "export (2).zip", [4, 4])
    with monkeypatch.context() as broken:
        broken.setattr(ingest.archives, "workouts_of", lambda elements: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.ingest_new_archives(spark, str(landing), target)
    assert ingest.ingest_new_archives(spark, str(landing), target) == 2

    found = {(r.subject_id, os.path.basename(r.path).replace("%20", " ")): (r.run, r.status, r.record_rows, r.workout_rows)
             for r in ingest.ingest_report(spark, target).collect()}
    assert found == {("a", "export.zip"): (1, "loaded", 2, 1), ("b", "export.zip"): (1, "rejected", 0, 0),
                     ("b", "export (1).zip"): (1, "rejected", 0, 0), ("b", "export (2).zip"): (2, "loaded", 2, 1)}
    assert before.items() <= files(target).items()
    values = sorted(r.value for r in tables.read_table(spark, target, "raw_records").collect())
    assert values == ["1", "2", "4", "4"]


def test_scan_hands_rows_out_while_it_reads(tmp_path, monkeypatch):
    """Whatever the size of the pieces read, each element is whole and in one batch of few rows."""
    monkeypatch.setattr(archives, "READ_BYTES", 50)
    monkeypatch.setattr(archives, "BATCH_ROWS", 2)
    text = ("<HealthData>" + RECORD.format(1) * 3 + '<Workout duration="5"><MetadataEntry key="k" value="&lt;"/>'
            + RECORD.format(2) + '<WorkoutStatistics sum="7"/></Workout>' + f"<Correlation>{RECORD.format(3)}</Correlation>"
            + '<Other><Deep><Record value="9"/></Deep></Other></HealthData>')
    with zipfile.ZipFile(tmp_path / "export.zip", "w") as archive:
        archive.writestr(DOCUMENT, text)
    path = pa.RecordBatch.from_pylist([{"export_id": 1, "subject_id": "a", "path": str(tmp_path / "export.zip")}])
    batches = list(archives._scan_batches(iter([path]), DOCUMENT, False))
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert max(map(len, batches)) <= 3
    assert [(r["parent_tag"], r["value"]) for r in rows if r["tag"] == "Record"] == [
        (None, "1"), (None, "1"), (None, "1"), ("Workout", "2"), ("Correlation", "3")]
    (workout,) = [r for r in rows if r["tag"] == "Workout"]
    assert workout["metadata"] == [{"key": "k", "value": "<"}] and [s["sum"] for s in workout["statistics"]] == ["7"]
