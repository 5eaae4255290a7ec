"""Streams stopped and restarted between arrivals neither lose nor repeat rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from pulseframe.streaming import changelog, jobs
from pulseframe.sources import tables


def _split(src: str, name: str, out: str, parts: int = 2) -> list[str]:
    """Cut one landing table into ``parts`` files named like the table, kept aside until fed."""
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"{name}_{i}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def _feed(path: str, source: str) -> None:
    os.makedirs(source, exist_ok=True)
    os.replace(path, os.path.join(source, os.path.basename(path)))


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def pieces(sf0001, tmp_path):
    held = tmp_path / "held"
    held.mkdir()
    return {
        "records": _split(os.path.join(sf0001, "raw_records.parquet"), "raw_records", str(held)),
        "workouts": _split(os.path.join(sf0001, "raw_workouts.parquet"), "raw_workouts", str(held)),
        "source": str(tmp_path / "source"),
        "out": str(tmp_path / "out"),
    }


def test_clean_stream_restarts_exactly_once(spark, sf0001, pieces):
    source, target, ckpt = pieces["source"], pieces["out"] + "/t", pieces["out"] + "/c"
    _feed(pieces["records"][0], source)
    jobs.append_to_table(jobs.clean_records_stream(jobs.read_stream(spark, source, "raw_records")), target, ckpt)
    first = spark.read.parquet(target).count()
    _feed(pieces["records"][1], source)
    for _ in range(2):  # the second run finds nothing new
        jobs.append_to_table(jobs.clean_records_stream(jobs.read_stream(spark, source, "raw_records")), target, ckpt)
    got = spark.read.parquet(target)
    want = jobs.clean_records_stream(tables.read_table(spark, sf0001, "raw_records"))
    assert 0 < first < got.count()
    assert _multiset(got) == _multiset(want)


def test_aggregate_stream_keeps_state_across_restarts(spark, sf0001, pieces):
    source, target, ckpt = pieces["source"], pieces["out"] + "/t", pieces["out"] + "/c"
    keys = jobs.CALORIE_KEYS
    for path in pieces["records"]:
        _feed(path, source)
        jobs.upsert_stream(jobs.daily_calorie_totals(jobs.read_stream(spark, source, "raw_records")),
                           keys, target, ckpt)
    got = changelog.current(spark, target, keys)
    want = jobs.daily_calorie_totals(tables.read_table(spark, sf0001, "raw_records"))
    assert _multiset(got.select(*want.columns)) == _multiset(want)


def test_dedup_stream_emits_each_record_once(spark, sf0001, pieces):
    source, target, ckpt = pieces["source"], pieces["out"] + "/t", pieces["out"] + "/c"
    for path in pieces["records"]:
        _feed(path, source)
        jobs.append_to_table(jobs.distinct_records(jobs.read_stream(spark, source, "raw_records")), target, ckpt)
    got = spark.read.parquet(target)
    want = jobs.distinct_records(tables.read_table(spark, sf0001, "raw_records"))
    assert got.count() == got.distinct().count()
    assert _multiset(got) == _multiset(want)


def test_grouped_workouts_stream_matches_batch(spark, sf0001, pieces):
    source, target, ckpt = pieces["source"], pieces["out"] + "/t", pieces["out"] + "/c"
    for path in pieces["workouts"]:
        _feed(path, source)
        jobs.upsert_stream(jobs.grouped_workout_minutes(jobs.read_stream(spark, source, "raw_workouts")),
                           jobs.GROUPED_KEYS, target, ckpt)
    got = changelog.current(spark, target, jobs.GROUPED_KEYS)
    want = jobs.grouped_workout_minutes(tables.read_table(spark, sf0001, "raw_workouts"))
    assert _multiset(got.select(*want.columns)) == _multiset(want)


def test_landing_stream_requests_refresh_only_for_changed_subjects(spark, sf0001, tmp_path):
    exports = pq.read_table(os.path.join(sf0001, "exports.parquet"))
    times = exports.column("modification_time").to_pylist()
    cut = sorted(times)[len(times) // 2]
    older = exports.filter([t <= cut for t in times])
    newer = exports.filter([t > cut for t in times])
    source, root = str(tmp_path / "source"), str(tmp_path / "state")
    os.makedirs(source)
    requested = []
    pq.write_table(older, os.path.join(source, "exports_0.parquet"))
    jobs.track_current_archives(spark, source, root, lambda df: requested.append({r.subject_id for r in df.collect()}))
    assert requested == [{r["subject_id"] for r in older.to_pylist()}]
    pq.write_table(newer, os.path.join(source, "exports_1.parquet"))
    final = jobs.track_current_archives(spark, source, root,
                                        lambda df: requested.append({r.subject_id for r in df.collect()}))
    want = tables.newest_archives(tables.read_table(spark, sf0001, "exports")).select(
        "subject_id", "export_id", "path", "modification_time", "has_document")
    assert _multiset(final.select(*want.columns)) == _multiset(want)
    newest_late = {r["subject_id"] for r in newer.to_pylist()}
    assert len(requested) == 2 and requested[1] == newest_late


def test_seen_records_are_kept_on_disk(spark, sf0001, tmp_path):
    """Also in a session that keeps state in memory, whose own setting stays as it was."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    jobs.append_to_table(jobs.distinct_records(jobs.read_stream(spark, sf0001, "raw_records")), str(tmp_path / "table"),
                         str(tmp_path / "checkpoint"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.get(name) == before
