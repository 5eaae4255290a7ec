"""End to end on a hand-written export: zip -> parse -> clean -> five report tables."""

from __future__ import annotations

import math
import os

import golden
import pytest

from pulseframe.plans import ingest, refresh
from pulseframe.sinks import versions
from pulseframe.sources import tables

REJECTED = "subject_id string, export_id bigint, path string, modification_time timestamp"


def _rows(df, drop=("subject_id",)):
    return [tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect()]


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _assert_rows(got, want):
    got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(scope="module")
def golden_run(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    landing, tables_dir, out = (str(base / n) for n in ("landing", "tables", "out"))
    golden.write_archive(landing)
    counts = ingest.ingest_landing(spark, landing, tables_dir)
    loaded = refresh.refresh_reports(spark, tables_dir, refresh.table_locations(out),
                                     rejected_location=os.path.join(out, "_rejected"))
    return tables_dir, out, counts, {r.table_name: r.rows for r in loaded.collect()}


def test_ingest_counts(golden_run):
    _, _, counts, _ = golden_run
    assert counts == {"exports": 1, "raw_records": len(golden.RECORDS), "raw_workouts": len(golden.WORKOUTS)}


def test_nested_record_is_kept_apart(spark, golden_run):
    tables_dir = golden_run[0]
    raw = tables.read_table(spark, tables_dir, "raw_records")
    assert raw.where("parent_tag = 'Correlation'").count() == 1


@pytest.mark.parametrize("name", list(golden.EXPECTED))
def test_report_matches_hand_derived_rows(spark, golden_run, name):
    _, out, _, loaded = golden_run
    got = refresh.read_reports(spark, out)[name]
    _assert_rows(_rows(got), golden.EXPECTED[name])
    assert loaded[name] == len(golden.EXPECTED[name])
    assert {r.subject_id for r in got.collect()} == {golden.SUBJECT}


def test_rerun_gives_identical_tables(spark, golden_run):
    tables_dir, out, _, _ = golden_run
    before = {n: sorted(_rows(df, ()), key=str) for n, df in refresh.read_reports(spark, out).items()}
    refresh.refresh_reports(spark, tables_dir, refresh.table_locations(out))
    after = {n: sorted(_rows(df, ()), key=str) for n, df in refresh.read_reports(spark, out).items()}
    assert before == after


def test_unreadable_input_leaves_tables_untouched(spark, golden_run, tmp_path):
    _, out, _, _ = golden_run
    before = {n: sorted(_rows(df, ()), key=str) for n, df in refresh.read_reports(spark, out).items()}
    with pytest.raises(Exception):
        refresh.refresh_reports(spark, str(tmp_path / "missing"), refresh.table_locations(out))
    after = {n: sorted(_rows(df, ()), key=str) for n, df in refresh.read_reports(spark, out).items()}
    assert before == after


def test_unknown_table_key_is_an_error(spark, golden_run):
    tables_dir = golden_run[0]
    with pytest.raises(KeyError):
        refresh.refresh_reports(spark, tables_dir, {"health_record": "/nowhere"})


def test_truncated_document_fails_the_parse(spark, tmp_path):
    landing = str(tmp_path / "landing")
    golden.write_archive(landing, body=golden.document()[:500])
    with pytest.raises(Exception):
        ingest.ingest_landing(spark, landing, str(tmp_path / "tables"))


def test_newest_archive_wins_and_broken_newest_is_reported(spark, tmp_path):
    landing = str(tmp_path / "landing")
    good = "00000000-0000-4000-8000-000000000002"
    broken = "00000000-0000-4000-8000-000000000003"
    for i, name in enumerate(["export.zip", "export (1).zip", "export (2).zip"]):
        golden.write_archive(landing, subject=good, name=name, mtime=1_700_000_000 + i * 1000)
    golden.write_archive(landing, subject=broken, name="export.zip", mtime=1_700_000_000)
    golden.write_archive(landing, subject=broken, name="export (1).zip", members=("apple_health_export/cda.xml",),
                         mtime=1_700_001_000)
    tables_dir, out = str(tmp_path / "tables"), str(tmp_path / "out")
    ingest.ingest_landing(spark, landing, tables_dir)
    newest = {r.subject_id: r for r in tables.newest_archives(tables.read_table(spark, tables_dir, "exports")).collect()}
    assert newest[good].path.endswith("export%20(2).zip") or newest[good].path.endswith("export (2).zip")
    assert newest[good].archives == 3 and newest[good].has_document
    assert not newest[broken].has_document
    refresh.refresh_reports(spark, tables_dir, refresh.table_locations(out),
                            rejected_location=os.path.join(out, "_rejected"))
    rejected = versions.read_current(spark, os.path.join(out, "_rejected"), REJECTED).collect()
    assert [r.subject_id for r in rejected] == [broken]
    health = refresh.read_reports(spark, out)["health_record"]
    assert {r.subject_id for r in health.collect()} == {good}
    assert health.count() == len(golden.HEALTH_RECORD)


def test_empty_landing_area_is_an_error(spark, tmp_path):
    os.makedirs(tmp_path / "landing")
    with pytest.raises(Exception):
        ingest.ingest_landing(spark, str(tmp_path / "landing"), str(tmp_path / "tables"))
