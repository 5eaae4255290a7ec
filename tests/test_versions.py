"""Committed versions: a stopped write never becomes current; reruns do not duplicate rows."""

from __future__ import annotations

import os

from pulseframe.plans import incremental, refresh
from pulseframe.sinks import tables as sinks
from pulseframe.sinks import versions


def test_uncommitted_folder_is_ignored_and_overwritten(spark, tmp_path):
    loc = str(tmp_path / "t")
    schema = "k long"
    assert versions.read_current(spark, loc, schema).count() == 0
    v1, rows = versions.write_next(spark, loc, {None: spark.range(3).toDF("k")})
    assert (v1, rows[None]) == (1, 3)
    # A job that stopped after writing its files but before committing.
    spark.range(100).toDF("k").write.parquet(versions.version_path(loc, 2))
    assert versions.read_current(spark, loc, schema).count() == 3
    v2, _ = versions.write_next(spark, loc, {None: spark.range(5).toDF("k")})
    assert v2 == 2 and versions.read_current(spark, loc, schema).count() == 5


def test_subject_upsert_rerun_changes_nothing(spark, odd, tmp_path):
    root = str(tmp_path / "reports")
    exports = refresh.tables.read_table(spark, odd, "exports")
    before = exports.where(exports.modification_time <= incremental.DEFAULT_SINCE)
    refresh.refresh_reports(spark, odd, refresh.table_locations(root), exports=before)
    incremental.refresh_subjects(spark, odd, root, incremental.DEFAULT_SINCE)
    first = {n: sorted(map(tuple, df.collect()), key=str) for n, df in refresh.read_reports(spark, root).items()}
    incremental.refresh_subjects(spark, odd, root, incremental.DEFAULT_SINCE)
    second = {n: sorted(map(tuple, df.collect()), key=str) for n, df in refresh.read_reports(spark, root).items()}
    assert first == second


def test_subject_upsert_equals_full_refresh_for_listed_subjects(spark, sf0001, tmp_path):
    # Rows are selected by archive; where every row's subject matches its
    # archive's, the upserted subjects equal a full refresh.
    root, full = str(tmp_path / "inc"), str(tmp_path / "full")
    exports = refresh.tables.read_table(spark, sf0001, "exports")
    before = exports.where(exports.modification_time <= incremental.DEFAULT_SINCE)
    refresh.refresh_reports(spark, sf0001, refresh.table_locations(root), exports=before)
    listing = incremental.refresh_subjects(spark, sf0001, root, incremental.DEFAULT_SINCE)
    refresh.refresh_reports(spark, sf0001, refresh.table_locations(full))
    replaced = {r.subject_id for r in listing.collect() if r.has_document}
    assert replaced
    inc, ref = refresh.read_reports(spark, root), refresh.read_reports(spark, full)
    for name in sinks.REPORT_SCHEMAS:
        got = sorted((tuple(r) for r in inc[name].collect() if r.subject_id in replaced), key=str)
        want = sorted((tuple(r) for r in ref[name].collect() if r.subject_id in replaced), key=str)
        assert got == want, name


def test_upsert_of_one_person_equals_full_refresh(spark, odd, tmp_path):
    # In these tables some archives hold rows that name another person.
    root = str(tmp_path / "reports")
    refresh.refresh_reports(spark, odd, refresh.table_locations(root))

    def rows():
        return {n: sorted(map(tuple, df.collect()), key=str) for n, df in refresh.read_reports(spark, root).items()}

    full = rows()
    owners = refresh.tables.newest_archives(refresh.tables.read_table(spark, odd, "exports")).where("has_document")
    records = refresh.tables.read_table(spark, odd, "raw_records").selectExpr("export_id", "subject_id named")
    mixed = owners.join(records, "export_id").where("named != subject_id").select(*owners.columns).distinct()
    assert mixed.count()
    one = mixed.orderBy("subject_id").limit(1)
    for _ in range(2):
        incremental.replace_subjects(spark, odd, root, one)
        assert rows() == full


def test_history_merge_rerun_changes_nothing(spark, sf0001, tmp_path):
    loc = str(tmp_path / "history")
    readable = refresh.tables.readable_exports(refresh.tables.read_table(spark, sf0001, "exports"))
    first = incremental.merge_into_history(spark, sf0001, loc, readable)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = incremental.merge_into_history(spark, sf0001, loc, readable)
    assert sorted(map(tuple, again.collect()), key=str) == rows
    assert os.path.isdir(versions.version_path(loc, 2, "data"))
