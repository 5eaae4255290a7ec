"""People who ask for it leave no row in any table."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulseframe.operators import incremental as merging
from pulseframe.plans import erasure, incremental, refresh
from pulseframe.sinks import versions
from pulseframe.sources import tables


def test_erased_people_are_in_no_table(spark, sf0001, tmp_path):
    exports = tables.read_table(spark, sf0001, "exports")
    people = [r.subject_id for r in exports.select("subject_id").distinct().orderBy("subject_id").limit(2).collect()]
    both, first, then = (str(tmp_path / name) for name in ("both", "first", "then"))
    counts = {r.table_name: r for r in erasure.erase_subjects(spark, sf0001, both, people).collect()}
    assert all(r.rows_erased > 0 and r.rows_before == r.rows_erased + r.rows_left for r in counts.values())
    history = versions.read_current(spark, f"{both}/record_history", incremental.HISTORY_SCHEMA, "data")
    derived = [*refresh.read_reports(spark, both).values(), history]
    assert all(not t.isEmpty() and t.where(F.col("subject_id").isin(people)).isEmpty() for t in derived)

    # One after another leaves the same tables.
    erasure.erase_landed(spark, sf0001, first, people[:1])
    erasure.erase_landed(spark, first, then, people[1:])
    for name in erasure.LANDED:
        one, other = (tables.read_table(spark, d, name) for d in (both, then))
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_history_is_merged_in_tasks_of_bounded_size(spark, sf0001, monkeypatch):
    """Rows that compress well must not meet in one task because their shuffled bytes are few."""
    monkeypatch.setattr(merging, "ROWS_PER_TASK", 500)
    records = tables.read_table(spark, sf0001, "raw_records")
    merged = merging.merge_history(spark.createDataFrame([], incremental.HISTORY_SCHEMA), records,
                                   tables.read_table(spark, sf0001, "exports"))
    sizes = [r["count"] for r in merged.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= records.count() // 500 and max(sizes) < 1000
