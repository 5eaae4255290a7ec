"""Physical-plan checks: pruned scans, no Python in the hot path, few shuffles."""

from __future__ import annotations

import contextlib
import io
import re

from pulseframe.functions import vocab
from pulseframe.operators import incremental as inc
from pulseframe.plans import activity, incremental, summary
from pulseframe.sources import tables


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


plan_text = formatted


def test_daily_summary_plan(spark, sf0001):
    df = summary.health_record(spark, sf0001)
    text = formatted(df)
    # No Python evaluation anywhere in the daily summary.
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Raw columns the summary never needs are not read from Parquet.
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    record_scans = [s for s in schemas if "parent_tag" in s]
    assert record_scans and all("device" not in s and "source_version" not in s for s in record_scans)
    # The null parent filter and the report-start bound on the raw end-time
    # text reach the Parquet reader.
    assert "IsNull(parent_tag)" in text
    assert "GreaterThanOrEqual(end_date,2023-12-31)" in text
    # Records and workouts meet in one union + aggregate (no join between them);
    # the only joins are broadcast semi joins against the current-archive list.
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin LeftSemi") == 2 and "SortMergeJoin" not in tree
    # Shuffles: the daily aggregate and the next-night window over raw-derived
    # rows, plus one small aggregate over the archive list per input table.
    shuffles = re.findall(r"[-+:\s]Exchange \(", tree)
    assert len(shuffles) == 4


def test_current_archive_list_is_broadcast(spark, sf0001):
    text = plan_text(summary.cleaned_records(spark, sf0001, kinds=[vocab.VO2_MAX]))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_population_quantiles_shuffle_histograms_not_values(spark, sf0001):
    text = formatted(activity.population_weekly_sleep(spark, sf0001))
    assert "percentile" not in text.lower()
    assert "Window" in text


def test_windows_are_partitioned(spark, sf0001):
    for df in (summary.next_night_sleep(spark, sf0001), activity.rolling_7day_workout_minutes(spark, sf0001)):
        text = formatted(df)
        assert "SinglePartition" not in text


def test_single_kind_jobs_push_a_type_suffix_test(spark, sf0001):
    from pulseframe.plans import summary as plans

    text = formatted(plans.cleaned_records(spark, sf0001, kinds=[vocab.VO2_MAX]))
    assert "StringEndsWith(type,VO2Max)" in text
    text = formatted(plans.daily_calories(spark, sf0001))
    assert "StringEndsWith(type,ActiveEnergyBurned)" in text and "GreaterThanOrEqual(end_date,2023-12-31)" in text


def test_record_history_is_dealt_out_and_sorted_once(spark, sf0001):
    raw, archives = (tables.read_table(spark, sf0001, name) for name in ("raw_records", "exports"))
    merged = inc.merge_history(spark.createDataFrame([], incremental.HISTORY_SCHEMA), raw, archives)
    tree = formatted(merged.sortWithinPartitions("subject_id")).split("\n\n")[0]
    assert len(re.findall(r"[-+:\s]Exchange \(", tree)) == 1
    assert len(re.findall(r"[-+:\s]Sort \(", tree)) == 1


def test_days_to_recompute_filter_records_without_a_shuffle(spark, sf0001):
    days = spark.createDataFrame([("a", None)], "subject_id string, day date")
    records, workouts = summary.cleaned_records(spark, sf0001), summary.cleaned_workouts(spark, sf0001)
    text = formatted(inc.recompute_daily(records, workouts, days, days)).split("\n\n")[0]
    # Records and workouts each meet the current archives and the days.
    assert text.count("BroadcastHashJoin LeftSemi") == 4
