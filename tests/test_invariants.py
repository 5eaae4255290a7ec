"""Properties that must hold whatever the partitioning, and accuracy of the approximate jobs."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from pulseframe.functions import columns as C
from pulseframe.operators import activity
from pulseframe.plans import activity as activity_plans
from pulseframe.plans import landing, summary
from pulseframe.sources import tables


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("zone", ["Pacific/Auckland", "America/New_York"])
def test_daily_summary_ignores_shuffle_partitions_and_time_zone(spark, odd, zone):
    base = _sorted_rows(summary.health_record(spark, odd))
    conf = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        spark.conf.set("spark.sql.session.timeZone", zone)
        other = _sorted_rows(summary.health_record(spark, odd))
        cleaned = _sorted_rows(summary.clean_records(spark, odd).drop("time_elapsed"))
    finally:
        for k, v in conf.items():
            spark.conf.set(k, v)
    assert base == other
    assert cleaned == _sorted_rows(summary.clean_records(spark, odd).drop("time_elapsed"))


@pytest.mark.parametrize("job", [summary.sleep_boxplots, summary.regimen_boxplots,
                                 activity_plans.population_weekly_sleep,
                                 activity_plans.population_regimen_boxplots])
def test_five_numbers_are_ordered(spark, odd, job):
    for r in job(spark, odd).collect():
        vals = [r.Min, r.Q1, r.Median, r.Q3, r.Max]
        if vals[0] is None:
            assert vals == [None] * 5
        else:
            assert vals == sorted(vals)


def _rank_ok(values, q, got):
    """An observed value whose rank differs from q*(n-1) by at most ceil(1% of n)."""
    values = sorted(values)
    n = len(values)
    target = q * (n - 1)
    tol = math.ceil(0.01 * n)
    ranks = [i for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(i - target) for i in ranks) <= tol + 1e-9


def test_approximate_weekly_sleep_quartiles_are_within_rank_tolerance(spark, odd):
    nights = activity.nightly_totals(summary.cleaned_records(spark, odd), None)
    truth = defaultdict(list)
    for r in nights.select(C.week_ending("EndDate").alias("w"), "TotalSleepHours").collect():
        if r.TotalSleepHours is not None:
            truth[r.w].append(r.TotalSleepHours)
    got = activity_plans.population_weekly_sleep_approx(spark, odd).collect()
    assert got
    for r in got:
        vals = truth[r.WeekEndingDate]
        assert r.nights == len(vals) and r.Min == min(vals) and r.Max == max(vals)
        for q, v in ((0.25, r.Q1), (0.5, r.Median), (0.75, r.Q3)):
            assert _rank_ok(vals, q, v)


def test_approximate_workout_quartiles_are_within_rank_tolerance(spark, odd):
    wk = summary.cleaned_workouts(spark, odd)
    truth = defaultdict(list)
    for r in wk.collect():
        if r.workout_activity_type is not None and r.duration is not None:
            truth[r.workout_activity_type].append(r.duration)
    got = activity_plans.workout_minutes_quantiles_approx(spark, odd).collect()
    assert {r.activity for r in got} == set(truth)
    for r in got:
        vals = truth[r.activity]
        assert r.workouts == len(vals) and r.min_minutes == min(vals) and r.max_minutes == max(vals)
        for q, v in ((0.25, r.q1_minutes), (0.5, r.median_minutes), (0.75, r.q3_minutes)):
            assert _rank_ok(vals, q, v)


def test_approximate_active_subjects_within_five_percent(spark, odd):
    raw = tables.read_table(spark, odd, "raw_records")
    truth = defaultdict(set)
    counts = defaultdict(int)
    for r in raw.select("subject_id", C.local_date("end_date").alias("d")).collect():
        if r.d is not None:
            truth[r.d].add(r.subject_id)
            counts[r.d] += 1
    got = landing.daily_active_subjects_approx(spark, odd).collect()
    assert {r.day for r in got} == set(truth)
    for r in got:
        exact = len(truth[r.day])
        assert r.records == counts[r.day]
        if exact <= 10:
            assert r.subjects == exact
        else:
            assert abs(r.subjects - exact) <= 0.05 * exact


def test_incremental_summary_equals_full_recompute(spark, odd):
    from pulseframe.plans import incremental

    inc = incremental.health_record_incremental(spark, odd)
    full = summary.health_record(spark, odd)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_scoped_recompute_matches_full_rows_for_touched_days(spark, odd):
    from pyspark.sql import functions as F

    from pulseframe.functions import vocab
    from pulseframe.operators import daily
    from pulseframe.operators import incremental as inc

    records, workouts = summary.cleaned_inputs(spark, odd)
    full = daily.health_record(records, workouts)
    days = (records.select("subject_id", F.col("end_date").alias("day"))
            .where(F.col("day") >= F.lit(vocab.REPORT_START)).distinct())
    # A scattered third of the days stands in for the days an update touched.
    touched = days.where(F.dayofmonth("day") % 3 == 0)
    got = inc.recompute_daily(records, workouts, touched, days)
    want = full.join(touched.withColumnRenamed("day", "EndDate"), ["subject_id", "EndDate"], "left_semi")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
