"""Stored summaries, histories, published groups and day profiles, against plain searches on made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import landing
import numpy as np
import pytest

from pulseframe.functions import vocab
from pulseframe.operators import anonymous, rollups
from pulseframe.plans import figures, habits, vitals
from pulseframe.sources import tables

ENERGY = "ActiveEnergyBurned"


def day(n: int) -> dt.date:
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


# ------------------------------------------------------------------ published groups


def check_groups(days, groups, k):
    """Every person-day lies in one group, every group covers k people, and none can be cut."""
    members = defaultdict(list)
    for who, when, value in days:
        inside = [g for g in groups if g.first_day <= when <= g.last_day and g.lowest <= value <= g.highest]
        assert len(inside) == 1
        members[inside[0]].append((who, when, value))
    assert len(members) == len(groups)
    for group, rows in members.items():
        assert group.people == len({r[0] for r in rows}) >= k
        assert group.person_days == len(rows)
        assert group.mean_value == pytest.approx(np.mean([r[2] for r in rows]))
        for axis in (1, 2):
            for cut in {r[axis] for r in rows}:
                below, above = {r[0] for r in rows if r[axis] <= cut}, {r[0] for r in rows if r[axis] > cut}
                assert min(len(below), len(above)) < k


@pytest.mark.parametrize("people, length, k", [(30, 6, 5), (6, 40, 5), (5, 10, 5), (12, 15, 2), (9, 20, 1)])
def test_groups_cover_k_people_and_cannot_be_cut(spark, people, length, k):
    draw = random.Random(people)
    days = [(f"p{p}", day(d), float(draw.choice([0, 0, 10, draw.randrange(900)])))
            for p in range(people) for d in range(length) if draw.random() < 0.7]
    frame = spark.createDataFrame(days, "subject_id string, day date, value double")
    groups = anonymous.grouped_days(frame, k)
    check_groups(days, groups.collect(), k)
    assert tuple(anonymous.withheld(frame, groups).first()) == (0, 0)


def test_too_few_people_are_withheld_and_reported(spark):
    frame = spark.createDataFrame([(p, day(d), 1.0) for p in "abcd" for d in range(3)],
                                  "subject_id string, day date, value double")
    groups = anonymous.grouped_days(frame, 5)
    assert groups.isEmpty()
    assert tuple(anonymous.withheld(frame, groups).first()) == (4, 12)


def test_summary_has_no_ids(spark, sf0001):
    found = figures.anonymous_summary(spark, sf0001, k=2)
    assert found.columns == ["first_day", "last_day", "lowest", "highest", "people", "person_days", "mean_energy"]


# ------------------------------------------------------------------ history of figures


def archive(number, subject, hour, path="export.zip"):
    return (number, subject, path, dt.datetime(2024, 4, 1, hour), 1, None, None, [vocab.DOCUMENT_MEMBER])


@pytest.fixture(scope="module")
def changing(spark, tmp_path_factory):
    """Five archives of one person and one of another; the figures change, return and go missing."""
    folder = str(tmp_path_factory.mktemp("changing"))
    exports = [archive(1, "a", 1), archive(2, "a", 2), archive(3, "a", 3), archive(4, "a", 4), archive(5, "a", 5),
               archive(6, "b", 2), archive(7, "a", 5, "a.zip")]
    values = {1: {0: "10", 1: "5"}, 2: {0: "10.4", 1: "7"}, 3: {0: "12", 1: "5"}, 4: {0: "10"}, 5: {0: "10", 1: "5"},
              6: {0: "1"}, 7: {0: "99"}}
    rows = [landing.record("a", ENERGY, f"{day(d)} 10:00:00", v, export_id=e) for e, days in values.items()
            for d, v in days.items()]
    for name, data in (("exports", exports), ("raw_records", [
            tuple(r.get(c) for c in tables.RAW_RECORDS_SCHEMA.fieldNames()) for r in rows])):
        spark.createDataFrame(data, tables.SCHEMAS[name]).write.parquet(tables.table_path(folder, name))
    return folder


def rows_of(frame):
    return sorted((r.subject_id, r.day, r.ActiveCaloriesBurned, r.valid_from.hour, r.valid_to and r.valid_to.hour)
                  for r in frame.collect())


HELD = sorted([("a", day(0), 10.0, 1, 3), ("a", day(0), 12.0, 3, 4), ("a", day(0), 10.0, 4, None),
               ("a", day(1), 5.0, 1, 2), ("a", day(1), 7.0, 2, 3), ("a", day(1), 5.0, 3, 4), ("a", day(1), 5.0, 5, None),
               ("b", day(0), 1.0, 2, None)], key=lambda r: r[:2] + (r[2], r[3]))


def test_history_by_hand(spark, changing):
    assert rows_of(figures.daily_figures_history(spark, changing)) == HELD


@pytest.mark.parametrize("order", [[1, 2, 3, 4, 5, 6, 7], [7, 3, 5, 1, 6, 2, 4]])
def test_history_is_the_same_in_any_order_of_arrival(spark, changing, tmp_path, order):
    exports, location = tables.read_table(spark, changing, "exports"), str(tmp_path / "history")
    for n in (2, 4, 7):
        known = exports.where(exports.export_id.isin(order[:n]))
        assert figures.add_to_history(spark, changing, location, known)
    assert rows_of(figures.read_history(spark, location)) == HELD
    assert figures.add_to_history(spark, changing, location) is None


def test_a_new_archive_writes_only_what_it_changes(spark, changing, tmp_path):
    exports, location = tables.read_table(spark, changing, "exports"), str(tmp_path / "history")
    figures.add_to_history(spark, changing, location, exports.where("export_id in (1, 6)"))
    figures.add_to_history(spark, changing, location, exports.where("export_id in (1, 2, 6)"))
    written = spark.read.parquet(f"{location}/versions/run=2")
    assert rows_of(written) == [("a", day(1), 5.0, 1, 2), ("a", day(1), 7.0, 2, None)]


# ------------------------------------------------------------------ stored daily summaries


def test_quartiles_stay_within_one_percent_of_rank(spark, tmp_path):
    draw = random.Random(5)
    rows = [landing.record(who, kind, f"{day(d)} 10:00:00", str(round(draw.gauss(70, 12), 3)))
            for who, size in (("a", 300), ("b", 3), ("c", 40)) for d in range(40) for kind in ("HeartRate", "RestingHeartRate")
            for _ in range(size if kind == "HeartRate" else 1)]
    rows += [landing.record("a", "HeartRate", f"{day(0)} 10:00:00", v) for v in ("none", None)]
    groups = defaultdict(list)
    for r in rows:
        if r["value"] not in ("none", None):
            when = dt.date.fromisoformat(r["end_date"][:10])
            week = when + dt.timedelta(days=6 - when.weekday())
            month = (when.replace(day=1) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
            for who in (r["subject_id"], None):
                for period in (("week", week), ("month", month)):
                    groups[(who, r["type"][24:], *period)].append(float(r["value"]))
    found = vitals.vitals_rollups(spark, landing.write(spark, tmp_path / "t", rows)).collect()
    assert len(found) == len(groups)
    for row in found:
        values = sorted(groups[(row.subject_id, row.kind, row.period, row.period_end)])
        n = len(values)
        assert (row.readings, row.Min, row.Max) == (n, values[0], values[-1])
        for q, got in ((0.25, row.Q1), (0.5, row.Median), (0.75, row.Q3)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert min(abs(i - q * (n - 1)) for i in ranks) <= math.ceil(n / 100)


def test_new_days_are_added_without_touching_stored_ones(spark, tmp_path):
    old = [landing.record("a", "HeartRate", f"{day(d)} 10:00:00", str(60 + d)) for d in range(3)]
    location = str(tmp_path / "daily")
    vitals.store_daily_summaries(spark, landing.write(spark, tmp_path / "one", old), location)
    # The second landing area no longer has the first days, so their summaries can only be the stored ones.
    new = [landing.record("a", "HeartRate", f"{day(d)} 10:00:00", str(90 + d)) for d in (2, 3)]
    vitals.store_daily_summaries(spark, landing.write(spark, tmp_path / "two", new), location, since=day(2))
    stored = vitals.read_daily_summaries(spark, location)
    assert sorted((r.day, r.greatest) for r in stored.collect()) == [
        (day(0), 60.0), (day(1), 61.0), (day(2), 92.0), (day(3), 93.0)]
    month = rollups.period_quartiles(stored).where("period = 'month' and subject_id = 'a'").first()
    assert (month.readings, month.Min, month.Max) == (4, 60.0, 93.0)


# ------------------------------------------------------------------ day profiles


def test_planted_profiles_are_told_apart(spark, tmp_path):
    draw = random.Random(2)
    planted = {0: [6, 7], 1: [12, 13], 2: [19, 20], 3: list(range(8, 20))}
    rows, truth = [], {}
    for d in range(200):
        kind = draw.randrange(4)
        truth[day(d)] = kind
        rows += [landing.record("a", "StepCount", f"{day(d)} {hour:02}:30:00", str(draw.randint(400, 600)))
                 for hour in planted[kind]]
    rows += [landing.record("a", "StepCount", f"{day(300)} 10:00:00", v) for v in ("0", "-5", "many", None)]
    folder = landing.write(spark, tmp_path / "t", rows)
    found = {r.day: r.profile for r in habits.day_profiles(spark, folder).collect()}
    assert found.keys() == truth.keys()
    assert len({(truth[d], p) for d, p in found.items()}) == 4
    assert {p for d, p in found.items() if truth[d] == 0} == {1}
    assert found == {r.day: r.profile for r in habits.day_profiles(spark, folder).collect()}


def test_no_steps_no_profiles(spark, tmp_path):
    rows = [landing.record("a", "HeartRate", f"{day(0)} 10:00:00", "60")]
    assert habits.day_profiles(spark, landing.write(spark, tmp_path / "t", rows)).isEmpty()
