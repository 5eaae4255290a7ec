"""Training and sleep habits on small made-up tables, against plain searches."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import landing
import numpy as np

from pulseframe.operators import regimens, sequences
from pulseframe.plans import habits, summary

ASLEEP = "HKCategoryValueSleepAnalysisAsleepCore"


def all_segmentations(minutes):
    """Starts of the best runs, by trying every set of cuts."""
    n = len(minutes)
    penalty = 3 * np.log(n) * np.mean(np.diff(minutes) ** 2) / 2 if n > 1 else 0.0
    found = []
    for size in range(n):
        for cuts in combinations(range(1, n), size):
            runs = np.split(minutes, cuts)
            found.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + penalty * size, 6), size, cuts))
    return [0, *min(found)[2]]


def test_runs_equal_trying_every_cut():
    draw = np.random.default_rng(3)
    series = [draw.integers(20, 90, draw.integers(1, 11)).astype(float) for _ in range(60)]
    series += [np.array([30.0] * 6), np.array([30.0]), np.array([30.0, 31, 30, 60, 61, 60, 30, 31, 30])]
    for minutes in series:
        assert regimens.best_runs(minutes) == all_segmentations(minutes), minutes


def test_planted_change_is_found(spark, tmp_path):
    draw = random.Random(1)
    days = [dt.datetime(2024, 3, 1) + dt.timedelta(days=i) for i in range(120)]
    rows = [landing.workout("p", "TraditionalStrengthTraining", str(d), str((30 if i < 70 else 60) + draw.randint(-3, 3)))
            for i, d in enumerate(days)]
    rows += [landing.workout("flat", "TraditionalStrengthTraining", str(d), str(45 + draw.randint(-3, 3))) for d in days]
    found = habits.regimen_change_points(spark, landing.write(spark, tmp_path / "t", workouts=rows))
    assert sorted((r.subject_id, r.regimen, r.first_day, r.training_days) for r in found.collect()) == [
        ("flat", 1, days[0].date(), 120), ("p", 1, days[0].date(), 70), ("p", 2, days[70].date(), 50)]


def test_sequences_equal_counting_all(spark):
    draw = random.Random(2)
    weeks = [[draw.choice("abc") for _ in range(draw.randint(0, 6))] for _ in range(40)]
    holding = {}
    for week in weeks:
        for pattern in {c for n in range(2, len(week) + 1) for c in combinations(week, n)}:
            holding[pattern] = holding.get(pattern, 0) + 1
    table = spark.createDataFrame([(w,) for w in weeks], "activities array<string>")
    for share, least in ((0.05, 3), (0.3, 1)):
        found = {tuple(r.pattern): r.weeks for r in sequences.common_sequences(table, share, least).collect()}
        assert found == {p: n for p, n in holding.items() if n >= max(share * 40, least)}
    assert sequences.common_sequences(table.limit(0)).count() == sequences.common_sequences(table.limit(2)).count() == 0


def test_habits_of_made_up_people(spark, tmp_path):
    """Fitness across months and ties, bedtimes around midnight, sleep tokens in readings, and one person twice."""
    records = [landing.record("p", "VO2Max", "2023-01-05 10:00:00", "40"),
               landing.record("p", "VO2Max", "2025-01-05 10:00:00", "41"),
               landing.record("p", "VO2Max", "2025-01-05 10:00:00", "42"),
               landing.record("p", "VO2Max", "2025-01-06 23:30:00", ASLEEP),
               landing.record("p", "ActiveEnergyBurned", "2025-01-06 23:30:00", ASLEEP)]
    records += [landing.record("p", "Sleep", f"2025-02-{d} 06:00:00", ASLEEP, start_date=f"2025-02-{s} +0000")
                for d, s in (("03", "02 23:50:00"), ("04", "04 00:10:00"))]
    steps = [f"2025-03-{d:02} 10:00:00" for d in range(1, 21)]
    records += [landing.record("old", "StepCount", t, "5") for t in steps]
    signup = [landing.record("new", "StepCount", t, "5", source_name="other") for t in steps[4:]]
    signup += [landing.record("else", "StepCount", t, "6") for t in steps]
    workouts = [landing.workout("p", "Running", t) for t in ("2024-06-01 08:00:00", "2025-01-05 10:00:00",
                                                            "2022-01-01 08:00:00", "2025-01-05 09:59:59", None)]
    folder = landing.write(spark, tmp_path / "t", records, workouts, signup)
    fitness = {(r.start and r.start.isoformat(" ")): r.vo2max for r in habits.vo2max_at_workout(spark, folder).collect()}
    assert fitness == {"2024-06-01 08:00:00": 40, "2025-01-05 10:00:00": 42, "2022-01-01 08:00:00": None,
                       "2025-01-05 09:59:59": 40, None: None}
    month = [r for r in habits.bedtime_regularity(spark, folder).collect() if r.month == dt.date(2025, 2, 1)][0]
    assert month.nights == 2 and min(month.mean_bedtime, 1440 - month.mean_bedtime) < 1e-3 and 9.9 < month.spread < 10.1
    assert [(r.subject_a, r.subject_b, r.shared, r.similarity) for r in habits.linked_subjects(spark, folder).collect()] \
        == [("new", "old", 16, 0.8)]
    energy = summary.daily_calories(spark, folder).collect()
    assert [(r.EndDate, r.ActiveCaloriesBurned) for r in energy] == [(dt.date(2025, 1, 6), 0)]
    assert (dt.date(2025, 1, 6), None) in [(r.end_date, r.value) for r in summary.vo2max(spark, folder).collect()]


def test_most_linked_subjects_are_found(spark):
    """Made-up ids in pairs that share just over half of their readings."""
    from pulseframe.operators import identities
    draw = random.Random(4)
    rows = []
    for pair in range(150):
        common, own = (draw.sample(range(10 ** 9), n) for n in (70, 60))
        rows += [(f"{pair}{side}", None, "t", "s", "e", str(v)) for side, part in (("a", own[:30]), ("b", own[30:]))
                 for v in common + part]
    table = spark.createDataFrame(rows, "subject_id string, parent_tag string, type string, start_date string, "
                                        "end_date string, value string")
    found = identities.linked_subjects(table).collect()
    assert len(found) >= 0.9 * 150 and {(r.shared, r.subject_a[:-1] == r.subject_b[:-1]) for r in found} == {(70, True)}
