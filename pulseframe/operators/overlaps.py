"""Count what several devices or apps recorded at the same time once."""

from __future__ import annotations

import datetime as dt
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions import columns as C
from pulseframe.functions import vocab

STEP_COUNT = "StepCount"
SOURCE_PRIORITY = ("Watch", "Phone")
DAY_SECONDS = 86400
BATCH_ROWS = 8192

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def uncovered(spans: Iterable[tuple[int, int]]) -> list[int | None]:
    """Seconds of each closed span that no earlier span covers; None if earlier ones leave nothing of it.

    An instant (start = end) that no earlier span holds has 0 seconds, not None.
    """
    starts, ends, free = [], [], []  # what is covered so far: separate spans in order
    for start, end in spans:
        low, high = bisect_left(ends, start), bisect_right(starts, end)
        seconds = end - start - sum(min(end, ends[i]) - max(start, starts[i]) for i in range(low, high))
        free.append(seconds if seconds or low == high else None)
        if low < high:
            start, end = min(start, starts[low]), max(end, ends[high - 1])
        starts[low:high], ends[low:high] = [start], [end]
    return free


def _day_parts(start: str, end: str) -> Column:
    """The UTC days that an interval of epoch seconds touches."""
    return F.sequence(F.floor(F.col(start) / DAY_SECONDS), F.floor(F.col(end) / DAY_SECONDS))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps that readings count for, by person, UTC day and local day.

    Readings (subject_id, part, day, s, e, v) come person by person and part by
    part, those that count first ahead.
    """
    schema = pa.schema([("subject_id", pa.string()), ("day", pa.date32()), ("steps", pa.float64())])
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    found = []
    for (subject, part), group in groupby(rows, itemgetter(0, 1)):
        readings, low = list(group), part * DAY_SECONDS
        free = uncovered((max(s, low), min(e, low + DAY_SECONDS)) for *_, s, e, _ in readings)
        steps: dict[dt.date, float] = {}
        for (_, _, day, s, e, value), seconds in zip(readings, free, strict=True):
            # Readings that count for nothing still give their day a row.
            counts = value * (seconds / (e - s)) if seconds else value if seconds == 0 and s == e else 0.0
            steps[day] = steps.get(day, 0.0) + counts
        found += [(subject, day, total) for day, total in steps.items()]
        if len(found) >= BATCH_ROWS:
            yield pa.record_batch(list(zip(*found, strict=True)), schema=schema)
            found = []
    if found:
        yield pa.record_batch(list(zip(*found, strict=True)), schema=schema)


def step_totals(records: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """Daily steps per subject from raw top-level ``records``, overlapping readings counted once.

    Where readings overlap, the source earlier in ``priority`` counts (other
    sources follow by name, unnamed ones last), and within a source the reading
    that starts first. A reading counts in proportion to the time that it has
    for itself, on its local end date. Intervals are cut at UTC midnights, so a
    task holds one day's distinct readings of one person at a time.
    """
    start, end = C.parse_time("start_date"), C.parse_time("end_date")
    readings = (records.where(C.record_kind("type") == F.lit(STEP_COUNT))
                .select("subject_id", "source_name", start["epoch"].alias("s"), end["epoch"].alias("e"),
                        F.to_date(end["local"]).alias("day"), "end_date", C.number("value").alias("v"))
                .where("s <= e AND v IS NOT NULL").distinct())
    place = F.coalesce(F.array_position(F.array(*map(F.lit, priority)), F.col("source_name")), F.lit(0))
    place = F.when(F.col("source_name").isNull(), len(priority) + 2).when(place == 0, len(priority) + 1).otherwise(place)
    parts = readings.withColumn("part", F.explode(_day_parts("s", "e"))).repartition("subject_id", "part")
    ranked = parts.sortWithinPartitions("subject_id", "part", place, "source_name", "s", F.desc("e"), F.desc("v"),
                                        F.desc("end_date"))
    return (ranked.select("subject_id", "part", "day", "s", "e", "v")
            .mapInArrow(_counted, "subject_id string, day date, steps double")
            .groupBy("subject_id", "day").agg(F.sum("steps").alias("steps")))


def energy_in_workouts(records: DataFrame, workouts: DataFrame) -> DataFrame:
    """Active energy per subject and local end date, and how much of it was burned during workouts.

    Takes raw top-level ``records`` and raw ``workouts``. A reading counts for
    workouts in proportion to the share of its interval that lies in any of
    them; overlapping workouts count once, and a reading of a single instant
    counts whole when a workout (ends included) holds it. Rows with unreadable
    times or values, or that end before they start, are left out. Both sides
    meet by subject and UTC day, so one person's rows spread over many tasks.
    """
    start, end = C.parse_time("start_date")["epoch"], C.parse_time("end_date")
    readings = (records.where(C.record_kind("type") == F.lit(vocab.ACTIVE_ENERGY))
                .select("subject_id", F.to_date(end["local"]).alias("day"), start.alias("s"), end["epoch"].alias("e"),
                        C.number("value").alias("v"))
                .where("s <= e AND v IS NOT NULL")
                .groupBy("subject_id", "day", "s", "e").agg(F.sum("v").alias("v")))
    low = F.col("part") * DAY_SECONDS
    before = F.max("we").over(Window.partitionBy("subject_id", "part").orderBy("ws", "we")
                              .rowsBetween(Window.unboundedPreceding, -1))
    # What each workout adds to the earlier ones of its day: intervals that do not overlap.
    busy = (workouts.select("subject_id", start.alias("ws"), end["epoch"].alias("we")).where("ws <= we").distinct()
            .withColumn("part", F.explode(_day_parts("ws", "we")))
            .select("subject_id", "part", F.greatest("ws", low).alias("ws"), F.least("we", low + DAY_SECONDS).alias("we"))
            .withColumn("before", before).where("before IS NULL OR we > before")
            .select(F.col("subject_id").alias("_who"), F.col("part").alias("_part"),
                    F.greatest("ws", "before").alias("ws"), "we"))
    parts = readings.withColumn("part", F.explode(_day_parts("s", "e")))
    meets = F.expr("subject_id = _who AND part = _part AND ws <= e AND we >= s")
    # Null where no workout meets the reading.
    shared = F.sum(F.when(F.col("ws").isNotNull(), F.least("e", "we") - F.greatest("s", "ws")))
    share = F.when(F.col("s") == F.col("e"), 1.0).otherwise(F.try_divide("shared", F.col("e") - F.col("s")))
    return (parts.join(busy, meets, "left")
            .groupBy("subject_id", "day", "s", "e").agg(F.max("v").alias("v"), shared.alias("shared"))
            .groupBy("subject_id", "day").agg(
                F.sum("v").alias("active_calories"),
                F.sum(F.when(F.col("shared").isNull() | (share == 0), 0.0).otherwise(F.col("v") * share))
                .alias("workout_calories")))


def merged_sessions(workouts: DataFrame) -> DataFrame:
    """Each training session once, from raw ``workouts`` of one activity that overlap directly or through others.

    ``minutes`` is the time from the session's start to its end,
    ``reported_minutes`` the sum of the whole minutes of all its workouts,
    which the reports count. Workouts with unreadable times, or that end before
    they start, are left out.
    """
    start, end = C.parse_time("start_date"), C.parse_time("end_date")
    rows = workouts.select("subject_id", C.activity_name().alias("activity"), start["epoch"].alias("s"),
                           end["epoch"].alias("e"), F.to_date(end["local"]).alias("day"),
                           F.coalesce(C.whole_minutes("duration"), F.lit(0)).alias("reported"), "source_name"
                           ).where("s <= e")
    order = Window.partitionBy("subject_id", "activity").orderBy("s", "e")
    before = F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("opens", F.when(F.col("s") <= before, 0).otherwise(1))
    numbered = opened.withColumn("session", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("subject_id", "activity", "session").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.max(F.struct("e", "day"))["day"].alias("day"),
        F.sum("reported").cast("long").alias("reported_minutes"), F.count(F.lit(1)).alias("workouts"),
        F.array_sort(F.collect_set("source_name")).alias("sources")
    ).select("subject_id", "activity", F.timestamp_seconds("s").alias("session_start"),
             F.timestamp_seconds("e").alias("session_end"), "day",
             C.rint((F.col("e") - F.col("s")) / 60).cast("long").alias("minutes"),
             "reported_minutes", "workouts", "sources")
