"""Alerts for devices that stop sending readings, kept right as record rows stream in.

A device's readings are kept as stretches without a silence, so its state grows
with its silences and not with its readings. Readings may arrive in any order: a
late one can shorten, split or remove a silence, and the alert is corrected.

A device's last silence has no end that could report it. An event-time timer raises
the alert once readings of any device are far enough ahead. Spark drops rows behind
the watermark, so the watermark trails the newest reading by ``OLDEST`` and the timers
are set that much earlier.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulseframe.functions import columns as C
from pulseframe.plans import sqlparts as S
from pulseframe.session import run_folder
from pulseframe.streaming import changelog, jobs

OLDEST = 50 * 365  # days that a reading may lie behind the newest one
DEVICE = ["subject_id", "source_name"]
ALERT_KEYS = [*DEVICE, "last_reading"]
ALERT = "subject_id string, source_name string, last_reading bigint, resumed bigint, withdrawn boolean"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stretches(spans: np.ndarray, gap: int) -> np.ndarray:
    """Merge spans (first and last second, a row each) that lie at most ``gap`` seconds apart; ordered by time."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    opens = np.flatnonzero(np.append(True, spans[1:, 0] - ends[:-1] > gap)) if len(spans) else np.zeros(0, int)
    return np.column_stack([spans[opens, 0], ends[np.append(opens[1:], len(spans)) - 1]]) if len(spans) else spans


def _silences(spans: np.ndarray, silent: bool) -> dict[int, int | None]:
    """When each silence began and ended; the last one, if ``silent``, has no end."""
    found: dict[int, int | None] = dict(zip(spans[:-1, 1].tolist(), spans[1:, 0].tolist(), strict=True))
    return found | ({int(spans[-1, 1]): None} if silent else {})


def silence_changes(records: DataFrame, hours: int = 72) -> DataFrame:
    """Alerts that a stream of raw records raises, corrects or withdraws.

    A silence is a stretch of more than ``hours`` without a reading of a device
    (subject_id and source_name). Repeated readings change nothing. Columns: the
    device, last_reading and resumed (seconds since the epoch; null while the
    silence lasts) and withdrawn.
    """
    gap = hours * 3600

    def shorten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stretches instead of readings, so that a device that sends very often moves few rows."""
        for frame in frames:
            for device, rows in frame.groupby(DEVICE, dropna=False):
                spans = stretches(np.column_stack([rows["at"], rows["at"]]), gap)
                yield pd.DataFrame({"subject_id": device[0], "source_name": device[1], "since": spans[:, 0],
                                    "until": spans[:, 1]})

    def update(device: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, silent = state.get if state.exists else (b"", False)
        before = np.frombuffer(known, np.int64).reshape(-1, 2)
        if state.hasTimedOut:
            after, now_silent = before, True
        else:
            after = stretches(np.concatenate([before, *(f[["since", "until"]].to_numpy(np.int64) for f in frames)]), gap)
            timer = (int(after[-1, 1]) + gap - OLDEST * 86400) * 1000
            now_silent = timer < state.getCurrentWatermarkMs()
            if not now_silent:
                state.setTimeoutTimestamp(max(timer, 0) + 1)
        state.update((after.tobytes(), now_silent))
        old, new = _silences(before, silent), _silences(after, now_silent)
        rows = [(*device, last, resumed, False) for last, resumed in new.items() if old.get(last, 0) != resumed]
        rows += [(*device, last, None, True) for last in old if last not in new]
        changes = pd.DataFrame(rows, columns=[*ALERT_KEYS, "resumed", "withdrawn"])
        yield changes.astype({"resumed": "Int64"})

    end = C.epoch_seconds("end_date")
    readings = (records.where("parent_tag is null and source_name is not null")
                .select(*DEVICE, end.alias("at")).where("at is not null"))
    spans = readings.mapInPandas(shorten, "subject_id string, source_name string, since bigint, until bigint")
    timed = spans.withColumn("time", F.timestamp_seconds("until")).withWatermark("time", f"{OLDEST} days")
    return timed.groupBy(*DEVICE).applyInPandasWithState(
        update, ALERT, "spans binary, silent boolean", "update", GroupStateTimeout.EventTimeTimeout)


def watch_devices(spark: SparkSession, source_dir: str, root: str, hours: int = 72) -> DataFrame:
    """Process the records that landed since the last run and return all silences so far.

    State, and the log of alerts by micro-batch (``root/alerts``), lie under ``root``.
    """
    changes = silence_changes(jobs.read_stream(spark, source_dir, "raw_records"), hours)
    jobs.upsert_stream(changes, ALERT_KEYS, f"{root}/alerts", f"{root}/_checkpoint")
    latest = changelog.current(spark, f"{root}/alerts", ALERT_KEYS, empty_schema=ALERT)
    return latest.where(~F.col("withdrawn")).select(
        *DEVICE, F.timestamp_seconds("last_reading").alias("last_reading"),
        F.timestamp_seconds("resumed").alias("resumed"))


def device_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than 72 hours of every device, from the landed records read as a stream."""
    return watch_devices(spark, tables_dir, run_folder(spark, "streams/device_silences"))


DEVICE_SILENCE_ALERTS_SQL = f"""
WITH r AS (SELECT DISTINCT subject_id, source_name, {S.inst('end_date')} AS t FROM raw_records
           WHERE parent_tag IS NULL AND source_name IS NOT NULL AND {S.inst('end_date')} IS NOT NULL),
n AS (SELECT *, lead(t) OVER (PARTITION BY subject_id, source_name ORDER BY t) AS resumed, max(t) OVER () AS latest
      FROM r)
SELECT subject_id, source_name, t AS last_reading, resumed
FROM n WHERE coalesce(resumed, latest) - t > INTERVAL 72 HOUR
"""
