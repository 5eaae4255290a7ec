"""Small landing tables made up for a test."""

from __future__ import annotations

import datetime as dt

from pulseframe.functions import vocab
from pulseframe.sources import tables

QUANTITY = "HKQuantityTypeIdentifier"


def record(subject: str, kind: str | None, end: str | None, value: str | None, **more) -> dict:
    """A raw record of a numeric kind whose end is local text without offset (UTC is added)."""
    at = None if end is None else end if len(end) > 19 else f"{end} +0000"
    return {"subject_id": subject, "type": None if kind is None else QUANTITY + kind, "start_date": at,
            "end_date": at, "value": value, "source_name": "watch", **more}


def workout(subject: str, activity: str | None, end: str | None, duration: str | None = "30", **more) -> dict:
    at = None if end is None else end if len(end) > 19 else f"{end} +0000"
    return {"subject_id": subject, "workout_activity_type": None if activity is None else f"HKWorkoutActivityType{activity}",
            "start_date": at, "end_date": at, "duration": duration, "statistics": [], "metadata": [], **more}


def write(spark, folder, records=(), workouts=(), signup=()) -> str:
    """Write the landing tables with one current archive per person; returns the folder."""
    subjects = sorted({r["subject_id"] for r in [*records, *workouts]})
    ids = {s: i for i, s in enumerate(subjects, 1)}
    exports = [{"export_id": i, "subject_id": s, "path": f"landing/{s}/export.zip", "size_bytes": 1,
                "modification_time": dt.datetime(2025, 4, 1), "members": [vocab.DOCUMENT_MEMBER]}
               for s, i in ids.items()]
    for name, rows in {"exports": exports, "raw_records": records, "raw_workouts": workouts, "cuff_records": [],
                       "signup_records": signup}.items():
        schema = tables.SCHEMAS[name]
        full = [tuple({"export_id": ids.get(r["subject_id"], 0), **r}.get(c) for c in schema.fieldNames()) for r in rows]
        spark.createDataFrame(full, schema).coalesce(2).write.parquet(tables.table_path(str(folder), name))
    return str(folder)
