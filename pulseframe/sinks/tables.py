"""Output schemas, schema binding and table replacement.

Every report table carries ``subject_id`` first, then the report's declared
columns. Tables are written with Spark's own writer; Parquet is the default
format, and any format and options Spark knows can be passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _F, _L = T.StringType(), T.DateType(), T.DoubleType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in (("subject_id", _S),) + fields])


HEALTH_RECORD_SCHEMA = _schema(
    ("EndDate", _D), ("Weekday", _S), ("CoreSleepHours", _F), ("DeepSleepHours", _F), ("REMSleepHours", _F),
    ("TotalSleepHours", _F), ("CoreSleepHoursNextNight", _F), ("DeepSleepHoursNextNight", _F),
    ("REMSleepHoursNextNight", _F), ("TotalSleepHoursNextNight", _F), ("AvgRestingHeartRateBPM", _F),
    ("ActiveCaloriesBurned", _F), ("BasalCaloriesBurned", _F), ("TotalCaloriesBurned", _F),
    ("StrengthTrainingMinutes", _L), ("RunningMinutes", _L), ("RunningMiles", _F), ("RunningMetersAscended", _F),
    ("HIITMinutes", _L), ("CoreTrainingMinutes", _L), ("TotalWorkoutMinutes", _L), ("WeekEndingDate", _D),
    ("StrengthTrained", _L), ("Ran", _L), ("HIITTrained", _L), ("CoreTrained", _L), ("Exercised", _L))

WORKOUTS_GROUPED_SCHEMA = _schema(("end_date", _D), ("workout_activity_type", _S), ("duration", _L))

VO2MAX_SCHEMA = _schema(("end_date", _D), ("value", _F))

SLEEP_BOXPLOTS_SCHEMA = _schema(("WeekEndingDate", _D), ("Min", _F), ("Q1", _F), ("Median", _F), ("Q3", _F),
                                ("Max", _F))

REGIMEN_BOXPLOTS_SCHEMA = _schema(("Min", _F), ("Q1", _F), ("Median", _F), ("Q3", _F), ("Max", _F),
                                  ("Regimen", _S))

REPORT_SCHEMAS = {
    "health_record": HEALTH_RECORD_SCHEMA,
    "workouts_grouped": WORKOUTS_GROUPED_SCHEMA,
    "vo2max": VO2MAX_SCHEMA,
    "sleep_boxplots": SLEEP_BOXPLOTS_SCHEMA,
    "regimen_boxplots": REGIMEN_BOXPLOTS_SCHEMA,
}

LOAD_COUNTS_SCHEMA = T.StructType([T.StructField("table_name", _S), T.StructField("rows", _L)])


class MissingColumnsError(ValueError):
    """A result lacks a column its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a result to its declared schema: order, case and types.

    ``DataFrame.to`` would fill a missing column with nulls, so missing columns
    (compared case-insensitively, as the binding is) fail first.
    """
    have = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise MissingColumnsError(f"result lacks declared columns: {missing}")
    return df.to(schema)


def resolve_table(tables: dict[str, str], key: str) -> str:
    """Location of a logical table; an unknown key is an error."""
    if key not in tables:
        raise KeyError(f"unknown table key {key!r}; known: {sorted(tables)}")
    return tables[key]


def overwrite_table(df: DataFrame, location: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                    sort_by: list[str] | None = None) -> int:
    """Replace a table's contents with ``df`` and return the number of rows written.

    The row count is observed during the write itself (no second pass).
    Rows are sorted within each output task so files cluster by key.
    """
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.format(fmt).options(**(options or {})).mode("overwrite").save(location)
    return int(obs.get["rows"])
