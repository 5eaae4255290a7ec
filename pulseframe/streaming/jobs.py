"""Structured Streaming jobs over landing rows as the archive parser appends them.

Sources are Parquet folders read as append-only streams. Cleaning streams are
stateless projections appended to a Parquet file sink; the sink's commit log
plus the checkpoint make a restart neither lose nor repeat rows. Aggregating
streams keep their running totals in the state store (so restarts resume the
totals) and publish each micro-batch's changed groups with ``foreachBatch``
into an upsert table (see ``changelog``).

Each job takes explicit source, target and checkpoint locations and runs
until the data available at start is processed (``availableNow``); scheduled
repeatedly, or with a processing-time trigger, it runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.functions import columns as C
from pulseframe.functions import vocab
from pulseframe.operators import clean as clean_ops
from pulseframe.plans import incremental
from pulseframe.plans import sqlparts as S
from pulseframe.session import SESSION_DEFAULTS, materialise, run_folder
from pulseframe.sources import tables
from pulseframe.streaming import changelog

RECORD_STREAM_COLUMNS = ("subject_id", "export_id", "type", "unit", "value", "start_datetime", "end_datetime",
                         "start_date", "end_date", "value2")
WORKOUT_STREAM_COLUMNS = ("subject_id", "export_id", "workout_activity_type", "duration",
                          "distance_walking_running", "elevation_ascended", "start_date", "end_date")


STATE_SETTINGS = {name: value for name, value in SESSION_DEFAULTS.items() if ".stateStore." in name}


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """An append-only stream of one landing table under ``source_dir``: single files or folders of part files."""
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir}/{name}*.parquet")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep what they remember on disk, in bounded memory, whatever the session's settings.

    A stream takes the settings over when it starts; one that is resumed keeps
    those it began with.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def append_to_table(df: DataFrame, target: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table, exactly once across restarts."""
    with state_on_disk(df.sparkSession):
        query = (df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start(target))
    _run(query)


def upsert_stream(df: DataFrame, keys: list[str], target: str, checkpoint: str,
                  on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run a streaming aggregate in update mode and upsert each batch's changed groups."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, target, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)
    _run(df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())


# --------------------------------------------------------------- cleaning

def clean_records_stream(raw: DataFrame) -> DataFrame:
    """Cleaned top-level records of a raw record stream (stateless)."""
    cleaned = clean_ops.clean_records(raw.where(F.col("parent_tag").isNull()))
    return cleaned.select(*RECORD_STREAM_COLUMNS)


def clean_workouts_stream(raw: DataFrame) -> DataFrame:
    return clean_ops.clean_workouts(raw).select(*WORKOUT_STREAM_COLUMNS)


def vo2max_readings(raw: DataFrame) -> DataFrame:
    top = raw.where(F.col("parent_tag").isNull() & tables.type_may_be([vocab.VO2_MAX])
                    & (C.record_kind("type") == F.lit(vocab.VO2_MAX)))
    return top.select("export_id", "subject_id", C.local_date("end_date").alias("end_date"),
                      C.number("value").alias("value"))


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, f"streams/{name}")
    return f"{root}/table", f"{root}/_checkpoint"


def records_stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously clean record rows and append them to the cleaned records table."""
    target, ckpt = _folders(spark, "records_clean")
    append_to_table(clean_records_stream(read_stream(spark, tables_dir, "raw_records")), target, ckpt)
    return spark.read.parquet(target)


RECORDS_STREAM_CLEAN_SQL = "WITH " + S.clean_records_cte("(SELECT * FROM raw_records WHERE parent_tag IS NULL)", "c") + """
SELECT subject_id, export_id, type, unit, value, start_datetime, end_datetime, start_date, end_date, value2 FROM c
"""


def workouts_stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously clean workout rows and append them to the cleaned workouts table."""
    target, ckpt = _folders(spark, "workouts_clean")
    append_to_table(clean_workouts_stream(read_stream(spark, tables_dir, "raw_workouts")), target, ckpt)
    return spark.read.parquet(target)


WORKOUTS_STREAM_CLEAN_SQL = "WITH " + S.clean_workouts_cte("raw_workouts", "c") + """
SELECT subject_id, export_id, workout_activity_type, duration, distance_walking_running, elevation_ascended,
       start_date, end_date FROM c
"""


def vo2max_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every VO2 max reading as record rows stream in."""
    target, ckpt = _folders(spark, "vo2max")
    append_to_table(vo2max_readings(read_stream(spark, tables_dir, "raw_records")), target, ckpt)
    return spark.read.parquet(target)


VO2MAX_STREAM_SQL = f"""
SELECT export_id, subject_id, {S.local('end_date')}::DATE AS end_date, {S.num('value')} AS value
FROM raw_records WHERE parent_tag IS NULL AND substr(type, 25) = 'VO2Max'
"""

# ------------------------------------------------------------ aggregating

CALORIE_KEYS = ["export_id", "subject_id", "EndDate"]


def daily_calorie_totals(raw: DataFrame) -> DataFrame:
    """Running daily energy totals per archive, subject and day (a streaming aggregate)."""
    kind = C.record_kind("type")
    value = F.coalesce(C.number("value"), F.lit(0.0))
    energy = tables.type_may_be([vocab.ACTIVE_ENERGY, vocab.BASAL_ENERGY])
    rows = raw.where(F.col("parent_tag").isNull() & energy & kind.isin(vocab.ACTIVE_ENERGY, vocab.BASAL_ENERGY)).select(
        "export_id", "subject_id", C.local_date("end_date").alias("EndDate"),
        F.when(kind == F.lit(vocab.ACTIVE_ENERGY), value).alias("_a"),
        F.when(kind == F.lit(vocab.BASAL_ENERGY), value).alias("_b"))
    agg = rows.where(F.col("EndDate").isNotNull()).groupBy(*CALORIE_KEYS).agg(
        C.exact_sum(F.col("_a"), whole=True).alias("ActiveCaloriesBurned"),
        C.exact_sum(F.col("_b"), whole=True).alias("BasalCaloriesBurned"))
    return agg.withColumn("TotalCaloriesBurned", F.col("ActiveCaloriesBurned") + F.col("BasalCaloriesBurned"))


def daily_calories_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy totals kept up to date as record rows stream in; late rows update their day."""
    target, ckpt = _folders(spark, "daily_calories")
    upsert_stream(daily_calorie_totals(read_stream(spark, tables_dir, "raw_records")), CALORIE_KEYS, target, ckpt)
    return changelog.current(spark, target, CALORIE_KEYS)


def _sum_kind(kind: str) -> str:
    return (f"sum(CASE WHEN substr(type, 25) = '{kind}' THEN coalesce({S.num('value')}, 0)::DECIMAL(28,9) END)")


DAILY_CALORIES_STREAM_SQL = f"""
WITH d AS (
  SELECT export_id, subject_id, {S.local('end_date')}::DATE AS EndDate,
         round_even({_sum_kind('ActiveEnergyBurned')}, 0)::DOUBLE AS ActiveCaloriesBurned,
         round_even({_sum_kind('BasalEnergyBurned')}, 0)::DOUBLE AS BasalCaloriesBurned
  FROM raw_records
  WHERE parent_tag IS NULL AND substr(type, 25) IN ('ActiveEnergyBurned', 'BasalEnergyBurned')
  GROUP BY 1, 2, 3)
SELECT *, ActiveCaloriesBurned + BasalCaloriesBurned AS TotalCaloriesBurned FROM d WHERE EndDate IS NOT NULL
"""

GROUPED_KEYS = ["export_id", "subject_id", "end_date", "workout_activity_type"]


def grouped_workout_minutes(raw: DataFrame, relabel: dict[str, str] = vocab.ACTIVITY_RELABEL) -> DataFrame:
    act = C.relabel(C.activity_name("workout_activity_type"), relabel)
    rows = raw.select("export_id", "subject_id", C.local_date("end_date").alias("end_date"),
                      act.alias("workout_activity_type"), C.whole_minutes("duration").alias("duration"))
    rows = rows.where(F.col("end_date").isNotNull() & F.col("workout_activity_type").isNotNull())
    agg = rows.groupBy(*GROUPED_KEYS).agg(F.sum("duration").alias("_m"))
    return agg.select(*GROUPED_KEYS, F.coalesce("_m", F.lit(0)).cast("long").alias("duration"))


def workouts_grouped_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workout minutes per archive, subject, day and activity, maintained as rows stream in."""
    target, ckpt = _folders(spark, "workouts_grouped")
    upsert_stream(grouped_workout_minutes(read_stream(spark, tables_dir, "raw_workouts")), GROUPED_KEYS,
                  target, ckpt)
    return changelog.current(spark, target, GROUPED_KEYS)


WORKOUTS_GROUPED_STREAM_SQL = "WITH " + S.clean_workouts_cte("raw_workouts", "c") + """
SELECT export_id, subject_id, end_date,
       CASE WHEN workout_activity_type = 'TraditionalStrengthTraining' THEN 'StrengthTraining'
            ELSE workout_activity_type END AS workout_activity_type,
       coalesce(sum(duration), 0)::BIGINT AS duration
FROM c WHERE end_date IS NOT NULL AND workout_activity_type IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def current_archive_per_subject(exports: DataFrame) -> DataFrame:
    """Running newest archive per subject (max over (time, path)), as a streaming aggregate."""
    pick = F.max(F.struct("modification_time", "path", "export_id",
                          tables.has_document("members").alias("has_document")))
    agg = exports.groupBy("subject_id").agg(pick.alias("_c"))
    return agg.select("subject_id", "_c.export_id", "_c.path", "_c.modification_time", "_c.has_document")


def refresh_requests(batch: DataFrame, previous: DataFrame) -> DataFrame:
    """Subjects whose current archive changed in a batch (new subject or different archive)."""
    prev = previous.select("subject_id", F.col("export_id").alias("_prev_id"))
    return (batch.join(prev, "subject_id", "left")
            .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("export_id")))
            .select("subject_id", "export_id", "has_document"))


def track_current_archives(spark: SparkSession, source_dir: str, root: str,
                           on_change: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Keep each subject's current archive as archive rows land; request a refresh on change.

    State lives under ``root`` (``table`` change log, ``_checkpoint``,
    ``refresh_requests``), so a later run resumes where the last one stopped.
    Each batch's subjects whose current archive changed are written to
    ``refresh_requests/batch_id=<n>`` (rewritten if the batch is retried) and
    passed to ``on_change``; an archive older than the current one changes
    nothing. Returns the current-archive table.
    """
    target, ckpt, requests = f"{root}/table", f"{root}/_checkpoint", f"{root}/refresh_requests"
    keys = ["subject_id"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        previous = changelog.current(batch.sparkSession, target, keys, before_batch=batch_id,
                                     empty_schema="subject_id string, export_id bigint")
        changed = materialise(refresh_requests(batch, previous))
        changed.write.mode("overwrite").parquet(f"{requests}/batch_id={batch_id}")
        if on_change is not None:
            on_change(changed)

    stream = current_archive_per_subject(read_stream(spark, source_dir, "exports"))
    upsert_stream(stream, keys, target, ckpt, on_batch)
    return changelog.current(spark, target, keys)


def export_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the landing area, keep each subject's current archive and refresh the reports of those that changed.

    State and report tables go to a fresh folder under the shared work root.
    """
    root = run_folder(spark, "streams/export_landing")

    def refresh(changed: DataFrame) -> None:
        incremental.replace_subjects(spark, tables_dir, f"{root}/reports", changed)

    return track_current_archives(spark, tables_dir, root, refresh)


EXPORT_LANDING_STREAM_SQL = "WITH " + S.NEWEST + """
SELECT subject_id, export_id, path, modification_time, has_document FROM newest
"""

DEDUP_KEYS = list(tables.RECORD_IDENTITY)


def distinct_records(raw: DataFrame) -> DataFrame:
    """Each distinct top-level record once (exact text, nulls equal); later copies emit nothing."""
    return raw.where(F.col("parent_tag").isNull()).select(*DEDUP_KEYS).dropDuplicates(DEDUP_KEYS)


def records_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit each distinct record once, however many archives repeat it."""
    target, ckpt = _folders(spark, "records_dedup")
    append_to_table(distinct_records(read_stream(spark, tables_dir, "raw_records")), target, ckpt)
    return spark.read.parquet(target)


RECORDS_DEDUP_STREAM_SQL = """
SELECT DISTINCT subject_id, type, source_name, source_version, device, unit, creation_date, start_date, end_date,
       value
FROM raw_records WHERE parent_tag IS NULL
"""
