"""Landing-area listing and the distributed parse of zipped XML exports.

An archive is ``<landing>/<subject_id>/export*.zip`` holding the member
``apple_health_export/export.xml``. Listing uses Spark's ``binaryFile`` source
with only path, time and size selected, so file contents are never read on the
driver. Parsing is a ``mapInArrow`` over archive paths: each task opens its
archives from shared storage, streams the XML through a parser and yields
bounded Arrow batches, so memory per task stays flat however large an export
is. A zip member cannot be split, so parallelism is across archives.
"""

from __future__ import annotations

import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlparse
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions import vocab
from pulseframe.sources.tables import META_STRUCT, STAT_STRUCT

RECORD_ATTRS = (("type", "type"), ("source_name", "sourceName"), ("source_version", "sourceVersion"),
                ("device", "device"), ("unit", "unit"), ("creation_date", "creationDate"),
                ("start_date", "startDate"), ("end_date", "endDate"), ("value", "value"))
WORKOUT_ATTRS = (("workout_activity_type", "workoutActivityType"), ("duration", "duration"),
                 ("duration_unit", "durationUnit"), ("source_name", "sourceName"),
                 ("source_version", "sourceVersion"), ("device", "device"), ("creation_date", "creationDate"),
                 ("start_date", "startDate"), ("end_date", "endDate"))
STAT_ATTRS = (("type", "type"), ("start_date", "startDate"), ("end_date", "endDate"), ("average", "average"),
              ("minimum", "minimum"), ("maximum", "maximum"), ("sum", "sum"), ("unit", "unit"))

_TEXT_COLUMNS = tuple(dict.fromkeys([c for c, _ in RECORD_ATTRS] + [c for c, _ in WORKOUT_ATTRS]))

# One row per top-level Record or Workout (or Record nested one level down).
ELEMENT_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("subject_id", T.StringType()),
     T.StructField("tag", T.StringType()), T.StructField("parent_tag", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in _TEXT_COLUMNS]
    + [T.StructField("statistics", T.ArrayType(STAT_STRUCT)), T.StructField("metadata", T.ArrayType(META_STRUCT))])

ARCHIVE_INFO_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("members", T.ArrayType(T.StringType())),
    T.StructField("export_date", T.StringType()), T.StructField("locale", T.StringType())])

ARROW_SCHEMA = pa.schema(
    [("export_id", pa.int64()), ("subject_id", pa.string()), ("tag", pa.string()), ("parent_tag", pa.string())]
    + [(c, pa.string()) for c in _TEXT_COLUMNS]
    + [("statistics", pa.list_(pa.struct([(f.name, pa.string()) for f in STAT_STRUCT.fields]))),
       ("metadata", pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())])))])

BATCH_ROWS = 8192
READ_BYTES = 1 << 18
TASKS_PER_SLOT = 8

# What reading a truncated or otherwise broken archive raises; failing storage is not among it.
DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, NotImplementedError)
DAMAGED = "Damaged"

# The parse functions run in Python workers; shipping this module's code with
# each task means executors need nothing installed beyond PySpark and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_archives(spark: SparkSession, landing_dir: str, pattern: str = "export*.zip") -> DataFrame:
    """Archive files of a landing area: export_id, subject_id, path, modification_time, size_bytes.

    ``subject_id`` is the archive's parent folder; ``export_id`` a 64-bit hash
    of path and modification time, stable across runs, so a file that was
    replaced counts as a new archive.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(landing_dir)
             .select("path", "modificationTime", "length"))
    return files.select(
        F.xxhash64("path", F.unix_micros("modificationTime")).alias("export_id"),
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("subject_id"),
        "path", F.col("modificationTime").alias("modification_time"), F.col("length").alias("size_bytes"))


def _open(path: str):
    """Open an archive for random reads, from a local path or any storage that Arrow has a file system for."""
    parsed = urlparse(path)
    if parsed.scheme in ("file", ""):
        return open(unquote(parsed.path) if parsed.scheme else path, "rb")
    files, name = FileSystem.from_uri(path)
    return files.open_input_file(name)


class _Rows:
    """Takes the elements of one archive's document from the parser and hands them out as Arrow batches.

    Only direct children of the root count, plus Records nested one level down
    (reported with their parent's tag).
    """

    def __init__(self, archive: dict):
        self.archive = archive
        self.depth = 0
        self.parent = ""
        self.records: list[tuple[str | None, dict]] = []
        self.workouts: list[tuple[dict, list[dict], list[dict]]] = []

    def start(self, tag: str, attrs: dict) -> None:
        depth = self.depth
        self.depth = depth + 1
        if depth == 1:
            self.parent = tag
            if tag == "Record":
                self.records.append((None, attrs))
            elif tag == "Workout":
                self.workouts.append((attrs, [], []))
        elif depth == 2:
            if tag == "Record":
                self.records.append((self.parent, attrs))
            elif self.parent == "Workout" and tag == "WorkoutStatistics":
                self.workouts[-1][1].append({col: attrs.get(attr) for col, attr in STAT_ATTRS})
            elif self.parent == "Workout" and tag == "MetadataEntry":
                self.workouts[-1][2].append({"key": attrs.get("key"), "value": attrs.get("value")})

    def end(self, tag: str) -> None:
        self.depth -= 1

    def __len__(self) -> int:
        return len(self.records) + len(self.workouts)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """What has come since the last call; a workout that may go on waits for the next one."""
        complete = len(self.workouts) - (self.depth > 1)
        records, workouts = self.records, self.workouts[:max(0, complete)]
        self.records, self.workouts = [], self.workouts[max(0, complete):]
        if records:
            parents, attrs = zip(*records, strict=True)
            yield self.batch("Record", attrs, RECORD_ATTRS, parent_tag=parents)
        if workouts:
            attrs, statistics, metadata = zip(*workouts, strict=True)
            yield self.batch("Workout", attrs, WORKOUT_ATTRS, statistics=statistics, metadata=metadata)

    def batch(self, tag: str, attrs: Sequence[dict], names: Sequence[tuple[str, str]], **more) -> pa.RecordBatch:
        n = len(attrs)
        columns = {"export_id": [self.archive["export_id"]] * n, "subject_id": [self.archive["subject_id"]] * n,
                   "tag": [tag] * n, "statistics": [[]] * n, "metadata": [[]] * n, **more}
        columns |= {col: [a.get(attr) for a in attrs] for col, attr in names}
        return pa.record_batch([pa.array(columns[field.name], field.type) if field.name in columns
                                else pa.nulls(n, field.type) for field in ARROW_SCHEMA], schema=ARROW_SCHEMA)


def _archive_batches(archive: dict, member: str, mark_damaged: bool) -> Iterator[pa.RecordBatch]:
    """Elements of one archive; with ``mark_damaged`` a broken one ends with an element ``Damaged``.

    No element is kept once its batch is out, so memory does not grow with the document.
    """
    rows = _Rows(archive)
    try:
        with _open(archive["path"]) as file, zipfile.ZipFile(file) as zf, zf.open(member) as document:
            parser = ElementTree.XMLParser(target=rows)
            while text := document.read(READ_BYTES):
                parser.feed(text)
                if len(rows) >= BATCH_ROWS:
                    yield from rows.batches()
            parser.close()
    except DAMAGE:
        if not mark_damaged:
            raise
        yield rows.batch(DAMAGED, [{}], ())
    else:
        yield from rows.batches()


def _scan_batches(batches: Iterator[pa.RecordBatch], member: str, mark_damaged: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.to_pylist():
            yield from _archive_batches(archive, member, mark_damaged)


def scan_archives(archives: DataFrame, member: str = vocab.DOCUMENT_MEMBER,
                  partitions: int | None = None, mark_damaged: bool = False) -> DataFrame:
    """Parse archives (export_id, subject_id, path) into element rows (``ELEMENT_SCHEMA``).

    The path list is dealt out to several tasks per slot, so that while one task
    reads a large archive, the others go on with the rest.
    Archives without the member must be filtered out first (see
    ``archive_info``). A truncated document fails the task or, with
    ``mark_damaged``, adds a row with the tag ``Damaged`` after elements that could
    be read.
    """
    paths = archives.select("export_id", "subject_id", "path")
    n = partitions or TASKS_PER_SLOT * max(1, paths.sparkSession.sparkContext.defaultParallelism)
    paths = paths.repartition(n, "export_id")
    return paths.mapInArrow(lambda it: _scan_batches(it, member, mark_damaged), ELEMENT_SCHEMA)


def records_of(elements: DataFrame) -> DataFrame:
    """The raw_records rows of parsed elements."""
    return elements.where(F.col("tag") == "Record").select(
        "export_id", "subject_id", "parent_tag", *[c for c, _ in RECORD_ATTRS])


def workouts_of(elements: DataFrame) -> DataFrame:
    """The raw_workouts rows of parsed elements."""
    return elements.where(F.col("tag") == "Workout").select(
        "export_id", "subject_id", *[c for c, _ in WORKOUT_ATTRS], "statistics", "metadata")


def _info(path: str, member: str) -> dict:
    """Members, export time and locale of one archive; a damaged zip file has no members.

    A document whose head can't be read has neither time nor locale.
    """
    info = {"members": [], "export_date": None, "locale": None}
    with _open(path) as file:
        try:
            archive = zipfile.ZipFile(file)
        except zipfile.BadZipFile:
            return info
        with archive:
            info["members"] = archive.namelist()
            if member not in info["members"]:
                return info
            try:
                _read_head(archive, member, info)
            except DAMAGE:
                pass  # reported when the archive is scanned
    return info


def _read_head(archive: zipfile.ZipFile, member: str, info: dict) -> None:
    with archive.open(member) as fh:
        for _, elem in ElementTree.iterparse(fh, events=("start",)):
            if elem.tag == "HealthData" and info["locale"] is None:
                info["locale"] = elem.get("locale")
            if elem.tag == "ExportDate":
                info["export_date"] = elem.get("value")
            if elem.tag in ("ExportDate", "Record", "Workout"):
                return


def _info_batches(batches: Iterator[pa.RecordBatch], member: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("export_id", pa.int64()), ("members", pa.list_(pa.string())),
                        ("export_date", pa.string()), ("locale", pa.string())])
    for batch in batches:
        yield pa.RecordBatch.from_pylist([{"export_id": row["export_id"], **_info(row["path"], member)}
                                          for row in batch.to_pylist()], schema=schema)


def archive_info(archives: DataFrame, member: str = vocab.DOCUMENT_MEMBER) -> DataFrame:
    """Member list, export date and locale of each archive (reads only the document's head)."""
    paths = archives.select("export_id", "path")
    info = paths.mapInArrow(lambda it: _info_batches(it, member), ARCHIVE_INFO_SCHEMA)
    return archives.join(info, "export_id")
