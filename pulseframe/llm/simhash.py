"""Near-duplicate detection on 64-bit SimHash fingerprints with pivot distance tables.

Fingerprints that differ in at most ``max_bits`` bits are linked, exactly and at
any size of group:

1. Equal fingerprints are merged first, so copies cost one row per task.
2. For each distinct fingerprint the Hamming distances to a fixed set of
   reference fingerprints (pivots) are computed. Each pivot also comes with one
   section of its bits inverted; the difference of the two distances depends
   on that section alone. Two fingerprints within ``max_bits`` bits leave all but
   ``max_bits`` sections untouched, so there every coordinate must agree: pairs
   whose largest coordinate difference is above 0 in more sections are
   discarded, by grouping on the coordinates of every choice of sections.
3. Fingerprints left with possible partners are verified bit by bit. Instead
   of comparing all pairs of a group, each names the fingerprints within half
   the distance of itself: two are within ``max_bits`` bits exactly when they
   name a common one. Those naming the same are linked to the smallest of
   them, so a group of n near copies makes a multiple of n rows, never n*n.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pulseframe.llm.components import components
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import work_root

SEED = 42
SECTIONS = 5
PIVOTS = 8


def simhash(text: str | None, size: int = 3) -> int:
    """Fingerprint of a text: each bit is 1 if it is set in over half of its shingles' XXH64 values.

    Shingles are ``size`` words joined by a space, repeats included; fewer
    words make one shingle. Words are parted by ASCII white space, A-Z are
    lower-cased. A text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 15, total, 1 << 15)):  # bounds the memory of long texts
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _with_fingerprint(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with the fingerprint (BIGINT with the 64 bits) of their last column, a text, in its place."""
    names = [*rows.columns[:-1], "fingerprint"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t.as_py(), size) for t in batch.columns[-1]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values.view(np.int64))], names)

    return rows.mapInArrow(each, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text)."""
    return _with_fingerprint(docs.select(F.col("doc_id").cast("bigint"), "text"), size)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _coordinates(fingerprint: Column) -> list[Column]:
    """For each section of the bits: the differences of the distances to each pivot and its inverted twin."""
    draw = random.Random(SEED)
    pivots = [draw.getrandbits(64) for _ in range(PIVOTS)]
    bounds = [64 * s // SECTIONS for s in range(SECTIONS + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:], strict=False)]

    def distance(pivot: int) -> Column:
        return F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(pivot))))

    return [F.array(*[distance(p) - distance(p ^ mask) for p in pivots]) for mask in masks]


def _with_partners(distinct: DataFrame, max_bits: int) -> DataFrame:
    """The distinct fingerprints that the pivot tables leave with at least one possible partner."""
    table = distinct.select("fingerprint", F.array(*_coordinates(F.col("fingerprint"))).alias("at"))
    cells = table.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(n), *[F.col("at")[s] for s in kept])
        for n, kept in enumerate(combinations(range(SECTIONS), SECTIONS - max_bits))])).alias("cell"))
    # Written first, so that the join can split a cell of very many fingerprints over tasks.
    shared = (cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low != high").select("cell").checkpoint())
    return (cells.join(shared, "cell", "left_semi")
            .select("fingerprint").distinct())


def _near(fingerprint: Column, bits: int) -> Column:
    """All fingerprints within ``bits`` bits."""
    flips = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: fingerprint.bitwiseXOR(f))


def group_near(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``prints`` (doc_id, fingerprint).

    component_id is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits (an even number under ``SECTIONS``).
    """
    if max_bits % 2 or not 0 <= max_bits < SECTIONS:
        raise ValueError(f"max_bits must be even and under {SECTIONS}")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    near = (_with_partners(distinct, max_bits).join(distinct, "fingerprint")
            .select("first_id", F.explode(_near(F.col("fingerprint"), max_bits // 2)).alias("named")))
    links = near.join(near.groupBy("named").agg(F.min("first_id").alias("low")), "named").where("first_id != low")
    found = components(links.select("first_id", "low").distinct())
    labels = (distinct.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, size: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text; others are ignored).

    Texts without words are linked like any others. Rows that repeat a doc_id
    each keep their row. The fingerprints are written to the checkpoint folder,
    so texts are read once.
    """
    work_root(docs.sparkSession)
    return group_near(fingerprints(docs, size).checkpoint(), max_bits)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and one row of each group of near or exact copies.

    That is the row of the smallest doc_id; rows without one come last. Rows are
    told apart by a digest of doc_id and text. Where the kept row is there
    several times, one of them stays.
    """
    work_root(docs.sparkSession)
    doc_id = F.col("doc_id").cast("bigint")
    digest = F.sha2(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"),
                             F.coalesce("text", F.lit(""))), 256)
    prints = _with_fingerprint(docs.select(doc_id.alias("doc_id"), digest.alias("digest"), "text"), 3).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest")).alias("first")).checkpoint()
    # Fingerprints stand for themselves here, as a doc_id may be missing or have several.
    groups = group_near(distinct.select(F.col("fingerprint").alias("doc_id"), "fingerprint"))
    kept = (distinct.join(groups, "fingerprint").groupBy("component_id").agg(F.min("first").alias("first"))
            .select("first.digest", F.lit(True).alias("kept")))
    special = (prints.groupBy("digest").agg(F.count("*").alias("n")).join(kept, "digest", "left")
               .where("kept is null or n > 1").select(F.col("digest").alias("_digest"), "kept").checkpoint())
    rows = docs.withColumn("_row", digest)
    single = rows.join(broadcast_if_small(special), F.col("_row") == F.col("_digest"), "left_anti")
    repeated = rows.join(broadcast_if_small(special.where("kept")), F.col("_row") == F.col("_digest"), "left_semi")
    return single.union(repeated.dropDuplicates(["_row"])).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
