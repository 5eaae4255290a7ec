"""Phrase collocations by relational mining of sorted occurrence relations.

The relation of length k lists every occurrence of a phrase of k words, sorted by
text and position. Joining it with itself on neighbouring positions gives the
occurrences of k + 1 words; these are grouped and counted, and only occurrences of
frequent phrases stay for the next length. A frequent phrase consists of frequent
ones, so none is missed.

* Relations are persisted as Parquet in the shared checkpoint folder, one row per
  text with its occurrences in order. Both sides of a join are the same row, so it
  is one pass over neighbours and shuffles nothing.
* Counts are combined per task before they are shuffled.
* The semi-join with the frequent phrases uses a table of bits of limited size. A
  phrase that passes it by chance only costs work: it is counted again, and its
  true count is below the threshold.

Phrases are told apart by 64-bit hashes until their words are looked up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import fewer_texts_at_once, run_folder, work_root

BREAK = b"\xff"  # stands for the end of a piece; no UTF-8 text holds it
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(ascii_uppercase.encode() + b"\t" + _ENDS,
                         ascii_lowercase.encode() + b" " + BREAK * len(_ENDS))
SEED = 42  # that of Spark's own xxhash64
REMEMBERED = 200_000  # distinct words that a task keeps in memory
MOST_BITS = 27  # the table of frequent phrases has at most 2 ** 27 bits
TEXTS = 1024  # texts that a task joins at once
RELATION = "step array<int>, phrase array<bigint>"


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a text, with ``BREAK`` wherever a piece ends."""
    return text.translate(_PLAIN).replace(BREAK, b" \xff ").split()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).cast("binary").alias("lang"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word and n of all words in ``docs`` (lang, text); the word of no letters counts all of a language."""
    def rows(counts: dict[bytes, Counter]) -> Iterator[pa.RecordBatch]:
        while counts:
            lang, seen = counts.popitem()
            seen.pop(BREAK, None)
            seen[b""] = seen.total()
            yield pa.RecordBatch.from_arrays([
                pa.repeat(pa.scalar(lang, pa.binary()), len(seen)), pa.array(seen.keys(), pa.binary()),
                pa.array(seen.values(), pa.int64())], ["lang", "word", "n"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                counts[lang.as_py()].update(words(text.as_py()))
                if sum(map(len, counts.values())) > REMEMBERED:
                    yield from rows(counts)
        yield from rows(counts)

    found = _texts(docs).mapInArrow(each, "lang binary, word binary, n bigint")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


class Frequent:
    """A table of bits that holds every code of ``phrases`` (code), and few others."""

    def __init__(self, phrases: DataFrame):
        self.bits = min(MOST_BITS, max(10, (16 * phrases.count()).bit_length()))
        place = F.shiftrightunsigned("code", 64 - self.bits)
        cells = (phrases.groupBy(F.shiftright(place, 3).alias("cell"))
                 .agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(code, {64 - self.bits}) & 7 as int))"))
                      .alias("held")).toArrow())
        self.table = np.zeros(1 << (self.bits - 3), np.uint8)
        self.table[cells["cell"].to_numpy()] = cells["held"].to_numpy()

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> np.uint64(64 - self.bits)
        return (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _relation(ends: np.ndarray, at: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
    """One row per text: how far each occurrence lies behind the one before, and its phrase.

    The first step of a text exceeds 1, so that texts can be read one after the other.
    """
    ends = pa.array(ends.astype(np.int32))
    step = np.diff(at, prepend=-2).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(step)), pa.ListArray.from_arrays(
        ends, pa.array(phrases.view(np.int64)))], ["step", "phrase"])


class _Codes(dict):
    """Hash of each word of one language; 0 for the end of a piece."""

    def __init__(self, lang: bytes):
        super().__init__({BREAK: 0})
        self.start = lang + b" "

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(self.start + word, SEED)
        return code


def word_occurrences(docs: DataFrame, frequent: Frequent) -> DataFrame:
    """The relation of single words: occurrences of the ``frequent`` ones."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, _Codes] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                codes = []
                for lang, text in zip(*batch.slice(start, TEXTS).columns, strict=True):
                    lang, found = lang.as_py(), [BREAK, *words(text.as_py())]
                    if sum(map(len, known.values())) > REMEMBERED:
                        known.clear()
                    if lang not in known:
                        known[lang] = _Codes(lang)
                    codes.append(np.fromiter(map(known[lang].__getitem__, found), np.uint64, len(found)))
                flat = np.concatenate(codes)
                at = np.flatnonzero(shared.value.holds(flat) & (flat != 0))
                yield _relation(np.searchsorted(at, np.cumsum([0, *map(len, codes)])), at, flat[at])

    return _texts(docs).mapInArrow(each, RELATION)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Code of the phrase that begins with the phrase ``left`` and, one word on, goes on as ``right``."""
    code = left * np.uint64(0x9E3779B97F4A7C15) + right
    for factor in (0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9):
        code = (code ^ (code >> np.uint64(32))) * np.uint64(factor)
    return code ^ (code >> np.uint64(32))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge-join of a relation with itself on neighbouring positions.

    Per part: where texts end in it, each occurrence's position and phrase, and which ones have a neighbour.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            step, phrase = batch.slice(start, TEXTS).columns
            ends = np.cumsum([0, *step.value_lengths().to_numpy()])
            step = step.flatten().to_numpy()
            yield (ends, np.cumsum(step, dtype=np.int64), phrase.flatten().to_numpy().view(np.uint64),
                   np.flatnonzero(step[1:] == 1))


def count_longer(relation: DataFrame, least: int) -> DataFrame:
    """Phrases one word longer than those of ``relation`` with at least ``least`` occurrences.

    Columns: left and right (codes of the phrase without its last and first word), code and n.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, phrase, at in _neighbours(batches):
            code, first, n = np.unique(joined(phrase[at], phrase[at + 1]), return_index=True, return_counts=True)
            left, right = phrase[at[first]], phrase[at[first] + 1]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (left, right, n)],
                                             ["left", "right", "n"])

    def with_code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (c.to_numpy().view(np.uint64) for c in batch.columns[:2])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(joined(left, right).view(np.int64))],
                                             ["left", "right", "n", "code"])

    counted = (relation.mapInArrow(each, "left bigint, right bigint, n bigint")
               .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return counted.mapInArrow(with_code, "left bigint, right bigint, n bigint, code bigint").checkpoint()


def longer_occurrences(relation: DataFrame, frequent: Frequent) -> DataFrame:
    """The relation of phrases one word longer than those of ``relation``: occurrences of the ``frequent`` ones."""
    shared = relation.sparkSession.sparkContext.broadcast(frequent)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ends, position, phrase, at in _neighbours(batches):
            code = joined(phrase[at], phrase[at + 1])
            kept = shared.value.holds(code)
            yield _relation(np.searchsorted(at[kept], ends), position[at[kept]], code[kept])

    return relation.mapInArrow(each, RELATION)


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and each language's number of words.

    The first table has lang, words (ARRAY<STRING>) and n, the second lang and total.
    """
    spark = docs.sparkSession
    work_root(spark)
    folder = run_folder(spark, "occurrences")

    def persisted(relation: DataFrame, size: int) -> DataFrame:
        # Phrases repeat, so a large dictionary keeps the files small.
        relation.write.option("parquet.dictionary.page.size", 8 << 20).parquet(f"{folder}/{size}")
        return spark.read.parquet(f"{folder}/{size}")

    counted = count_words(docs).where((F.col("n") >= least) | (F.col("word") == F.lit(b""))).checkpoint()
    totals = counted.where(F.col("word") == F.lit(b"")).select(
        F.col("lang").cast("string").alias("lang"), F.col("n").alias("total"))
    phrases = counted.where(F.col("word") != F.lit(b"")).select(
        F.col("lang").cast("string").alias("lang"), F.array(F.col("word").cast("string")).alias("words"), "n",
        F.xxhash64(F.concat("lang", F.lit(b" "), "word")).alias("code"))
    found, relation = [phrases], None
    for size in range(2, longest + 1):
        frequent = Frequent(phrases.select("code"))
        relation = persisted(word_occurrences(docs, frequent) if relation is None
                             else longer_occurrences(relation, frequent), size - 1)
        starts = phrases.select(F.col("code").alias("left"), "lang", "words")
        ends = phrases.select(F.col("code").alias("right"), F.element_at("words", -1).alias("last"))
        phrases = (count_longer(relation, least).join(starts, "left").join(ends, "right")
                   .select("lang", F.array_append("words", F.col("last")).alias("words"), "n", "code").checkpoint())
        found.append(phrases)
    every = found[0]
    for longer in found[1:]:
        every = every.union(longer)
    return every.select("lang", "words", "n"), totals


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, inside: int = 80) -> DataFrame:
    """Phrases of two words or more in ``docs`` (lang, text), scored by how often their parts go together.

    A phrase with ``a`` occurrences that is cut into parts with ``l`` and ``r`` of them
    scores floor(2000000 * a / (l + r)); its lowest cut counts (ties: the earliest).
    Phrases that lie inside a longer one with at least ``inside`` percent of their
    occurrences are left out. A null text is empty, a null lang is "und"; repeated
    rows count as often as they occur.

    Columns: lang, phrase, a, l, r, n (all words of the language) and score.
    """
    with fewer_texts_at_once(docs.sparkSession):
        found, totals = frequent_phrases(docs, longest, least)
    every = found.select("lang", F.array_join("words", " ").alias("phrase"), "words", "n")

    def part(first, length) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    size = F.size("words")
    longer = (every.where(size > 2).select("lang", "n", F.explode(F.array(part(1, size - 1), part(2, size - 1)))
                                           .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    candidates = (every.where(size > 1).join(longer, ["lang", "phrase"], "left")
                  .where(F.coalesce(100 * F.col("within") < inside * F.col("n"), F.lit(True))))
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words",
                             F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("first"),
                       part(F.col("cut") + 1, size).alias("rest"))
    counts = every.select("lang", "phrase", "n")
    cuts = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
            .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]))
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    return lowest.join(broadcast_if_small(totals), "lang").select(
        "lang", "phrase", "a", "low.l", "low.r", F.col("total").alias("n"), "low.score")


def top_collocations(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language in all documents, with their rank."""
    scored = collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
