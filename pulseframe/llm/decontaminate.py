"""Benchmark decontamination: find passages of test items inside training documents.

Documents and benchmark items are winnowed alike (see ``winnowing``): every
passage of ``window`` words that both contain has a fingerprint that both keep.
Joining the fingerprints finds such places, and each is then extended word by
word, so the result is exact: a word is hit when it lies inside an occurrence
of ``window`` consecutive words of an item. An item of fewer words counts as one
passage of its own length.

Only DataFrame expressions are used. The fingerprints of documents are first
tested against a table of the benchmark's, whose size follows their number, so
that few rows reach the join. That join and the grouping by
document are the only shuffles, and neither carries texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.winnowing import hash_of, let, position_of, winnow, words_of
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import work_root

LEAST_BITS, MOST_BITS = 17, 25  # a key table has 2 ** 17 to 2 ** 25 places, of one byte each
KEY_BITS = 34  # those of a fingerprint's hash


class KeyTable:
    """Tells which keys are surely absent from a column ``key``, by a table of marks.

    Each key marks two places, of which there are at least 16 a key, so at most
    about 2 % of other keys pass. Beyond two million keys the table stays at its
    largest size and more of them do. A join has to follow in any case. The table
    comes back as bitmaps and is used as a constant.
    """

    def __init__(self, keys: DataFrame):
        self.bits = min(MOST_BITS, max(LEAST_BITS, (16 * keys.count() - 1).bit_length()))
        slot = F.explode(F.array(*[p + 1 for p in self._places(F.col("key"))]))
        maps = (keys.select(slot.alias("slot"))
                .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
        found = {row.bucket: row.bits for row in maps}
        bits = b"".join(found.get(b, bytes(4096)) for b in range(1, (1 << self.bits) // 32768 + 1))
        self.marks = F.lit(bytes(byte >> j & 1 for byte in bits for j in range(8)))

    def _places(self, key: Column) -> tuple[Column, Column]:
        last = (1 << self.bits) - 1
        return key.bitwiseAND(last), F.shiftright(key, KEY_BITS - self.bits).bitwiseAND(last)

    def may_have(self, key: Column) -> Column:
        one, two = (F.substring(self.marks, p.cast("int") + 1, F.lit(1)) == F.lit(b"\x01") for p in self._places(key))
        return one & two


def _passage(words: Column, start: Column, length: int | Column, pad: str) -> Column:
    """``length`` words from ``start``; places outside the text hold ``pad``, which no word equals."""
    return F.transform(F.sequence(start, start + length - 1), lambda i: F.coalesce(F.get(words, i), F.lit(pad)))


def _short_key(words: Column) -> Column:
    return F.xxhash64(F.size(words), words)


def benchmark_passages(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per passage to look for: item_id, key, length of the passage and its words with context."""
    gram = window // 2
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    long = items.where(F.size("words") >= window).select(
        "item_id", "words", F.explode(winnow(F.col("words"), gram, window - gram + 1)).alias("kept")).select(
        "item_id", hash_of(F.col("kept")).alias("key"), F.lit(window).alias("length"),
        _passage(F.col("words"), position_of(F.col("kept")) - (window - gram), 2 * window - gram, " ")
        .alias("item_words"))
    short = items.where(F.size("words") < window).select(
        "item_id", _short_key(F.col("words")).alias("key"), F.size("words").alias("length"),
        F.col("words").alias("item_words"))
    return long.unionByName(short).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of benchmark items in each document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Returns one row per doc_id: n_words, n_hit (words inside an
    occurrence), n_items, items (their ids, sorted as strings) and
    contaminated. Null and empty texts have no words; a null item_id counts as
    no item, though its words count as hit. Rows that repeat a doc_id count as
    one document: hits of all of them, n_words of the longest.
    """
    gram = window // 2
    passages = benchmark_passages(benchmark, window)
    short = passages.where(F.col("length") < window)
    listed = KeyTable(passages.select("key"))
    sizes = sorted(row.length for row in short.select("length").distinct().collect())

    words = F.col("words")
    places = F.transform(
        F.filter(winnow(words, gram, window - gram + 1), lambda p: listed.may_have(hash_of(p))),
        lambda p: let(position_of(p) - (window - gram), lambda start: F.struct(
            hash_of(p).alias("key"), start.alias("start"),
            _passage(words, start, 2 * window - gram, "").alias("doc_words"))))
    if sizes:  # look for short items only where the first word of one stands
        first = KeyTable(short.select(F.xxhash64(F.col("item_words")[0]).alias("key")))
        starts = F.filter(F.transform(words, lambda w, i: F.when(first.may_have(F.xxhash64(w)), i)),
                          lambda i: i.isNotNull())
        parts = F.flatten(F.transform(starts, lambda i: F.array(*[let(
            F.slice(words, i + 1, F.lit(n)), lambda part: F.struct(
                _short_key(part).alias("key"), i.alias("start"), part.alias("doc_words"))) for n in sizes])))
        places = F.concat(places, F.filter(parts, lambda place: listed.may_have(place["key"])))

    searched = (docs.select("doc_id", words_of(F.col("text")).alias("words"))
              .select("doc_id", F.size("words").cast("bigint").alias("n_words"),
                      F.explode_outer(places).alias("place"))
              # Documents without a place keep a row; a key of their own spreads them over the join's tasks.
              .select("doc_id", "n_words", F.col("place.start").alias("start"),
                      F.col("place.doc_words").alias("doc_words"),
                      F.coalesce("place.key", F.xxhash64("doc_id")).alias("key")))
    offsets = F.filter(
        F.sequence(F.lit(0), F.size("item_words") - F.col("length")),
        lambda i: F.slice("doc_words", i + 1, F.col("length")) == F.slice("item_words", i + 1, F.col("length")))
    met = F.when(F.size("doc_words") == F.size("item_words"), offsets)
    hits = (searched.join(passages, "key", "left")
            .select("doc_id", "n_words", "item_id", "length", "start", F.explode_outer(met).alias("offset")))
    hit = F.col("offset").isNotNull()
    found = hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(hit, F.struct((F.col("start") + F.col("offset")).alias("start"), "length")))
        .alias("spans"),
        F.sort_array(F.collect_set(F.when(hit, F.col("item_id").cast("string")))).alias("items"))
    inside = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return found.select("doc_id", "n_words", F.size(inside).cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"), "items",
                        (F.size("spans") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without documents that hold a passage of the benchmark.

    Rows are told apart by the digest of their text, so neither a missing nor a repeated doc_id matters.
    """
    work_root(docs.sparkSession)
    digest = F.sha2("text", 256)
    found = (find_passages(docs.select(digest.alias("doc_id"), "text"), benchmark).where("contaminated")
             .select(F.col("doc_id").alias("_digest")).checkpoint())
    return docs.join(broadcast_if_small(found), digest == F.col("_digest"), "left_anti")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of the benchmark; the item list as a SHA-256 digest."""
    found = find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
