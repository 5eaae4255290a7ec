"""Find and sanitise personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Hiding them is not enough where a word only ever stands in texts with one of them:
who reads the word knows the number. How much a word discloses is estimated from
the corpus: the pointwise mutual information of the word and the protected value
over whole texts, as a share of the value's information content (0: nothing, 1:
everything). In texts with the value, words above one threshold are generalised,
above another removed, wherever they stand.

Near copies of a text count as one, so a copied page makes none of its words
suspicious. Words are paired with values only in texts whose values recur, and
only if they are rare enough to disclose one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.components import components
from pulseframe.llm.terms import term_hashes
from pulseframe.llm.winnowing import words_of
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import fewer_texts_at_once, work_root

KINDS = ("email", "ip", "card", "phone")
GENERALISE, REMOVE = 0.8, 0.95  # disclosure from which a word is generalised or removed
SUPPORT = 3  # different texts that a word and a value must share
BANDS = 20  # chances of two near copies to be recognised

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole (++), so that long runs of them cost no more than their length.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(.[A-Za-z0-9-]+)+``, looking only around each @."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's place in ``KINDS``, end, value) of each match, in order; offsets in code points."""
    found = [(s, 0, e, text[s:e].lower()) for s, e in emails(text)]
    for match in _IP.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((match.start(), 1, match.end(), match[0]))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for match in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", match[0]) if match.end() - match.start() >= least else ""
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((match.start(), kind, match.end(), digits))
    return sorted(found)


def find_personal(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (hash of the text) and personal data of every row of ``docs`` (doc_id, text)."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"],
                "spans": [[{"kind": KINDS[k], "start": s, "end": e, "value": v} for s, k, e, v in personal_spans(t or "")]
                          for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        each, f"doc_id {kind}, text_key bigint, spans array<struct<kind:string,start:int,end:int,value:string>>")


def _bands(text: str) -> np.ndarray:
    """``BANDS`` hashes of a text's three-word runs; texts that share most runs have one in common."""
    hashes = term_hashes(text).astype(np.uint64)
    hashes = np.pad(hashes, (0, max(0, 3 - len(hashes))))
    odd = np.random.default_rng(1).integers(1 << 62, size=(BANDS, 4), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    runs = hashes[:-2] * odd[0, 0] ^ hashes[1:-1] * odd[0, 1] ^ hashes[2:] * odd[0, 2]
    runs ^= runs >> np.uint64(32)
    return np.array([xxhash.xxh64_intdigest(np.array([(runs * k).min() for k in band]).tobytes())
                     for band in odd], np.uint64).view(np.int64)


def copies_as_one(texts: DataFrame) -> DataFrame:
    """text_key and unit of every text in ``texts`` (text_key, text); near copies share their unit."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"text_key": batch["text_key"], "bands": [_bands(t) for t in batch["text"]]})

    banded = texts.mapInPandas(each, "text_key bigint, bands array<bigint>").dropDuplicates(["text_key"]).checkpoint()
    rows = banded.select("text_key", F.explode("bands").alias("band"))
    lowest = rows.groupBy("band").agg(F.min("text_key").alias("low")).checkpoint()
    links = rows.join(lowest, "band").where("text_key != low").select("text_key", "low").distinct()
    found = components(links).withColumnRenamed("node", "text_key")
    return banded.join(found, "text_key", "left").select("text_key", F.coalesce("component", "text_key").alias("unit"))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """text_key, term and disclosure of the words that give away a value in the same text.

    ``found`` is the result of ``find_personal`` for ``docs`` (text).
    """
    held = found.select("text_key", F.explode(F.transform("spans", lambda s: F.concat_ws(
        ":", s["kind"], s["value"]))).alias("value")).distinct()
    recurring = held.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= SUPPORT).select("value")
    held = held.join(broadcast_if_small(recurring.checkpoint()), "value").checkpoint()

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    holders = texts.join(broadcast_if_small(held.select("text_key").distinct()), "text_key", "left_semi")
    units = copies_as_one(holders).checkpoint()
    copies = found.groupBy("text_key").agg(F.count("*").alias("n"))
    alone = copies.join(units, "text_key", "left_anti").count()
    total = float(alone + units.select("unit").distinct().count() + 1)

    marks = copies.join(units, "text_key", "left").where("n > 1 or unit is not null").checkpoint()
    terms = (texts.join(broadcast_if_small(marks), "text_key", "left")
             .select("unit", F.coalesce(1 / F.col("n"), F.lit(1.0)).alias("share"),
                     F.explode(F.array_distinct(words_of(F.col("text")))).alias("term")))
    elsewhere = terms.where("unit is null").groupBy("term").agg(F.round(F.sum("share")).alias("n_elsewhere"))
    in_units = terms.where("unit is not null").select("unit", "term").distinct().checkpoint()
    counts = (in_units.groupBy("term").agg(F.count("*").alias("n_units")).where(F.col("n_units") >= SUPPORT)
              .join(elsewhere, "term", "left")
              .select("term", (F.col("n_units") + F.coalesce("n_elsewhere", F.lit(0.0))).alias("n_term")))

    owned = held.join(units, "text_key").select("unit", "value").distinct().checkpoint()
    values = owned.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= SUPPORT)
    # A more frequent word cannot reach GENERALISE, even if it stands in every text with the value.
    rare = F.col("n_term") <= 1.001 * F.col("n_value") * F.pow(total / F.col("n_value"), F.lit(1 - GENERALISE))
    content = F.log(total / F.col("n_value"))
    shared = F.log(F.col("n_both") * total / (F.col("n_term") * F.col("n_value")))
    pairs = (owned.join(values, "value").join(in_units.join(counts, "term"), "unit").where(rare)
             .groupBy("value", "term").agg(F.count("*").alias("n_both"), F.first("n_term").alias("n_term"),
                                           F.first("n_value").alias("n_value"))
             .where(F.col("n_both") >= SUPPORT)
             .select("value", "term", (shared / content).alias("disclosure"))
             .where(F.col("disclosure") >= GENERALISE).checkpoint())
    return (held.join(broadcast_if_small(pairs), "value")
            .groupBy("text_key", "term").agg(F.max("disclosure").alias("disclosure")))


def _places(text: str, terms: dict[str, str]) -> list[dict]:
    """Every occurrence in a text of the words in ``terms`` (word to kind), outside personal data."""
    base, found, at = personal_spans(text), [], 0
    for match in _WORD.finditer(text):
        kind, (start, end) = terms.get(match[0].translate(_LOWER)), match.span()
        if kind:
            while at < len(base) and base[at][2] <= start:
                at += 1
            if at == len(base) or base[at][0] >= end:
                found.append({"kind": kind, "start": start, "end": end})
    return found


def find_disclosures(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end; by start) of what to sanitise in ``docs`` (doc_id, text).

    Kinds are those of ``KINDS``, and ``general`` and ``remove`` for words that
    disclose a value in the same text. Documents without any have an empty list;
    null and empty texts have none. Each row has the spans of its own text,
    though others share its doc_id.
    """
    work_root(docs.sparkSession)
    found = find_personal(docs).checkpoint()
    terms = (disclosing_terms(docs, found)
             .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("term", F.when(
                 F.col("disclosure") >= REMOVE, "remove").otherwise("general")))).alias("terms")).checkpoint())

    @F.pandas_udf(SPANS)
    def places(texts: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([_places(t, dict(own)) for t, own in zip(texts, terms, strict=True)], dtype=object)

    words = (docs.select(F.xxhash64("text").alias("text_key"), "text").join(broadcast_if_small(terms), "text_key")
             .select("text_key", places("text", "terms").alias("words")).dropDuplicates(["text_key"]))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(
        F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    more = F.transform(F.coalesce("words", F.array().cast(SPANS)), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KINDS) + 1).cast("bigint").alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return found.join(words, "text_key", "left").select("doc_id", F.transform(
        F.array_sort(F.concat(base, more)), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def redact(text: str, spans: list[dict]) -> str:
    """Replace each span by its kind in angle brackets; removed words leave nothing. Overlaps count as one span."""
    out, done = [], 0
    for span in spans:
        if span["start"] >= done:
            out.append(text[done:span["start"]])
            out.append("" if span["kind"] == "remove" else f"<{span['kind'].upper()}>")
        done = max(done, span["end"])
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and personal data and disclosing words taken out of ``text``.

    Personal data is found in the row's own text as it is redacted. Disclosing
    words are looked up by the digest of the text, so neither a missing nor a
    repeated doc_id matters.
    """
    digest = F.sha2("text", 256)
    words = F.filter("spans", lambda s: ~s["kind"].isin(*KINDS))
    with fewer_texts_at_once(docs.sparkSession):
        found = (find_disclosures(docs.select(digest.alias("doc_id"), "text"))
                 .select(F.col("doc_id").alias("_digest"), words.alias("_words")).where(F.size("_words") > 0)
                 .dropDuplicates(["_digest"]).checkpoint())

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else redact(t, sorted(
            [{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in personal_spans(t)]
            + list([] if w is None else w), key=lambda s: s["start"]))
            for t, w in zip(texts, words, strict=True)], dtype=object)

    joined = docs.join(broadcast_if_small(found), digest == F.col("_digest"), "left")
    return joined.withColumn("text", redacted("text", "_words")).select(*docs.columns)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data, and of words that disclose it, in every document."""
    found = find_disclosures(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
