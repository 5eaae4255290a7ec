"""Document fingerprints by winnowing, in DataFrame expressions only.

A text becomes a list of lower-cased words. Every run of ``gram`` words is
hashed, and of every ``window`` consecutive hashes the smallest is kept (the
rightmost one on ties) together with its position. Two texts that share at
least ``gram + window - 1`` consecutive words therefore share a fingerprint,
whatever surrounds the passage.

A kept hash and its position travel as one BIGINT: 34 bits of hash above 30
bits that fall as the position grows, so the smallest value is at once the
smallest hash and, among equals, the rightmost.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything in ASCII but digits and letters parts words; other scripts are kept whole.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
POSITION_BITS = 30
LAST_POSITION = (1 << POSITION_BITS) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def winnow(words: Column, gram: int, window: int) -> Column:
    """Fingerprints of a word list as packed BIGINTs, in order of position.

    A list shorter than ``gram`` words, but not empty, is one gram; fewer grams
    than ``window`` are one window.
    """
    def packed(value: Column, position: Column) -> Column:
        return value.bitwiseAND(~LAST_POSITION).bitwiseOR(F.lit(LAST_POSITION) - position)

    def grams(hashes: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(hashes) - gram), lambda i: packed(
            F.xxhash64(*[F.get(hashes, i + j) for j in range(gram)]), i))
        return (F.when(F.size(hashes) >= gram, each)
                .when(F.size(hashes) > 0, F.array(packed(F.xxhash64(hashes), F.lit(0))))
                .otherwise(F.array().cast("array<bigint>")))

    def smallest(grams: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(grams) - window), lambda i: F.least(
            *[F.get(grams, i + j) for j in range(window)]))
        return (F.when(F.size(grams) > window, F.array_distinct(each))
                .when(F.size(grams) > 0, F.array(F.array_min(grams)))
                .otherwise(grams))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), grams), smallest)


def hash_of(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, POSITION_BITS)


def position_of(packed: Column) -> Column:
    return (F.lit(LAST_POSITION) - packed.bitwiseAND(LAST_POSITION)).cast("int")


def fingerprint(text: Column, gram: int = 3, window: int = 4) -> Column:
    """ARRAY<STRUCT<hash, position>> of a text, by position.

    Equal texts have equal fingerprints. A text without any word (null counts
    as empty) has one entry, the hash of its characters at position 0.
    """
    raw = F.coalesce(text, F.lit(""))
    bare = F.array(F.struct(hash_of(F.xxhash64(raw)).alias("hash"), F.lit(0).alias("position")))
    return let(winnow(words_of(text), gram, window), lambda kept: F.when(F.size(kept) == 0, bare).otherwise(
        F.transform(kept, lambda p: F.struct(hash_of(p).alias("hash"), position_of(p).alias("position")))))


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common (Jaccard, 0 to 1)."""
    shared = F.size(F.array_intersect(left["hash"], right["hash"]))
    return shared / F.size(F.array_union(left["hash"], right["hash"]))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint's hashes in order of position, in hexadecimal, parted by dots."""
    return F.array_join(F.transform(fingerprint["hash"], lambda h: F.lower(F.hex(h))), ".")


def fingerprint_documents(docs: DataFrame, gram: int = 3, window: int = 4) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text); other columns are ignored."""
    return docs.select("doc_id", fingerprint(F.col("text"), gram, window).alias("fingerprint"))
