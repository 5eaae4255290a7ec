"""Quality rules for documents: a table of thresholds compiled into one projection.

Each rule bounds a ratio of plain counts, such as symbols per word or the share
of repeated lines. ``judge`` turns the table into a single select of built-in
expressions, so texts are read once and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.winnowing import let

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5  # words of a passage that counts as repeated

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with be by this from at or not have has "
    "der die das und ist in den von zu mit sich des auf für nicht ein eine als auch dem im "
    "le la les de des du et un une est que qui dans pour par sur pas au plus "
    "el los las del y en que por con para una se no es al lo como su").split()


class Rule(NamedTuple):
    """A document fails the rule ``name`` when ``measure`` lies outside ``least`` to ``most``."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("word_length", "chars_per_word", least=2, most=12),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("signs", "sign_share", most=0.2),
    Rule("stop_words", "stop_word_share", least=0.02),
    Rule("repeated_lines", "repeated_line_share", most=0.3),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words which the text holds twice or more.

    Windows are compared by 64-bit hashes.
    """
    def windows(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]))).otherwise(
                F.array().cast("array<bigint>"))

    def starts(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, k: F.coalesce(w["hash"] == F.get(ordered, k - 1)["hash"], F.lit(False))
                        | F.coalesce(w["hash"] == F.get(ordered, k + 1)["hash"], F.lit(False)))
        return F.sort_array(same["at"])

    def covered(starts: Column) -> Column:
        each = F.transform(starts, lambda at, k: F.least(F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)),
                                                         F.lit(WINDOW)))
        return F.aggregate(each, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("bigint")).otherwise(
            let(let(ordered, starts), covered))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id with the counts and ratios of every row of ``docs`` (doc_id, text; others are ignored).

    A null text has no words. Words are parted by ASCII white space. Lines
    without a word are left out; a line is repeated when an earlier one equals it.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", text.alias("text"), F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    stop = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    counted = split.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size(F.split("text", SYMBOLS)) - 1).cast("bigint").alias("n_symbols"),
        (F.size(F.split("text", r"\p{Punct}")) - 1).alias("n_signs"), F.size(stop).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"))
    n_words = F.col("n_words")
    return counted.select(
        "*", _share(F.col("word_chars"), n_words).alias("chars_per_word"),
        _share(F.col("n_symbols"), n_words).alias("symbols_per_word"),
        _share(F.col("n_signs"), F.col("word_chars")).alias("sign_share"),
        # One more than there are, since a short text may do without.
        _share(F.col("n_stop_words") + 1, n_words).alias("stop_word_share"),
        _share(F.col("n_dup_lines"), F.col("n_lines")).alias("repeated_line_share"))


def judge(measured: DataFrame, rules: Sequence[Rule] = RULES, least_words: int = 10,
          most_repeated: int = 20) -> DataFrame:
    """``measured`` with base_failed, failed_rules (names) and kept.

    Texts of fewer than ``least_words`` words, or with over ``most_repeated`` percent of
    their words in repeated passages, always fail; the others must keep every rule.
    """
    base_failed = ((F.col("n_words") < least_words)
                   | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    failed = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(~F.col(rule.measure).between(rule.least, rule.most), F.lit(rule.name)) for rule in rules]))
    return measured.select("*", base_failed.alias("base_failed"), failed.alias("failed_rules"),
                           (~base_failed & (F.size(failed) == 0)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, failed rules and verdict of every document."""
    judged = judge(measure(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")
