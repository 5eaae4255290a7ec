"""Language identification with a linear-chain conditional random field over words.

Every word of a text is labelled with a language. A word's affixes, character
trigrams and its own entry in a learned lexicon vote for each language, learned
transition weights favour staying in one, and forward-backward turns both into
probabilities, so that text which switches languages is labelled word by word.
A document gets the language with the highest mean probability.

Features are hashed to a fixed number of weights and the model is fitted on a
bounded sample, so it is small enough to send to every task; detection reads
each text once and needs no shuffle. Chains are cut every ``CHAIN`` words, which
lets a task work on thousands of them at once; no word is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.llm.terms import fold_of

SAMPLE = 500  # documents of each language that a model is fitted on
FEATURES = 1 << 17
CHAIN = 64
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """The lower-cased words of a text, in order; none if it has no letter, only signs such as ½."""
    found = _WORD.findall((text or "").lower())
    return found if any(c.isalpha() for word in found for c in word) else []


def features(word: str) -> list[int]:
    """Hashed features: the word itself, prefixes and suffixes of up to 3 letters, and trigrams."""
    edged = f"^{word}$"
    names = [f"={word}", *(f"<{word[:n]}" for n in (1, 2, 3)), *(f">{word[-n:]}" for n in (1, 2, 3)),
             *(edged[i:i + 3] for i in range(len(edged) - 2))]
    return [crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in names]


class Lexicon:
    """Numbers distinct words and keeps their features in one flat array."""

    def __init__(self):
        self.numbers: dict[str, int] = {}

    def number(self, text: str | None) -> np.ndarray:
        numbers = self.numbers
        return np.array([numbers.setdefault(w, len(numbers)) for w in words(text)], np.int64)

    def features(self, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Features of the words from number ``start`` on, and where each word's begin."""
        each = [features(w) for w in list(self.numbers)[start:]]
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        return np.fromiter((f for fs in each for f in fs), np.int64, int(sizes.sum())), np.cumsum(sizes) - sizes


def chains(numbers: np.ndarray) -> np.ndarray:
    """Word numbers in rows of ``CHAIN``; -1 fills the last row."""
    rows = -(-len(numbers) // CHAIN)
    return np.pad(numbers, (0, rows * CHAIN - len(numbers)), constant_values=-1).reshape(rows, CHAIN)


def forward_backward(votes: np.ndarray, real: np.ndarray, moves: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word (rows, CHAIN, labels) and expected transitions (labels, labels).

    ``votes`` holds each word's score per label, ``real`` which places hold a
    word (always the first ones of a row), ``moves`` the transition scores.
    """
    emit = np.exp(votes - votes.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(1, emit.shape[1]):
        now = (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(emit.shape[1] - 2, -1, -1):
        ahead = emit[:, t + 1] * backward[:, t + 1]
        now = ahead @ step.T
        total = (forward[:, t] * now).sum(axis=1)
        weight = real[:, t + 1] / total
        pairs += step * ((forward[:, t] * weight[:, None]).T @ ahead)
        backward[:, t] = np.where(real[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    chance = forward * backward
    chance /= chance.sum(axis=2, keepdims=True)
    return chance * real[:, :, None], pairs


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # features x languages
    moves: np.ndarray  # languages x languages

    def votes(self, lexicon: Lexicon, start: int = 0) -> np.ndarray:
        at, begins = lexicon.features(start)
        if not len(begins):
            return np.zeros((0, len(self.languages)))
        return np.add.reduceat(self.weights[at], begins, axis=0)

    def label(self, text: str | None) -> tuple[list[str], np.ndarray]:
        """The words of one text and each one's probability per language."""
        lexicon = Lexicon()
        rows = chains(lexicon.number(text))
        if not len(rows):
            return [], np.zeros((0, len(self.languages)))
        chance, _ = forward_backward(self.votes(lexicon)[rows], rows >= 0, self.moves)
        return words(text), chance[rows >= 0]


def train(texts: list[str | None], langs: list[str], epochs: int = 3, rate: float = 0.3, seed: int = 1) -> Model:
    """Fit weights and transitions by AdaGrad; each text's words all carry its language."""
    languages = sorted(set(langs))
    model = Model(languages, np.zeros((FEATURES, len(languages))), np.zeros((len(languages), len(languages))))
    lexicon = Lexicon()
    rows = [chains(lexicon.number(t)) for t in texts]
    at, begins = lexicon.features()
    ends = np.append(begins[1:], len(at))
    gold = np.array([languages.index(x) for x in langs], np.int64)
    squares, move_squares = np.full(model.weights.shape, 1e-6), np.full(model.moves.shape, 1e-6)
    draw = np.random.default_rng(seed)
    for _ in range(epochs if len(languages) > 1 else 0):
        for batch in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 16)):
            numbers = np.concatenate([rows[i] for i in batch])
            truth = np.repeat(gold[batch], [len(rows[i]) for i in batch])
            if not len(numbers):
                continue
            used, place = np.unique(numbers, return_inverse=True)
            place, real = place.reshape(numbers.shape), numbers >= 0
            used = np.maximum(used, 0)  # fillers take any word's votes, which count for nothing
            sizes = ends[used] - begins[used]
            flat = np.repeat(begins[used] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            votes = np.add.reduceat(model.weights[at[flat]], np.cumsum(sizes) - sizes, axis=0)
            error, pairs = forward_backward(votes[place], real, model.moves)
            error[np.arange(len(numbers)), :, truth] -= real
            np.subtract.at(pairs, (truth, truth), real[:, 1:].sum(axis=1))
            n = real.sum()
            touched, slot = np.unique(at[flat], return_inverse=True)
            for c in range(len(languages)):
                by_word = np.bincount(place[real], error[:, :, c][real], len(used))
                slope = np.bincount(slot, np.repeat(by_word, sizes), len(touched)) / n
                squares[touched, c] += slope ** 2
                model.weights[touched, c] -= rate * slope / np.sqrt(squares[touched, c])
            move_squares += (pairs / n) ** 2
            model.moves -= rate * (pairs / n) / np.sqrt(move_squares)
    return model


def fit(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` of the documents (doc_id, text, lang) of each language, however rare it is."""
    named = docs.select("doc_id", "text", "lang").where("lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (named.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample).select("doc_id", "lang").distinct())
    rows = named.join(F.broadcast(chosen), ["doc_id", "lang"]).orderBy("doc_id", "lang").toPandas()
    return train(list(rows["text"]), list(rows["lang"]))


def _detect(texts: list[str | None], model: Model, seen: tuple[Lexicon, list[np.ndarray]]) -> np.ndarray:
    """Mean probability of each language per text; zeros for a text without words."""
    lexicon, votes = seen
    rows = [chains(lexicon.number(t)) for t in texts]
    votes.append(model.votes(lexicon, sum(map(len, votes))))
    votes[:] = [np.concatenate(votes)]
    sums = np.zeros((len(texts), len(model.languages)))
    if not sum(map(len, rows)):
        return sums
    numbers, owner = np.concatenate(rows), np.repeat(np.arange(len(texts)), [len(r) for r in rows])
    for part in range(0, len(numbers), 4096):
        now = numbers[part:part + 4096]
        chance = forward_backward(votes[0][now], now >= 0, model.moves)[0].sum(axis=1)
        np.add.at(sums, owner[part:part + 4096], chance)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def _judge(texts: list[str | None], model: Model, seen: tuple[Lexicon, list[np.ndarray]]
           ) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its score; ``seen`` is reused until it holds very many words."""
    if len(seen[0].numbers) > 300_000:
        seen[0].numbers.clear()
        seen[1].clear()
    names = np.array([*model.languages, UNKNOWN], object)
    mean = np.pad(_detect(texts, model, seen), ((0, 0), (0, 1)))
    return names[np.where(mean.max(axis=1) > 0, mean.argmax(axis=1), len(names) - 1)], mean.max(axis=1)


def detect(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text).

    A text that is null, empty or without letters is "und" with score 0, as is
    every text when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, seen = shared.value, (Lexicon(), [])
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                names, scores = _judge(list(part["text"]), model, seen)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names, "score": scores})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        each, "doc_id bigint, lang_pred string, score double")


def with_known_language(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` with all its columns, without documents whose language is unknown or scores under ``least``.

    Each row is judged by its own text, whatever its doc_id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs))

    @F.pandas_udf("boolean")
    def known(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, seen = shared.value, (Lexicon(), [])
        for texts in batches:
            good = np.zeros(len(texts), bool)
            for start in range(0, len(texts), 256):
                names, scores = _judge(list(texts.iloc[start:start + 256]), model, seen)
                good[start:start + 256] = (names != UNKNOWN) & (scores >= least)
            yield pd.Series(good)

    return docs.where(known("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    return detect(docs, fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
