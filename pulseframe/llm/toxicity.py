"""Toxicity scores from a factorization machine over hashed terms.

The score of a text is the logistic function of a bias, a weight for each
distinct term and, for every pair of its terms, the dot product of their
factors. Pairs catch what single weights miss, such as a harmless word that
insults only next to the name of a group.

The model is fitted on a bounded sample of labelled documents, so it is small enough
to send to every task; scoring reads each text once and needs no shuffle. It has
weights for all terms that tell the labels apart alone or together with another
term; the random weights of the others would drown them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.terms import bounded_sample, fold_of, term_hashes

SAMPLE = 10_000  # labelled documents that a model is fitted on, per label
PLACES = 1 << 11  # that all terms are hashed to when pairs are counted
FACTORS = 4


@dataclass
class Model:
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # per term: the linear weight, then the factors
    bias: float

    def rows_of(self, found: np.ndarray) -> np.ndarray:
        """Places of a text's distinct terms in ``terms``; unknown terms are left out."""
        if not len(self.terms):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        return at[self.terms[at] == found]

    def score(self, text: str | None) -> float:
        w = self.weights[self.rows_of(np.unique(term_hashes(text)))]
        pairs = 0.5 * (w[:, 1:].sum(0) ** 2 - (w[:, 1:] ** 2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + w[:, 0].sum() + pairs, -30, 30))))


def _errors(toxic: np.ndarray, seen: np.ndarray, expected: np.ndarray | float) -> np.ndarray:
    """By how many standard errors the number of toxic texts is off the expected share."""
    return np.abs(toxic - seen * expected) / np.sqrt(np.maximum(seen * expected * (1 - expected), 1e-9))


def telling_pairs(owner: np.ndarray, places: np.ndarray, y: np.ndarray, errors: float, least: int = 20) -> np.ndarray:
    """Which places have a partner with which they are toxic far more or less often than both alone suggest.

    ``places`` are the terms' hashed places, ``owner`` the texts that they are in.
    """
    seen, toxic = np.zeros((PLACES, PLACES), np.float32), np.zeros((PLACES, PLACES), np.float32)
    for start in range(0, len(y), 1024):
        low, high = np.searchsorted(owner, (start, start + 1024))
        held = np.zeros((min(1024, len(y) - start), PLACES), np.float32)
        held[owner[low:high] - start, places[low:high]] = 1
        seen += held.T @ held
        bad = held[y[start:start + 1024] == 1]
        toxic += bad.T @ bad
    share = toxic.diagonal() / np.maximum(seen.diagonal(), 1)
    expected = np.clip(share[:, None] + share[None, :] - float(y.mean()), 0.02, 0.98)
    off = _errors(toxic, seen, expected)
    off[seen < least] = 0
    np.fill_diagonal(off, 0)
    return (off > errors).any(axis=1)


def telling_terms(distinct: list[np.ndarray], y: np.ndarray, alone: float = 4.0, together: float = 12.0) -> np.ndarray:
    """Terms whose share of toxic texts is off by many standard errors, alone or next to another term.

    ``distinct`` are the hashed terms of each text. Pairs are screened after hashing
    all terms to ``PLACES``; a term that shares its place with a telling one comes along.
    """
    flat, owner = np.concatenate([np.zeros(0, np.uint32), *distinct]), np.repeat(np.arange(len(y)), [*map(len, distinct)])
    terms, place = np.unique(flat, return_inverse=True)
    seen, toxic = np.bincount(place, minlength=len(terms)), np.bincount(place, y[owner], len(terms))
    chosen = (_errors(toxic, seen, y.mean() if len(y) else 0.0) > alone) & (seen >= 3)
    if len(y):
        in_pairs = telling_pairs(owner, (flat % PLACES).astype(np.int64), y, together)
        chosen |= in_pairs[terms % PLACES] & (seen >= 20)
    return terms[chosen]


def train(distinct: list[np.ndarray], labels: list[int], epochs: int = 30, rate: float = 0.2,
          decay: float = 1e-4, seed: int = 1) -> Model:
    """Fit to the hashed terms of each text, by AdaGrad on the logistic loss.

    Both labels weigh the same however rare one is.

    Without texts of both labels the model scores every text alike, by the
    share of toxic ones (0.5 without any text).
    """
    y = np.asarray(labels, float)
    share = (y.sum() + 1) / (len(y) + 2)
    terms = telling_terms(distinct, y)
    draw = np.random.default_rng(seed)
    weights = np.zeros((len(terms), 1 + FACTORS))
    model = Model(terms, weights, float(np.log(share / (1 - share))))
    if y.min(initial=1) == y.max(initial=0) or not len(terms):
        return model
    model.bias, worth = 0.0, 0.5 / np.where(y == 1, y.mean(), 1 - y.mean())
    weights[:, 1:] = draw.normal(0, 0.01, (len(terms), FACTORS))
    rows = [model.rows_of(found) for found in distinct]
    squares, bias_squares = np.full_like(weights, 1e-2), 1e-2
    for _ in range(epochs):
        order = draw.permutation(len(y))
        for start in range(0, len(order), 64):
            batch = order[start:start + 64]
            sizes = np.array([len(rows[i]) for i in batch])
            at, owner = np.concatenate([rows[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            w = weights[at]
            sums = np.stack([np.bincount(owner, w[:, c], len(batch)) for c in range(1 + FACTORS)], axis=1)
            own = np.bincount(owner, (w[:, 1:] ** 2).sum(1), len(batch))
            z = model.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - own)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[batch]) * worth[batch]
            step = np.empty_like(w)
            step[:, 0] = error[owner]
            step[:, 1:] = error[owner, None] * (sums[owner, 1:] - w[:, 1:])
            touched, place = np.unique(at, return_inverse=True)
            total = np.stack([np.bincount(place, step[:, c], len(touched)) for c in range(1 + FACTORS)], axis=1)
            total = total / len(batch) + decay * weights[touched]
            squares[touched] += total ** 2
            weights[touched] -= rate * total / np.sqrt(squares[touched])
            bias_squares += error.mean() ** 2
            model.bias -= rate * error.mean() / np.sqrt(bias_squares)
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` documents of each label (labels: doc_id, toxic 0/1; null labels are left out)."""
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(labelled.where("toxic = 1"), sample).union(
        bounded_sample(labelled.where("toxic = 0"), sample))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(term_hashes(t.as_py())).astype(np.int64) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))],
                                             ["doc_id", "toxic", "terms"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("string"), "toxic", "text")
            .mapInArrow(hashed, "doc_id string, toxic int, terms array<bigint>").orderBy("doc_id", "toxic")
            .select("toxic", "terms").toArrow())
    distinct = [row.values.to_numpy().astype(np.uint32) for row in rows["terms"]]
    return train(distinct, rows["toxic"].to_pylist())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text).

    Null and empty texts, and texts of unknown terms alone, get the model's
    bias as their score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [shared.value.score(t) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(each, "doc_id bigint, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold_of(F.col("doc_id"), 5) != 0)
    return score(docs, fit(docs, labels)).select(
        "doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
