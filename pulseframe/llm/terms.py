"""Hashed terms of texts for models that run in Python tasks."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits and every byte of other scripts.
_TERM = re.compile(rb"[a-z0-9\x80-\xff]+")


def term_hashes(text: str | None) -> np.ndarray:
    """CRC-32 of each lower-cased word of a text, in order; null and empty texts have none."""
    words = _TERM.findall((text or "").lower().encode("utf-8", "surrogatepass"))
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def bounded_sample(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows (doc_id first), the same ones on every run: those whose doc_id hashes lowest."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
