"""Small made-up documents that every operator has to take."""

from __future__ import annotations

import os

import pytest

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, score double, "
          "words string, spans string, item_id string, term string, key bigint, start int, kept boolean")
TEXTS = [(1, "The cat sat on the mat and the dog ran off to the far green hill."), (2, None), (3, ""), (4, "  \n\t "),
         (5, "### *** 12"), (6, "word"), (7, "the cat sat on the mat and the dog ran off to the far green hill."),
         (7, "the cat sat on the mat and the dog ran off to the far green hill."), (8, "long " * 40_000),
         (9, "é▁ß 𝄞 日本語 \x00 end"), (10, "x" * 50_000), (None, "a row without an id")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, very long ones, a repeated row, a null id and columns named like results."""
    return spark.createDataFrame([(i, t, "en" if t else None, "s", 1, "f", 0.5, "w", "s", "i", "t", 1, 2, True)
                                  for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
