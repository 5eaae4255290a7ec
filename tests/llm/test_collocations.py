"""Mined phrases must equal those of counting every phrase of every piece."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pytest

from pulseframe.llm import collocations

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def brute_force(rows, least=30, longest=4, most=2000):
    """rows: (lang, text)."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        covered = set()
        for longer, b in frequent.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    if 100 * b >= 80 * f[longer[i:i + size]]:
                        covered.add(longer[i:i + size])
        scored = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                score, _, left, right = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]],
                                             f[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_documents_equal_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    found = sorted(map(tuple, collocations.top_collocations(spark, folder).collect()))
    assert found == brute_force(zip(docs["lang"], docs["text"], strict=True))
    assert found


def test_small_texts(spark):
    """Overlaps, ties, nulls, signs that end pieces, other scripts and clashing column names."""
    rows = [("en", "a a a a. New York, new york\tCity; new york city"), (None, "É é é\x0bé é"), ("en", None),
            ("en", ""), ("de", "new york city new"), ("en", "a a a a. New York, new york\tCity; new york city"),
            ("en", " ".join(["x y"] * 30_000))]
    docs = spark.createDataFrame([(lang, text, 1, "p", 2) for lang, text in rows],
                                 "lang string, text string, n int, phrase string, score int")
    for least in (1, 2, 3):
        found = collocations.collocations(docs, least=least).select("lang", "phrase", "a", "l", "r", "n", "score")
        want = [(r[0], *r[2:]) for r in brute_force(rows, least=least)]
        assert sorted(map(tuple, found.collect())) == sorted(want)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_that_pass_by_chance_change_nothing(spark, monkeypatch):
    """With a full table of bits every phrase passes the semi-join."""
    monkeypatch.setattr(collocations.Frequent, "holds", lambda self, codes: np.ones(len(codes), bool))
    rows = [("en", "the red cat and the red dog and the cat. the red cat")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.collocations(docs, least=4)
    assert sorted((r.phrase, r.a) for r in found.collect()) == sorted(
        (r[2], r[3]) for r in brute_force(rows, least=4))
