"""Counts of the quality rules against plain Python, and the verdicts of the threshold table."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest

from pulseframe.llm import quality_rules

COUNTS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {j for i, window in enumerate(windows) if seen[window] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def check(measured, rows):
    found = sorted((tuple(r) for r in measured.select(*COUNTS).collect()), key=str)
    assert found == sorted(((i, *brute_force(t)) for i, t in rows), key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_of_all_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    check(quality_rules.document_quality(spark, folder), zip(docs["doc_id"], docs["text"], strict=True))


def test_odd_rows(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    measured = quality_rules.measure(odd_docs)
    check(measured, map(tuple, rows))
    judged = quality_rules.judge(measured).collect()
    assert len(judged) == len(rows)
    assert {r.kept for r in judged if not r.n_words} == {False}
    assert quality_rules.judge(quality_rules.measure(no_docs)).count() == 0


def test_rules_name_what_fails(spark):
    prose = "It was late in the evening when she walked home by the river and looked at the boats."
    texts = {"good": prose, "symbols": prose.replace(" ", " $% "), "signs": prose.replace(" ", "!? "),
             "stop_words": " ".join(f"word{i}" for i in range(80)),
             "repeated_lines": "\n".join([prose, *["Read more here."] * 4]),
             "word_length": " ".join(f"{i % 7}" * 40 + str(i) for i in range(20))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    failed = {r.doc_id: r.failed_rules for r in quality_rules.judge(quality_rules.measure(docs)).collect()}
    assert failed.pop("good") == []
    assert all(name in rules for name, rules in failed.items())
    lenient = quality_rules.judge(quality_rules.measure(docs), rules=[quality_rules.Rule("any", "n_words", least=5)],
                                  most_repeated=100)
    assert all(r.kept for r in lenient.collect())
