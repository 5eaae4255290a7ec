"""What Python tasks hold at a time is bounded, however many texts there are."""

from __future__ import annotations

import os
import random
from string import ascii_lowercase

from pulseframe.llm import disclosure, pieces


def test_encoder_remembers_a_bounded_number_of_parts(tokenizers):
    coder = pieces.Transducer.load(os.path.join(tokenizers, "piece_bpe_32k.model"))
    draw, most = random.Random(3), 0
    for _ in range(150):  # texts of made-up words, hardly any of them twice
        coder.encode(" ".join("".join(draw.choices(ascii_lowercase, k=9)) for _ in range(500)))
        most = max(most, len(coder.known) + len(coder.neighbours))
    assert 300_000 < most < 410_000


def test_personal_data_is_looked_for_in_few_texts_at_once(spark, odd_docs, monkeypatch):
    setting, seen, find = "spark.sql.execution.arrow.maxRecordsPerBatch", [], disclosure.find_disclosures
    before = spark.conf.get(setting)
    monkeypatch.setattr(disclosure, "find_disclosures", lambda docs: seen.append(spark.conf.get(setting)) or find(docs))
    assert disclosure.sanitise(odd_docs).count() == odd_docs.count()
    assert seen == ["1000"] and spark.conf.get(setting) == before
