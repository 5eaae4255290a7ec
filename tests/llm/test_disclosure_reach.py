"""Words that disclose a value are found and removed anywhere in the texts that hold it."""

from __future__ import annotations

import random

from pulseframe.llm import disclosure


def test_words_far_from_the_value(spark):
    """The name at the top of made-up letters goes with the made-up number in their footer."""
    draw = random.Random(2)
    common = ["".join(draw.choice("aeioklmnrst") for _ in range(5)) for _ in range(60)]

    def prose(n):
        return " ".join(draw.choice(common) for _ in range(n))

    letters = [(i, f"Zarquon writes {prose(60)} zarquon {prose(60)} call +1 (499) 555-6503") for i in range(6)]
    plain = [(i, prose(80)) for i in range(10, 200)] + [(i, f"writes call {prose(50)}") for i in range(200, 300)]
    docs = spark.createDataFrame(letters + plain, "doc_id int, text string")
    texts = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    for i, text in letters:
        assert texts[i] == text.replace("Zarquon", "").replace("zarquon", "").replace("+1 (499) 555-6503", "<PHONE>")
    assert all(texts[i] == text for i, text in plain)


def test_near_copies_keep_their_words(spark):
    """A made-up page copied with small edits, of any length, gives nothing away by being copied."""
    draw = random.Random(4)

    def word():
        return "".join(draw.choice("aeioklmnrst") for _ in range(9))

    docs = []
    for size in (30, 700):
        page = [word() for _ in range(size)]
        for _ in range(8):
            copy = list(page)
            for _ in range(max(1, size // 100)):
                copy[draw.randrange(size)] = word()
            docs.append((len(docs), f"{' '.join(copy)} +1 (499) 555-65{size % 90 + 10}"))
    docs += [(i, " ".join(word() for _ in range(20))) for i in range(100, 300)]
    found = disclosure.find_disclosures(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {s.kind for r in found for s in r.spans} == {"phone"}
