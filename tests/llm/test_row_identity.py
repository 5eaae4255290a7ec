"""Filters and redaction judge each row by its own text, though its doc_id is missing or shared."""

from __future__ import annotations

from pulseframe.llm import decontaminate, disclosure, language, simhash

PASSAGE = "the cat sat on the mat and the dog ran off to the far green hill"
OTHER = "rain fell all night over seven quiet harbours while nobody there could sleep"


def rows_of(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def made(spark, rows):
    return spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string")


def test_language(spark):
    docs = made(spark, [(None, "### 12"), (None, OTHER), (5, "..."), (5, PASSAGE)])
    assert rows_of(language.with_known_language(docs)) == [(5, PASSAGE), (None, OTHER)]


def test_near_duplicates(spark):
    docs = made(spark, [(None, PASSAGE), (None, PASSAGE), (3, PASSAGE.upper()), (5, OTHER), (5, OTHER), (5, PASSAGE),
                        (None, "alone"), (None, "alone")])
    assert rows_of(simhash.one_of_each(docs)) == [(3, PASSAGE.upper()), (5, OTHER), (None, "alone")]


def test_benchmark(spark):
    items = spark.createDataFrame([(1, PASSAGE)], "item_id int, text string")
    docs = made(spark, [(None, f"so {PASSAGE}"), (None, OTHER), (5, f"and {PASSAGE}"), (5, OTHER)])
    assert rows_of(decontaminate.without_benchmark(docs, items)) == [(5, OTHER), (None, OTHER)]


def test_personal_data(spark):
    """The addresses and the number are made up for the test."""
    docs = made(spark, [(None, "write to jo@mail.example.org"), (5, "ring +1 (499) 555-6503 now"),
                        (5, "or mail al@mail.example.org, please"), (5, OTHER)])
    assert rows_of(disclosure.sanitise(docs)) == [
        (5, "or mail <EMAIL>, please"), (5, OTHER), (5, "ring <PHONE> now"), (None, "write to <EMAIL>")]
