"""All stages of the corpus pipeline in turn, over made-up documents with odd rows among them."""

from __future__ import annotations

import random

import corpus_pipeline

PASSAGE = "which of the seven lamps in the old harbour was lit before the storm came in from the west"
COMMON = "the and of to in a is that it was for on are with as his they be at one have this from or had by".split()


def write_tables(docs, benchmark, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_take_out_copies_benchmark_and_personal_data(spark, odd_docs, tokenizers, tmp_path):
    draw = random.Random(4)
    texts = {i: " ".join(draw.choices(COMMON, k=80)) for i in range(100, 130)}
    texts[130] = texts[100]
    texts[131] = f"{texts[101][:200]} {PASSAGE} {texts[102][:200]}"
    texts[132] = f"{' '.join(draw.choices(COMMON, k=60))} write to made.up@example.org for more"  # a made-up address
    made = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = made.unionByName(odd_docs, allowMissingColumns=True)
    benchmark = spark.createDataFrame([("q1", PASSAGE), ("q2", None), (None, "")], "item_id string, text string")
    folder = write_tables(docs, benchmark, tmp_path / "tables")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        if name == "personal_data":
            text = docs.where("doc_id = 132").first().text
            assert "made.up@example.org" not in text and text.startswith(texts[132][:100])
    assert set(texts) <= kept["language"] and not kept["language"] & {2, 3, 4, 5}
    assert 100 in kept["near_duplicates"] and 130 not in kept["near_duplicates"]
    assert kept["near_duplicates"] - kept["benchmark"] == {131}
    assert kept["benchmark"] == kept["personal_data"] == kept["token_ids"]


def test_no_documents(spark, no_docs, tokenizers, tmp_path):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert corpus_pipeline.run(spark, write_tables(no_docs, benchmark, tmp_path / "tables")).isEmpty()
