"""Trained models, personal data, packing and piece encoding on rows made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from pulseframe.llm import disclosure, language, packing, pieces, resampling, terms, toxicity

LANGUAGES = {"aa": ["kolo", "miro", "tasko", "velo", "nisko"], "bb": ["thent", "ingst", "wherth", "shandt", "blith"]}


def sentence(seed, words, n=30):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(["", "a", "en"]) for _ in range(n))


def test_words_are_labelled_in_mixed_text():
    texts = [(sentence(i, words), lang) for i in range(40) for lang, words in LANGUAGES.items()]
    model = language.train([t for t, _ in texts], [x for _, x in texts])
    words, chances = model.label("kolo mirova tasken wherth ingsten blitha")
    assert len(words) == 6 and [model.languages[c.argmax()] for c in chances] == ["aa"] * 3 + ["bb"] * 3
    assert np.allclose(chances.sum(axis=1), 1)


def test_forward_backward_sums_over_all_paths():
    draw = np.random.default_rng(0)
    votes, moves, real = draw.normal(size=(1, 5, 3)), draw.normal(size=(3, 3)), np.arange(5)[None] < 4
    chance, pairs = np.zeros((5, 3)), np.zeros((3, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(votes[0, t, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in
                        zip(path, path[1:], strict=False)))
        chance[range(4), path] += weight
        for a, b in zip(path, path[1:], strict=False):
            pairs[a, b] += weight
    total = chance[0].sum()
    got = language.forward_backward(votes, real, moves)
    assert np.allclose(got[0][0], chance / total) and np.allclose(got[1], pairs / total)


def test_signs_without_letters_are_no_words():
    assert language.words("½ ² 3 _") == language.words(None) == [] and language.words("½ Cup") == ["½", "cup"]


def test_language_of_odd_rows(spark, odd_docs, no_docs):
    rows = [(i, sentence(i, words), lang) for i in range(30) for lang, words in LANGUAGES.items()]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    got = {r.doc_id: r for r in language.detect(odd_docs, model).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (2, 3, 4, 5))
    assert all(got[i].lang_pred in LANGUAGES and 0 < got[i].score <= 1 for i in (1, 8, 9, 10))
    assert language.detect(no_docs, language.fit(no_docs)).count() == 0
    kept = language.with_known_language(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {None, 1, 6, 7, 8, 9, 10}


def test_toxicity_learns_pairs():
    """Neither word is toxic alone; both together are (made-up words stand for insult and group)."""
    texts, labels = [], []
    for i in range(1200):
        one, two = i % 2, i // 2 % 2
        texts.append(f"{sentence(i, LANGUAGES['aa'], 5)} {'vermin' if one else ''} {'folk' if two else ''}")
        labels.append(one & two)
    model = toxicity.train([np.unique(terms.term_hashes(t)) for t in texts], labels)
    scores = {s: model.score(s) for s in ("vermin", "folk", "vermin folk", "kolo")}
    assert scores["vermin folk"] > 0.5 > max(scores["vermin"], scores["folk"], scores["kolo"])


def test_toxicity_learns_pairs_of_neutral_words():
    """Each word is as frequent in both labels; only who stands next to whom matters (made-up texts)."""
    draw, texts, labels = random.Random(7), [], []
    for i in range(4000):
        one, toxic = draw.random() < 0.5, i % 2
        pair = ["red" if one else "blue", "cat" if one == bool(toxic) else "dog"]
        texts.append(" ".join([f"w{draw.randrange(2000)}" for _ in range(20)] + pair))
        labels.append(toxic)
    model = toxicity.train([np.unique(terms.term_hashes(t)) for t in texts[:3000]], labels[:3000])
    right = [(model.score(t) >= 0.5) == y for t, y in zip(texts[3000:], labels[3000:], strict=True)]
    assert sum(right) >= 900


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (5, 1), (2, 1), (3, None)], "doc_id int, toxic int")
    got = toxicity.score(odd_docs, toxicity.fit(odd_docs, labels)).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score(no_docs, toxicity.fit(no_docs, labels)).count() == 0


def test_held_out_toxicity_and_language(spark, sf0001):
    tables = os.path.join(os.path.dirname(sf0001), "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    toxic = toxicity.toxicity_scores(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    assert (toxic.predicted == toxic.toxic).mean() > 0.93
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, tables).join(truth, "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.98


def test_resampling_keeps_the_largest_draws(spark, odd_docs, no_docs):
    rows = [(i, sentence(i, LANGUAGES["aa" if i % 2 else "bb"])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = resampling.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 100"), 0.5).collect()
    kept = [r for r in got if r.kept]
    assert len(kept) == 100 and min(r.draw for r in kept) > max(r.draw for r in got if not r.kept)
    assert sum(r.doc_id % 2 for r in kept) > 90
    assert resampling.resample(odd_docs, odd_docs, 0.5).count() == odd_docs.count()
    assert resampling.resample(no_docs, no_docs, 0.5).count() == 0


@pytest.mark.parametrize("k", [0, 1, 7, 500, 999, 1000])
def test_cut_of_largest(spark, k):
    draw = random.Random(k)
    values = [draw.choice([draw.random(), 1e9 * draw.random(), 0.25]) for _ in range(1000)]
    cut = resampling.cut_of_largest(spark.createDataFrame([(v,) for v in values], "v double"), "v", k, bins=8)
    assert cut == (sorted(values)[-k] if k else float("inf"))


# Addresses and numbers below are made up for the tests.
@pytest.mark.parametrize("text, expected", [
    ("write to a.b@mail.example.com, or x@y", ["email:9:29"]), ("@a.b a@b..c a@b.c@d.e", ["email:12:17"]),
    ("at 10.0.0.255 not 10.0.0.256; 1.2.3.4.5.6.7.8", ["ip:3:13", "ip:30:37", "ip:38:45"]),
    ("card 4111 1111 1111 1111 and 4111-1111-1111-1112", ["card:5:24"]),
    ("𝄞 +1 (499) 555-6503.", ["phone:2:19"]), ("+12 +123456789012345678", []), ("9" * 20_000 + "a" * 20_000, []),
    (f"{'0' * 5000}10.0.0.1", ["ip:0:5008"])])
def test_personal_spans(text, expected):
    assert [f"{disclosure.KINDS[k]}:{s}:{e}" for s, k, e, _ in disclosure.personal_spans(text)] == expected


def test_disclosing_words_are_sanitised(spark, odd_docs, no_docs):
    """A made-up name that only stands beside one address goes with it; common words stay."""
    rows = [(i, f"{sentence(i, LANGUAGES['aa'], 12)} Zarquon jo@mail.example.org {sentence(-i, LANGUAGES['aa'], 12)}")
            for i in range(1, 9)] + [(i, sentence(i, LANGUAGES["aa"], 40)) for i in range(20, 120)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    texts = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert all("Zarquon" not in t and "jo@" not in t for t in texts.values())
    assert all("<EMAIL>" in texts[i] and "kolo" in " ".join(texts.values()) for i in range(1, 9))
    assert all(texts[i] == t for i, t in rows[8:])
    copies = spark.createDataFrame([(i, rows[0][1]) for i in range(50)], "doc_id int, text string")
    assert all("Zarquon <EMAIL>" in r.text for r in disclosure.sanitise(copies).collect())
    same = disclosure.sanitise(odd_docs)
    assert same.columns == odd_docs.columns
    assert sorted(same.collect(), key=str) == sorted(odd_docs.collect(), key=str)
    assert disclosure.sanitise(no_docs).count() == 0


def test_packing_is_lossless_and_tight(spark, odd_docs, no_docs, tokenizers):
    ranks = packing.byte_pair_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    whole = {r.doc_id: r.text for r in odd_docs.where("doc_id is not null").collect() if r.text}
    parts, back = {}, {v: k for k, v in ranks.items()}
    for row in packing.pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks,
                                      length=64).collect():
        ids, at = np.frombuffer(row.ids, "<u4"), 0
        positions = np.frombuffer(row.positions, "<u4")
        assert len(ids) == 64
        for end, doc_id, offset in zip(row.segment_ends, row.doc_ids, row.doc_offsets, strict=True):
            parts.setdefault(doc_id, {})[offset] = b"".join(back[i] for i in ids[at:end].tolist())
            assert list(positions[at:end]) == list(range(end - at))
            at = end
    assert {i: b"".join(p[o] for o in sorted(p)).decode() for i, p in parts.items()} == whole
    assert packing.pack_documents(no_docs, ranks).count() == 0


def test_long_blanks_are_encoded_alike(tokenizers):
    ranks = packing.byte_pair_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    usual = tiktoken.Encoding("usual", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    text = f"Don't  stop{' ' * 100_000}here, É 12\n\n now "
    assert packing.encoder(ranks)(text) == usual.encode_ordinary(text)
    assert len(packing.encoder(ranks)(" " * 1_500_000 + "x")) > 1


def test_best_fit_decreasing():
    draw = random.Random(5)
    sizes = [draw.randrange(1, 33) for _ in range(400)]
    free, expected = [], []
    for part in sorted(range(len(sizes)), key=lambda p: (-sizes[p], p)):
        fits = [room for room in free if room >= sizes[part]]
        free.append((min(fits) if fits else 32) - sizes[part])
        if fits:
            free.remove(min(fits))
    expected = len(free)
    rows = packing.pack(sizes, 32)
    assert len(rows) == expected and sorted(p for r in rows for p in r) == list(range(400))
    assert all(sum(sizes[p] for p in r) <= 32 for r in rows)


def test_pieces_take_the_lightest_path():
    """Against every way to cut short texts."""
    scores, names = [-1.5, -2.25, -0.75, -3.5, -2.0, -4.0], ["▁", "a", "b", "▁a", "ab", "ba"]
    coder = pieces.Transducer({p: (i + 256, s) for i, (p, s) in enumerate(zip(names, scores, strict=True))},
                              list(range(256)))

    def lightest(text):
        if not text:
            return 0.0
        return min([lightest(text[len(p):]) - s for p, s in zip(names, scores, strict=True) if text.startswith(p)],
                   default=float("inf"))

    for text in ("a", "b", "ab a", "abba ba b", "aab  abab"):
        ids = coder.encode(text)
        assert sum(-scores[i - 256] for i in ids) == lightest("▁" + text.replace(" ", "▁"))
        assert coder.decode(ids) == text


def test_ids_are_those_of_the_tokenizers_own_encoder(sf0001, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    own, coder, draw = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Transducer.load(path), random.Random(3)
    texts = pd.read_parquet(os.path.join(os.path.dirname(sf0001), "sf0.01", "documents.parquet"))["text"].dropna().tolist()
    texts += ["".join(draw.choices("aábc  ther\n\t.,日½🙂X", k=draw.randint(0, 60))) for _ in range(2000)]
    for text in texts:
        ids = coder.encode(text)
        assert ids == own.encode(text) and coder.decode(ids) == text


def test_piece_encoding_is_exact(odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    rows = pieces.encode_documents(odd_docs, path).collect()
    assert len(rows) == odd_docs.count() and all(r.round_trip for r in rows)
    coder = pieces.Transducer.load(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all(coder.decode(r.ids) == texts[r.doc_id] for r in rows)
    assert pieces.encode_documents(no_docs, path).count() == 0


def test_folds(spark):
    from zlib import crc32

    rows = spark.range(50).select("id", terms.fold_of(F.col("id"), 5).alias("fold")).collect()
    assert all(r.fold == crc32(str(r.id).encode()) % 5 for r in rows)
