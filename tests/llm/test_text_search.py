"""Winnowing, benchmark passages, near duplicates and licence notices against plain Python."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from pulseframe.llm import components, decontaminate, licences, simhash, winnowing


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def made_up(seed, n, vocabulary=9):
    draw = random.Random(seed)
    return " ".join(draw.choice(["Ba", "ko", "É", "mi", "tu", "re", "sol", "fa", "ß"][:vocabulary]) for _ in range(n))


def test_fingerprints_follow_the_definition(spark):
    """The smallest hash of each window is kept, the rightmost on ties, with its position."""
    texts = [made_up(s, n, 3) for s, n in enumerate((0, 1, 2, 3, 5, 6, 7, 40, 300))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select(
        "text", F.transform(winnowing.words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"),
        winnowing.fingerprint(F.col("text"), 2, 3).alias("kept")).collect()
    grams = {pair: None for row in rows for pair in zip(row.hashes, row.hashes[1:], strict=False)}
    pairs = spark.createDataFrame(list(grams), "a bigint, b bigint").select("a", "b", F.xxhash64("a", "b").alias("h"))
    known = {(r.a, r.b): r.h for r in pairs.collect()}
    for row in rows:
        values = [known[p] >> 30 for p in zip(row.hashes, row.hashes[1:], strict=False)]
        windows = [range(i, i + 3) for i in range(len(values) - 2)] or ([range(len(values))] if values else [])
        expected = sorted({min(w, key=lambda i: (values[i], -i)) for w in windows})
        if values:
            assert [k.position for k in row.kept] == expected
            assert [k.hash for k in row.kept] == [values[i] & ((1 << 34) - 1) for i in expected]
        else:
            assert len(row.kept) == 1


def test_equal_texts_have_equal_fingerprints(odd_docs, no_docs):
    rows = winnowing.fingerprint_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.fingerprint for r in rows)
    same = [r.fingerprint for r in rows if r.doc_id in (1, 7)]
    assert same[0] == same[1] == same[2]
    assert winnowing.fingerprint_documents(no_docs).collect() == []


def brute_overlap(docs, items):
    found = {}
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            n = min(10, len(theirs))
            for i in range(len(theirs) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == theirs[i:i + n]:
                        hit.update(range(at, at + n))
                        ids |= {str(item_id)} if item_id is not None else set()
        found[doc_id] = (len(own), len(hit), sorted(ids), bool(hit))
    return found


@pytest.mark.parametrize("vocabulary", [2, 9])
def test_benchmark_passages_are_found_exactly(spark, vocabulary):
    """Items of every length, ties in the text, passages at both ends and repeated items."""
    items = [(n, made_up(n, n, vocabulary)) for n in (1, 3, 9, 10, 11, 14, 30, 60)] + [(99, None), (98, "...")]
    items += [(60, made_up(60, 60, vocabulary)), (61, made_up(60, 60, vocabulary))]
    docs = [(i, made_up(500 + i, 80, vocabulary)) for i in range(6)]
    docs += [(20 + i, f"{made_up(700 + i, i)} {items[i][1]}") for i in range(8)]
    docs += [(40, words(items[7][1])[5:15]), (41, words(items[7][1])[5:14]), (42, None), (43, "")]
    docs = [(i, " ".join(t) if isinstance(t, list) else t) for i, t in docs]
    if vocabulary == 9:  # a one-word item would hit nearly every text
        items = items[1:]
    got = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id int, text string"),
                                      spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == brute_overlap(docs, items)


def test_benchmark_with_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "cat sat on the mat and the dog ran off")], "item_id int, text string")
    rows = {r.doc_id: r for r in decontaminate.find_passages(odd_docs, items).collect()}
    assert {i for i, r in rows.items() if r.contaminated} == {1, 7} and rows[8].n_words == 40_000
    assert decontaminate.find_passages(no_docs, items).collect() == []
    assert not any(r.contaminated for r in decontaminate.find_passages(odd_docs, items.limit(0)).collect())
    kept = decontaminate.without_benchmark(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 3


def brute_simhash(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_follows_the_definition():
    for text in [None, "", " \n", "One", "one two", "A b c", made_up(1, 200), "ÀB\x0bc\x1cd e f", "w " * 70_000]:
        assert simhash.simhash(text) == brute_simhash(text)


def test_near_fingerprints_are_linked_exactly(spark):
    """Chains, dense clusters and copies give the components of a pair-by-pair comparison."""
    draw, prints = random.Random(3), []
    for _ in range(25):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 12)):
            prints.append(value)
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randrange(4)))
    prints += [0, 0, 1, (1 << 64) - 1]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = simhash.group_near(spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs)
    rows = found.where("doc_id is not null").collect()
    assert len(rows) == odd_docs.count() - 1
    assert {r.component_id for r in rows if r.doc_id in (2, 3, 4)} == {2}
    assert {r.component_id for r in rows if r.doc_id in (1, 7)} == {1}
    assert simhash.near_duplicates(no_docs).collect() == []
    kept = simhash.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 2, 5, 6, 8, 9, 10}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 160)]
    links += [(159, 160), (300, 301), (301, 300)]
    got = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = dict.fromkeys(range(31), 0) | dict.fromkeys([*range(100, 161), 200], 100) | {300: 300, 301: 300}
    assert {r.node: r.component for r in got} == expected


def test_licence_notices(spark, odd_docs, no_docs):
    text = [(i, "\n".join(made_up(i * 9 + k, 25) for k in range(4))) for i in range(60)]
    docs = spark.createDataFrame(text, "doc_id int, text string")
    found = licences.Classifier(docs)
    notices = {1: ("MIT", "Released under the MIT license"), 2: ("Apache-2.0", "Licensed under the Apache License 2.0"),
               3: ("GPL-3.0", "this WORK is licensed under the GNU General Public License, version 3.")}
    rows = spark.createDataFrame([(i, f"{made_up(i, 30)}\n{n}\n") for i, (_, n) in notices.items()],
                                 "doc_id int, text string")
    got = licences.find_licences(rows, found).collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in got} == {(i, 1, name) for i, (name, _) in notices.items()}
    assert licences.find_licences(docs.union(odd_docs.select("doc_id", "text")), found).count() == 0
    assert licences.find_licences(no_docs, licences.Classifier(no_docs)).count() == 0


def test_neighbouring_licences_and_wrapped_notices(spark):
    """Versions and variants are told apart, also in notices that go over several lines."""
    prose = [(i, "\n".join(made_up(i * 9 + k, 25) for k in range(4))) for i in range(60)]
    found = licences.Classifier(spark.createDataFrame(prose, "doc_id int, text string"))
    gnu = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
           "General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n"
           "(at your option) any later version.")
    notices = [
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."), ("GPL-3.0", gnu.format(3)), ("GPL-2.0", gnu.format(2)),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
                "associated documentation files (the \"Software\"), to deal\nin the Software without restriction."),
        ("BSD", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
                "provided that the following conditions are met:")]
    rows = spark.createDataFrame([(i, f"{made_up(i, 30)}\n{text}\n{made_up(i, 20)}") for i, (_, text) in enumerate(notices)],
                                 "doc_id int, text string")
    got = sorted((r.doc_id, r.paragraph, r.licence) for r in licences.find_licences(rows, found).collect())
    assert got == [(i, 1, name) for i, (name, _) in enumerate(notices)]


@pytest.mark.parametrize("count", [0, 1, 40_000])
def test_key_table_grows_with_the_keys(spark, count):
    hashes = spark.range(count + 20_000).select("id", winnowing.hash_of(F.xxhash64("id")).alias("key"))
    table = decontaminate.KeyTable(hashes.where(F.col("id") < count).select("key"))
    passed = hashes.where(table.may_have(F.col("key")))
    assert passed.where(F.col("id") < count).count() == count
    assert passed.where(F.col("id") >= count).count() < 0.03 * 20_000
