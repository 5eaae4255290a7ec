"""Find licence notices in documents, paragraph by paragraph, in DataFrame expressions only.

A paragraph starts at a line that speaks of a licence and goes on over the lines that
the notice was wrapped to. A logistic regression over hashed one- and two-word
n-grams tells licence families from other text. It is trained on known notices (each
also with any one word missing) against lines drawn from the corpus.

The wording is then compared with the family's notices. A finding counts as that
family only when it holds most of a notice and the words that tell the family from
its neighbours, such as the version; otherwise it is a licence of unknown family.
What a paragraph must score to be reported is calibrated on all documents.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.terms import bounded_sample
from pulseframe.llm.winnowing import let, words_of
from pulseframe.session import work_root

# Short notices as authors put them into files, by SPDX identifier of the licence, after the
# words (lower-cased, without signs) that tell the licence from its neighbours.
_CC = ("Licensed under CC {}.", "This work is licensed under CC {}.",
       "This work is licensed under a Creative Commons {} International License.")
_GNU = ("This work is licensed under the GNU {0} Public License, version {1}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
        "Public License as published by the Free Software Foundation, either version {1} of the License")


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    return tuple(text.format(kind, version) for text in _GNU)


def _cc(short: str, full: str) -> tuple[str, ...]:
    return tuple(text.format(short if "CC" in text else full) for text in _CC)


NOTICES = {
    "Apache-2.0": (r"apache license.* 2 0\b", (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.")),
    "MIT": (r"\bmit licen[cs]e|permission is hereby granted free of charge to any person obtaining a copy", (
        "Released under the MIT License.", "Licensed under the MIT License.", "The MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files")),
    "GPL-2.0": (r"gnu general public license.*\bversion 2\b", _gnu("General", "2")),
    "GPL-3.0": (r"gnu general public license.*\bversion 3\b", _gnu("General", "3")),
    "LGPL-2.1": (r"gnu lesser general public license.*\bversion 2 1\b", _gnu("Lesser General", "2.1")),
    "LGPL-3.0": (r"gnu lesser general public license.*\bversion 3\b", _gnu("Lesser General", "3")),
    "AGPL-3.0": (r"gnu affero general public license.*\bversion 3\b", _gnu("Affero General", "3")),
    "BSD-2-Clause": (r"\bbsd 2 clause", ("Licensed under the BSD 2-Clause License.",)),
    "BSD-3-Clause": (r"\bbsd 3 clause", ("Licensed under the BSD 3-Clause License.",)),
    "BSD": (r"redistribution and use in source and binary forms", (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",)),
    "MPL-2.0": (r"mozilla public license.* 2 0\b", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    "CC-BY-4.0": (r"\bcc by 4 0\b|commons attribution 4 0\b", _cc("BY 4.0", "Attribution 4.0")),
    "CC-BY-SA-4.0": (r"\bcc by sa 4 0\b|commons attribution sharealike 4 0\b",
                     _cc("BY-SA 4.0", "Attribution-ShareAlike 4.0")),
    "CC-BY-NC-4.0": (r"\bcc by nc 4 0\b|commons attribution noncommercial 4 0\b",
                     _cc("BY-NC 4.0", "Attribution-NonCommercial 4.0")),
    "CC-BY-NC-SA-4.0": (r"\bcc by nc sa 4 0\b|commons attribution noncommercial sharealike 4 0\b",
                        _cc("BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0")),
}
# Every notice has one of these; text without them is not looked at further.
SPEAKS_OF_LICENCES = (r"licen[cs]|permission is hereby|free software|redistribution and use|creative commons"
                      r"|\bcc[ -]by\b")
# A full line that ends without a stop goes on in the next one, up to seven times.
_PARAGRAPH = (rf"(?i)(?<![^\n])[^\n]*(?:{SPEAKS_OF_LICENCES})[^\n]*"
              r"(?:(?<=[^\n]{50})(?<![.!?:;])\n(?=[^\n]*\w)[^\n]+){0,7}")
OTHER = "other"
SAMPLE = 300  # documents whose lines stand for text that is no notice when the model is fitted
LIKENESS = 0.7  # share of a notice's n-grams that a paragraph must have to be confirmed
RELATED = 0.3  # share from which a likely notice is reported though no notice confirms its family
FALSE_ALARMS = 0.001  # paragraphs unlike any notice that may be likely ones, per document
FEATURES = 1 << 14


def _ngrams(words: Column) -> Column:
    """The words and all pairs of neighbours."""
    pairs = F.transform(F.slice(words, F.lit(2), F.size(words)), lambda w, i: F.concat_ws(" ", F.get(words, i), w))
    return F.concat(words, pairs)


def _with_ngrams(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ngrams", let(words_of(F.col("text")), _ngrams)).where(F.size("ngrams") > 0)


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (its first line's number, from 0) and text of what may be a licence notice in ``docs``."""
    speaking = docs.where(F.col("text").rlike(f"(?i){SPEAKS_OF_LICENCES}"))
    marked = speaking.select("doc_id", F.regexp_replace(F.translate("text", "\x01\x02", "  "), _PARAGRAPH, "\x01$0\x02")
                             .alias("text"))
    starts = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.when(line.startswith("\x01"), i)),
                      lambda i: i.isNotNull())
    texts = F.regexp_extract_all("text", F.lit("\x01([^\x02]*)\x02"))
    return marked.select("doc_id", F.explode(F.arrays_zip(starts.alias("paragraph"), texts.alias("text"))).alias("p")) \
        .select("doc_id", "p.paragraph", "p.text")


def _notices(spark: SparkSession) -> DataFrame:
    return _with_ngrams(spark.createDataFrame(
        [(family, text) for family, (_, texts) in NOTICES.items() for text in texts], "family string, text string"))


def _likeness(ngrams: Column, notice: Column) -> Column:
    return F.size(F.array_intersect(ngrams, notice)) / F.size(F.array_distinct(notice))


class Classifier:
    """Fitted on the notices and on lines of at most ``sample`` documents; calibrated on all of ``docs``."""

    def __init__(self, docs: DataFrame, sample: int = SAMPLE):
        spark = docs.sparkSession
        work_root(spark)
        notices = _notices(spark)
        word = F.posexplode(F.split("text", " ")).alias("left_out", "word")
        fewer = notices.select("family", "text", word).select("family", F.array_join(F.filter(
            F.split("text", " "), lambda w, i: i != F.col("left_out")), " ").alias("text"))
        known = notices.select("family", "ngrams").union(_with_ngrams(fewer).select("family", "ngrams"))
        self.known: dict[str, list[Column]] = {}
        for row in notices.collect():
            self.known.setdefault(row.family, []).append(F.array(*map(F.lit, row.ngrams)))

        chosen = bounded_sample(docs.select("doc_id"), sample).distinct()
        lines = _with_ngrams(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                             .select(F.explode(F.split("text", "\n")).alias("text")))
        other = lines.where(self.closest() < LIKENESS / 2).select(F.lit(OTHER).alias("family"), "ngrams")
        self.families = [OTHER, *NOTICES]
        self.hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features")
        label = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")) - 1
        rows = known.union(other).select("ngrams", label.cast("double").alias("label"))
        self.model = LogisticRegression(maxIter=25, regParam=1e-3, family="multinomial").fit(
            self.hashing.transform(rows).select("features", "label").coalesce(2))
        self.threshold = self._calibrated(docs)

    def closest(self) -> Column:
        """Likeness to the closest notice of any family."""
        return F.greatest(*[_likeness(F.col("ngrams"), n) for notices in self.known.values() for n in notices])

    def _calibrated(self, docs: DataFrame) -> float:
        """The score that only few paragraphs reach which are unlike every notice; counted over all documents."""
        unlike = self.predict(_with_ngrams(paragraphs(docs))).where(self.closest() < RELATED)
        counts = {r.score: r.n for r in unlike.groupBy(F.ceil(F.col("probability") * 1000).alias("score"))
                  .agg(F.count("*").alias("n")).collect()}
        allowed, score = FALSE_ALARMS * docs.count(), 1000
        while score > 500 and counts.get(score, 0) <= allowed:
            allowed -= counts.get(score, 0)
            score -= 1
        return min(score, 990) / 1000

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the probability that their ``ngrams`` are a licence notice, and the likeliest family.

        Only families whose telling words are there come into question; without any, it is null.
        """
        self.model.setProbabilityCol("_chances").setRawPredictionCol("").setPredictionCol("")
        scored = self.model.transform(self.hashing.transform(rows)).withColumn("_chances", vector_to_array("_chances"))
        plain = F.array_join(words_of(F.col("text")), " ")
        fitting = let(plain, lambda text: F.array_compact(F.array(*[
            F.when(text.rlike(telling), F.struct(F.col("_chances")[i].alias("chance"), F.lit(family).alias("family")))
            for i, (family, (telling, _)) in enumerate(NOTICES.items(), 1)])))
        return (scored.withColumn("probability", 1 - F.col("_chances")[0])
                .withColumn("family", F.array_max(fitting)["family"]).drop("_chances", "features"))


def find_licences(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """One row per licence notice in ``docs`` (doc_id, text).

    Columns: doc_id, paragraph (number of its first line, from 0), licence (``unknown``
    if no notice of a family confirms it), probability and likeness (share of the
    closest notice's n-grams that are there). Null and empty texts have none;
    repeated rows are reported as often as they occur.
    """
    found = classifier.predict(_with_ngrams(paragraphs(docs))).where(F.col("probability") > classifier.threshold)
    own = F.coalesce(*[F.when(F.col("family") == family, F.greatest(
        F.lit(0.0), *[_likeness(F.col("ngrams"), n) for n in notices])) for family, notices in classifier.known.items()])
    confirmed = F.coalesce(own >= LIKENESS, F.lit(False))
    return (found.withColumn("likeness", F.when(confirmed, own).otherwise(classifier.closest()))
            .where(F.col("likeness") >= RELATED).select(
                "doc_id", "paragraph", F.when(confirmed, F.col("family")).otherwise("unknown").alias("licence"),
                "probability", "likeness"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_licences(docs, Classifier(docs))
