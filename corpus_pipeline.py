"""Turn raw documents into token ids for language-model training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import decontaminate, disclosure, language, pieces, simhash
from pulseframe.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.with_known_language(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near or exact copies: that of the smallest doc_id."""
    return simhash.one_of_each(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take personal data, and words that disclose it, out of the texts."""
    clean = disclosure.sanitise(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with the piece model in the folder TOKENIZER_DIR."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", no_near_duplicates),
    ("benchmark", no_benchmark),
    ("personal_data", no_personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; stages are written under ``spark.checkpoint.dir``."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
