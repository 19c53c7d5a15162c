"""Turn raw documents into tokens for training, one written stage after another.

Texts without a language go, then near-duplicates, then texts that contain
benchmark items; personal data is masked, and what is left is encoded.  Each
stage reads the Parquet table that the one before it wrote, so a stopped run
loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm import bpe, contamination, language, near_duplicates, personal_data
from tickerlake.llm.frames import bound_batches, read_documents, saved
from tickerlake.llm.jobs import VOCABULARY


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    bound_batches(spark)
    return language.in_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, similarity=80)


def outside_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark texts."""
    return contamination.without_contamination(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and words that disclose it, by what kind of data it was."""
    return personal_data.redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids and the text that they decode to."""
    return bpe.encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark texts", outside_benchmark),
    ("personal data", masked),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents` in a folder."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
