"""Corpus jobs: each applies one operator, with production settings, to whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm import (
    bpe,
    contamination,
    filter_audit,
    language,
    lattice,
    near_duplicates,
    ordering,
    personal_data,
    quality,
    repeated_passages,
    spelling,
    suffixes,
    web_pages,
)
from tickerlake.llm.frames import bound_batches, read_documents

VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and disclosing words found in each document."""
    return personal_data.span_digests(personal_data.find_personal_data(read_documents(spark, tables_dir)))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to, as digests."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.token_digests(bpe.encode_decode(read_documents(spark, tables_dir).select("doc_id", "text"), file))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether to keep it."""
    return quality.judge(read_documents(spark, tables_dir), _table(spark, tables_dir, "labels"))


def shuffled_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of each document after the global shuffle."""
    return ordering.placements(ordering.shuffled_shards(read_documents(spark, tables_dir)))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under the word counts and under the piece lattice."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    return lattice.score_texts(read_documents(spark, tables_dir), file)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return language.predict_languages(read_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of nearly equal documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_documents(spark, tables_dir))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark texts, and where."""
    return contamination.find_contamination(read_documents(spark, tables_dir), _table(spark, tables_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document after passages that stand earlier in the corpus are removed."""
    return repeated_passages.passage_digests(repeated_passages.remove_repeated_passages(read_documents(spark, tables_dir)))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return suffixes.shared_passages(read_documents(spark, tables_dir))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with the commoner spelling that each may stand for."""
    return spelling.spelling_variants(read_documents(spark, tables_dir))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove, in every order and language."""
    return filter_audit.audit_filters(read_documents(spark, tables_dir), _table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    bound_batches(spark)
    return web_pages.main_texts(_table(spark, tables_dir, "pages"))
