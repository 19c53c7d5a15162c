"""How document filters overlap: what each one removes alone, after others, and on average over all orders.

Two filters need word counts.  Words get codes that hold for the whole corpus,
and each slice of documents becomes a sparse document-term matrix of these
codes: row sums are the words of a document, and its non-zero entries are its
distinct words.  Codes are 64-bit hashes.  A first pass over the dictionary
finds the few that two words share, and these words get other codes, so two
different words never count as one.

    A  fewer than 200 words
    B  fewer than half of the words are distinct
    C  more than 3 % of the characters are A-Z
    D  holds any of # $ % & * |
    E  the text equals that of a document with a smaller id

Null text counts as empty; empty texts equal each other.  Repeated rows count
each time and are not copies of one another, and a row without an id is no
copy.  A table without rows gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved
from tickerlake.llm.words import Words, per_text, slices, span_texts, split_words, text_bytes

ORDERS = ["".join(order) for order in permutations("ABCDE")]
# Codes that a task keeps in mind so as to report each word once.
REMEMBERED = 1_000_000


@dataclass
class TermMatrix:
    """Word counts of consecutive documents as compressed sparse rows."""

    row_starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words, codes: np.ndarray) -> TermMatrix:
        rows = words.text_of_word()
        order = np.lexsort((codes, rows))
        rows, codes = rows[order], codes[order]
        new = np.ones(len(codes), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (codes[1:] != codes[:-1])
        entries = np.flatnonzero(new)
        return cls(
            np.searchsorted(rows[entries], np.arange(len(words.first))),
            codes[entries],
            np.diff(np.append(entries, len(codes))),
        )

    def row_sums(self) -> np.ndarray:
        return per_text(self.counts, self.row_starts)

    def row_entries(self) -> np.ndarray:
        return np.diff(self.row_starts)


def dictionary(docs: DataFrame) -> DataFrame:
    """(code, word) of the words of all texts; a word may come once from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in slices(batches):
            words = split_words(batch.column(0))
            codes, first = np.unique(words.hashes, return_index=True)
            new = ~np.isin(codes, seen, assume_unique=True)
            codes, first = codes[new], first[new]
            seen = np.concatenate((seen, codes)) if len(seen) < REMEMBERED else codes
            texts = span_texts(words.data, words.starts[first], words.ends[first])
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), texts], ["code", "word"])

    return docs.select("text").mapInArrow(run, "code long, word string")


def shared_codes(docs: DataFrame) -> list[int]:
    """Codes that more than one word has.

    Among n distinct words about n * n / 2**65 are expected: none up to a billion words, three at ten billion.
    """
    words = dictionary(docs).groupBy("code").agg(F.min("word").alias("first"), F.max("word").alias("last"))
    return [row["code"] for row in words.where("first < last").select("code").collect()]


def _own_codes(words: Words, shared: np.ndarray) -> np.ndarray:
    """Each word's code; words whose hash is shared get one from a longer hash of their text."""
    codes = words.hashes
    if len(shared) and len(again := np.flatnonzero(np.isin(codes, shared))):
        codes = codes.copy()
        for i in again.tolist():
            word = words.data[words.starts[i] : words.ends[i]].tobytes()
            codes[i] = int.from_bytes(sha256(word).digest()[:8], "little")
    return codes


def _fails(texts: pa.Array, shared: np.ndarray) -> list[str]:
    """Letters of the filters A to D that each text fails."""
    words = split_words(texts)
    matrix = TermMatrix.of(words, _own_codes(words, shared))
    n_words, distinct = matrix.row_sums(), matrix.row_entries()
    data, offsets = text_bytes(texts)
    capitals = per_text((data >= 65) & (data <= 90), offsets)
    characters = per_text((data & 0xC0) != 0x80, offsets)
    symbols = per_text(np.isin(data, np.frombuffer(b"#$%&*|", np.uint8)), offsets)
    failed = np.array(
        [n_words < 200, 100 * distinct < 50 * n_words, 100 * capitals > 3 * characters, symbols > 0]
    )
    names = ["".join(letter for i, letter in enumerate("ABCD") if bits >> i & 1) for bits in range(16)]
    return [names[bits] for bits in (failed * np.array([[1], [2], [4], [8]])).sum(axis=0).tolist()]


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails): each document's language, empty if null, and the letters of the filters that it fails."""
    docs = docs.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
    )
    shared = np.array(shared_codes(docs), np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(_fails(batch.column(0), shared), pa.string())],
                ["doc_id", "part", "text_1", "text_2", "fails"],
            )

    # Two 64-bit hashes tell texts apart.
    keyed = docs.select("*", F.xxhash64("text").alias("text_1"), F.xxhash64(F.lit(1), "text").alias("text_2"))
    rows = saved(keyed.mapInArrow(run, "doc_id long, part string, text_1 long, text_2 long, fails string"), "failed-filters")
    firsts = (
        rows.groupBy("text_1", "text_2")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    copy = F.when(F.col("doc_id") > F.col("first_id"), "E").otherwise("")
    return rows.join(firsts, ["text_1", "text_2"], "left").select("doc_id", "part", F.concat("fails", copy).alias("fails"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every place of every order, for each language.

    Documents are first counted by language, failed filters and labels, which
    leaves a few hundred rows for each language whatever the corpus holds.  A
    label given twice counts if either row sets it.
    """
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    counted = (
        failed_filters(docs)
        .join(labels, "doc_id", "left")
        .groupBy("part", "fails", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    letter = F.expr("substring(filter_order, step, 1)")
    gone = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")
    steps = (
        saved(counted, "filter-counts")
        .select("*", F.explode(F.array(*map(F.lit, ORDERS))).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step"))
        .select("*", letter.alias("filter"), gone.alias("gone"), F.contains("fails", letter).alias("failing"))
    )
    removed = ~F.col("gone") & F.col("failing")

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("docs")).otherwise(0))

    effects = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~F.col("gone") & ~F.col("failing")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("gone") & F.col("failing")).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
    )
    every_order = Window.partitionBy("part", "filter")
    return effects.select("*", F.sum("removed").over(every_order).alias("shapley")).drop("filter")
