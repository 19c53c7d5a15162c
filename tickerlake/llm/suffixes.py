"""Find passages of 50 or more words that documents share, with sorted sparse suffixes.

Content decides which suffixes are retained: some window of 50 words has its 25
words with the smallest hash at their start.  Equal windows choose the same place,
so a window that two documents share has a retained suffix with the same first 25
words in both.  Those words stand at one place only for most of a corpus; around
the places that are left, the suffixes that reach them are sorted.

Suffixes sort by their first 25 words, then by the next 25, each as one hash.
Suffixes that share 50 words so follow each other without a gap, and comparing
neighbours finds every match, however many documents hold it.  Sorting goes on by
document and place, so that a passage which is in every document is spread over
many tasks.  A match extends left and right over those that overlap it.

Null and short texts share nothing.  Rows without an id are ignored.  Rows that
repeat an id count as one document, and a document does not match itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import KeyFilter, saved, texts
from tickerlake.llm.words import Words, chosen_positions, slices, split_words, windows

SHARED = 50
UNIT = SHARED // 2
ORDER = ["head", "tail", "doc_id", "start"]


def placed_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window of 50 words, where its kept suffix begins, and the hashes of the 25 words from any place."""
    order = windows(words.hashes, UNIT)
    return *chosen_positions(order, words.first, SHARED, UNIT), order.view(np.int64)


def repeated_heads(docs: DataFrame) -> DataFrame:
    """Hashes of the 25 words that kept suffixes begin with, where two or more begin with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, kept, heads = placed_windows(split_words(batch.column(1)))
            found, counts = np.unique(heads[np.unique(kept)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["head", "n"])

    return docs.mapInArrow(run, "head long, n long").groupBy("head").agg(F.sum("n").alias("n")).where("n > 1")


def candidate_suffixes(docs: DataFrame, heads: KeyFilter) -> DataFrame:
    """The suffixes from which a retained suffix with a repeated head is reached within 50 words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1))
            at, kept, head = placed_windows(words)
            at = at[heads(head[kept])]
            text = words.text_of_word()[at]
            start = (at - words.first[text]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(head[at]), pa.array(head[at + UNIT]), batch.column(0).take(pa.array(text)), pa.array(start)], names=ORDER
            )

    return docs.mapInArrow(run, "head long, tail long, doc_id long, start int")


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted suffixes that follow or precede another document's equal 50 words, with that document.

    Suffixes equal to the first or the last of a task may go on in another task.  Those come
    without a match, but with their `head` and `tail`.  At most four rows of a task have a
    `start` of -1: they tell the first two documents that have its first and its last words.
    """
    first, first_ids, held = None, [], [np.zeros(0, np.int64)] * 4

    def rows(columns: list[np.ndarray], match: np.ndarray | None) -> pa.RecordBatch:
        head, tail, doc_id, start = columns
        none = pa.nulls(len(start), pa.int64())
        keys = [none, none] if match is not None else [pa.array(head), pa.array(tail)]
        values = [pa.array(doc_id), pa.array(start.astype(np.int32)), none if match is None else pa.array(match), *keys]
        return pa.RecordBatch.from_arrays(values, names=["doc_id", "start", "match_doc_id", "head", "tail"])

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.concatenate((old, new.to_numpy(zero_copy_only=False))) for old, new in zip(held, batch.columns)]
        head, tail, doc_id, start = columns
        first = first or (head[0], tail[0])
        begins = np.flatnonzero(np.concatenate(([True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]))))
        ends = np.append(begins[1:], len(head))
        run = np.repeat(np.arange(len(begins)), ends - begins)
        least = doc_id[begins][run]
        # Where the second document of each run of equal suffixes begins, or the end of all rows.
        others = np.append(np.flatnonzero(doc_id != least), len(head))
        second = others[np.searchsorted(others, begins)]
        shared = second < ends
        match = np.where(doc_id != least, least, doc_id[np.where(shared, second, 0)][run])
        unsure = (head == first[0]) & (tail == first[1])
        sure = shared[run] & ~unsure & (start >= 0)
        yield rows([c[sure] for c in columns], match[sure])
        if unsure.any():
            yield rows([c[unsure] for c in columns], None)
            first_ids = np.unique([*first_ids, *np.unique(doc_id[unsure])[:2]])[:2]
        # The last run may go on.  Once it has two documents, they are all that later rows need to know.
        if unsure[-1]:
            held = [c[:0] for c in columns]
        elif shared[-1]:
            held = [c[[begins[-1], second[-1]]] for c in columns]
            held[3] = np.array([-1, -1])
        else:
            held = [c[begins[-1] :] for c in columns]
    if first:
        last_ids = np.unique(held[2])
        yield rows([c[held[3] >= 0] for c in held], None)
        yield rows([np.repeat(key, len(first_ids)) for key in first] + [first_ids, np.full(len(first_ids), -1)], None)
        yield rows([c[: len(last_ids)] for c in held[:2]] + [last_ids, np.full(len(last_ids), -1)], None)


def shared_windows(docs: DataFrame) -> DataFrame:
    """`doc_id` and `start` of every 50 words that another document holds too, and the smallest id of those documents."""
    heads = KeyFilter(repeated_heads(docs), "head")
    ordered = candidate_suffixes(docs, heads).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    found = saved(
        ordered.mapInArrow(compare_neighbours, "doc_id long, start int, match_doc_id long, head long, tail long"), "suffix-matches"
    )
    # Up to four documents of each task settle what tasks left open, so this table is small.
    holders = found.where("start < 0").groupBy("head", "tail").agg(F.array_sort(F.collect_set("doc_id")).alias("ids"))
    least, second = F.get("ids", F.lit(0)), F.get("ids", F.lit(1))
    match = F.coalesce("match_doc_id", F.when(F.col("doc_id") == least, second).otherwise(least))
    settled = found.where("start >= 0").join(F.broadcast(holders), ["head", "tail"], "left")
    return settled.select("doc_id", "start", match.alias("match_doc_id")).where("match_doc_id IS NOT NULL")


def shared_passages(docs: DataFrame) -> DataFrame:
    """One row for each passage that a document shares: `first_word`, `n_words`, and the smallest id that shares part of it.

    Documents that share nothing have no row.
    """
    found = shared_windows(texts(docs).where("doc_id IS NOT NULL"))
    by_start = Window.partitionBy("doc_id").orderBy("start")
    new = F.col("start") > F.lag("start", 1, -SHARED - 1).over(by_start) + SHARED
    parts = found.withColumn("new", new.cast("int")).withColumn("part", F.sum("new").over(by_start))
    start = F.min("start").cast("long")
    return parts.groupBy("doc_id", "part").agg(
        start.alias("first_word"), (F.max("start") + SHARED - start).alias("n_words"), F.min("match_doc_id").alias("match_doc_id")
    ).select("doc_id", "first_word", "n_words", "match_doc_id")
