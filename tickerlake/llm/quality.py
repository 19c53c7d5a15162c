"""Judge text quality by how much it resembles trusted writing rather than the raw corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one of trusted texts and one of all texts, give
each document a log-likelihood ratio per n-gram.  A document fails below a
fixed threshold.  Two plain rules fail it too: fewer than 10 words, or more
than a fifth of its words in 5-word passages that the text repeats.

Null and empty texts have no words and fail.  Repeated rows, repeated ids and
null ids each get their own result.  Without trusted texts every ratio is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import texts
from tickerlake.llm.words import Words, hash_spans, mix, per_text, slices, split_words, whole_windows, windows

BUCKETS = 1 << 14
TRUSTED_SAMPLE = 20_000
THRESHOLD = -0.08
SMOOTHING = 1.0
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every pair of neighbours, and the text each belongs to."""
    text = words.text_of_word()
    pairs = whole_windows(words.first, 2)
    grams = np.concatenate((words.hashes, windows(words.hashes, 2)[pairs]))
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((text, text[pairs]))


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_SAMPLE) -> np.ndarray:
    """Ids of documents labelled good: all of them up to `limit`, else those with the smallest id hashes."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"))
    rows = good.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).toArrow()
    return np.sort(rows.column(0).to_numpy())


def fit_ratio(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of trusted texts to all texts for each bucket.  Counts cover every document."""
    trusted = docs.sparkSession.sparkContext.broadcast(trusted_ids(labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            buckets, text = ngram_buckets(split_words(batch.column(1), lower=True))
            raw += np.bincount(buckets, minlength=BUCKETS)
            good = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), trusted.value)
            target += np.bincount(buckets[good[text]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], names=["bucket", "raw", "target"])

    counts = texts(docs).mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket")
    table = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).orderBy("bucket").toArrow()
    if not table.num_rows or not (target := table.column("target").to_numpy().astype(float)).sum():
        return np.zeros(BUCKETS)
    raw = table.column("raw").to_numpy() + SMOOTHING
    # The raw corpus smooths the target, so a bucket that trusted texts never use is not impossible.
    target = target + SMOOTHING * BUCKETS * raw / raw.sum()
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _repeats(words: Words) -> np.ndarray:
    """Per text, how many words stand in 5-word passages that the text has at least twice."""
    at = whole_windows(words.first, 5)
    text = words.text_of_word()
    keys = mix(windows(words.hashes, 5)[at] + text[at].astype(np.uint64))
    _, index, counts = np.unique(keys, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    again = at[counts[index] > 1]
    np.add.at(edges, again, 1)
    np.add.at(edges, again + 5, -1)
    return per_text(np.cumsum(edges[:-1]) > 0, words.first)


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, how many of its lines with words equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    stops = np.append(starts[1:], len(words.data))
    stops = stops - (words.data[stops - 1] == 10)
    full = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[full], stops[full]
    text = np.searchsorted(words.offsets, starts, "right") - 1
    _, kept = np.unique(mix(hash_spans(words.data, starts, stops) + text.astype(np.uint64)), return_index=True)
    n = len(words.first) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[kept], minlength=n)


_RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double"
)


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row its word and repetition counts, the ratio per n-gram, and whether to keep it."""
    ratio = docs.sparkSession.sparkContext.broadcast(fit_ratio(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1))
            n = words.counts()
            begins = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[words.data])))
            repeats = _repeats(words)
            buckets, text = ngram_buckets(split_words(batch.column(1), lower=True))
            grams = np.bincount(text, minlength=len(n))
            score = np.bincount(text, ratio.value[buckets], minlength=len(n)) / np.maximum(grams, 1)
            failed = (n < 10) | (100 * repeats > 20 * n)
            columns = [
                n,
                per_text(begins[words.ends] - begins[words.starts], words.first),
                symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
                _repeated_lines(words),
                repeats,
                failed,
                ~failed & (score >= threshold),
                score,
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)],
                names=[f.split()[0] for f in _RESULT.split(", ")],
            )

    return texts(docs).mapInArrow(run, _RESULT)
