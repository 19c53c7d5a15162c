"""Groups spelling variants: words one edit apart, where the rarer one is taken for a variant of the commoner.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  They are found through an index of variable-length grams:

1. Grams that many words hold form a dictionary.
2. A word is cut into one gram from every position: the shortest that is not in
   the dictionary, and so stands in few words.  Its last gram grows from the end
   of the word towards its start.  No gram is longer than half the word, so an
   edit cannot touch all of them.
3. An edit affects only the grams over its place.  If it affects k grams of a
   word at most, one of the word's k + 1 rarest grams is unharmed, so only these
   enter the index, each with its place in the word.
4. Words that meet in the index are compared in full.

Spark deals the index by gram, place and length of the words, and splits groups
that are too large for one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved
from tickerlake.llm.words import hash_spans, slices, span_texts, text_bytes

MIN_LENGTH = 6
MIN_COUNT = 5
# A word is a variant of a near word that is at least this many times as frequent.
TIMES = 5
# One in so many pairs of document and word loses a character.
DAMAGE = 199

SHORTEST_GRAM, LONGEST_GRAM = 2, 8
# A gram is common when more words hold it than this ...
FEW_WORDS = 50
# ... and than this share of all grams, which bounds the dictionary to 2**17 grams of each length.
RARE = 2**-17
END = "\n"

_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _TABLE = np.where(_TABLE & 1, (_TABLE >> 1) ^ np.uint32(0xEDB88320), _TABLE >> 1)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 bytes, each within one text."""
    lead = data == 0xC3  # the first byte of those accented letters and of nothing else
    inside = lead | ((data | 0x20) >= 97) & ((data | 0x20) <= 122) & (data < 128)
    inside[1:] |= lead[:-1]
    edges = np.concatenate(([0], np.flatnonzero(inside[1:] != inside[:-1]) + 1, [len(data)]))
    edges = np.union1d(edges, offsets)
    starts, ends = edges[:-1], edges[1:]
    return starts[inside[starts]], ends[inside[starts]]


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each span, continued from the checksum of what stands before it."""
    order = np.argsort(starts - ends, kind="stable")
    lengths, starts = (ends - starts)[order], starts[order]
    state = ~before[order]
    for i in range(min(int(lengths[0]), 64) if len(lengths) else 0):
        n = np.searchsorted(-lengths, -i)
        state[:n] = _TABLE[(state[:n] ^ data[starts[:n] + i]) & 0xFF] ^ (state[:n] >> np.uint32(8))
    for k in range(np.searchsorted(-lengths, -64)):
        state[k] = ~np.uint32(crc32(data[starts[k] + 64 : starts[k] + lengths[k]].tobytes(), int(~state[k])))
    sums = np.empty_like(state)
    sums[order] = ~state
    return sums


def _damaged(run: str, checksum: int) -> str:
    at = checksum % len(run)
    return run[:at] + run[at + 1 :]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): runs of Latin letters in all texts with A-Z lowered, of MIN_LENGTH characters and MIN_COUNT occurrences or more.

    In one of DAMAGE cases, told by a checksum of the document's id and the
    word, the word loses one character in that document.  This plants
    misspellings whose right form is known.  A null id counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column(0))
            if not len(data):
                continue
            data = np.where((data >= 65) & (data <= 90), data | 0x20, data).astype(np.uint8)
            starts, ends = _runs(data, offsets)
            accents = np.concatenate(([0], np.cumsum(data == 0xC3)))
            long = ends - starts - accents[ends] + accents[starts] >= MIN_LENGTH
            starts, ends = starts[long], ends[long]
            ids = np.array([crc32(f"{i}:".encode()) for i in batch.column(1).fill_null("").to_pylist()], np.uint32)
            sums = _checksums(data, starts, ends, ids[np.searchsorted(offsets, starts, "right") - 1])
            hit = sums % DAMAGE == 0
            changed = [
                _damaged(data[a:b].tobytes().decode(), s)
                for a, b, s in zip(starts[hit].tolist(), ends[hit].tolist(), sums[hit].tolist())
            ]
            changed = [word for word in changed if len(word) >= MIN_LENGTH]
            starts, ends = starts[~hit], ends[~hit]
            _, first, counts = np.unique(hash_spans(data, starts, ends), return_index=True, return_counts=True)
            whole = span_texts(data, starts[first], ends[first])
            yield pa.RecordBatch.from_arrays([whole, pa.array(counts.astype(np.int64))], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(changed, pa.string()), pa.array([1] * len(changed), pa.int64())], ["word", "n"])

    columns = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").cast("string").alias("doc_id"))
    counts = columns.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def common_grams(words: DataFrame) -> dict[str, int]:
    """Grams that more than a few words hold, with their counts.

    At most 1 / RARE grams of each length can be common, so the dictionary stays small for any number of words.
    """
    marked = words.select(F.concat("word", F.lit(END)).alias("word"))
    places = marked.agg(F.sum(F.length("word"))).first()[0] or 0
    grams = marked.select(
        "word", F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.lit(LONGEST_GRAM - 1))).alias("size")
    ).where(F.length("word") >= F.col("size"))
    start = F.explode(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1)).alias("start")
    counts = grams.select("word", "size", start).groupBy(F.expr("substring(word, start, size)").alias("gram")).count()
    return {row["gram"]: row["count"] for row in counts.where(F.col("count") > max(FEW_WORDS, places * RARE)).collect()}


def cut(word: str, common: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """(start, end) of the grams of a word that ends with END.

    Whether a gram is taken depends on its own characters alone, so an edit elsewhere leaves it in place.
    """
    size, grams = len(word), []
    for start in range(size - SHORTEST_GRAM):
        end = start + SHORTEST_GRAM
        while end < size and end - start < longest and word[start:end] in common:
            end += 1
        if end < size:
            grams.append((start, end))
    start = size - SHORTEST_GRAM
    while size - start < longest and word[start:] in common:
        start -= 1
    return [*grams, (start, size)]


def affected(grams: list[tuple[int, int]]) -> int:
    """The most grams that one edit can touch."""
    changes = sorted([(start, 1) for start, _ in grams] + [(end, -1) for _, end in grams])
    most = now = 0
    for _, change in changes:
        now += change
        most = max(most, now)
    return most


def index_entries(word: str, common: dict[str, int]) -> Iterator[tuple[int, str, int]]:
    """(length of the shorter word, gram, start) of the grams by which near words are found.

    Grams are cut for partners as long as the word or longer, and again for those one character shorter.
    """
    marked = word + END
    for shorter in (len(word), len(word) - 1):
        if shorter < MIN_LENGTH:
            continue
        grams = cut(marked, common, min(LONGEST_GRAM, (shorter + 1) // 2))
        ranked = sorted((common.get(marked[a:b], 0), marked[a:b], a) for a, b in grams)
        for _, gram, start in ranked[: affected(grams) + 1]:
            yield shorter, gram, start


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for each word and each word one edit from it; `words` holds each word once."""
    shared = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (i, *entry) for i, word in enumerate(batch.column(0).to_pylist()) for entry in index_entries(word, shared.value)
            ]
            of, shorter, grams, starts = zip(*rows) if rows else ((), (), (), ())
            taken = batch.take(pa.array(of, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(shorter, pa.int32()), pa.array(grams, pa.string()), pa.array(starts, pa.int32())],
                ["word", "n", "shorter", "gram", "start"],
            )

    index = saved(
        words.select("word", "n")
        .mapInArrow(run, "word string, n long, shorter int, gram string, start int")
        .select("word", "n", F.length("word").alias("length"), F.xxhash64("gram", "shorter").alias("cell"), "shorter", "start"),
        "gram-index",
    )
    other = index.where("length = shorter").select(
        F.col("word").alias("other"), F.col("n").alias("other_n"), "cell", F.col("start").alias("at"), F.col("length").alias("other_length")
    )
    # A gram behind an inserted character starts one place later in the longer word.
    longer = index.where("length > shorter")
    moved = longer.unionByName(longer.withColumn("start", F.col("start") - 1))
    met = (
        index.where("length = shorter")
        .unionByName(moved)
        .withColumnRenamed("start", "at")
        .join(other, ["cell", "at"])
        .where((F.col("length") > F.col("other_length")) | (F.col("word") < F.col("other")))
        .where(F.levenshtein("word", "other", 1) == 1)
        .select("word", "n", "other", "other_n")
        .distinct()
    )
    pair = F.struct("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return met.select(F.explode(F.array(pair, back)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): where each word's forms lead.  Each form is TIMES as frequent, so chains are short and never turn back."""
    roots = forms.select("word", F.col("form").alias("root"))
    longest = max(1, math.ceil(math.log(max(most, 2), TIMES)))
    for _ in range(math.ceil(math.log2(longest))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that word_counts finds.

    `form` is the most frequent near word (of equals, the first in code-point
    order) if it is at least TIMES as frequent as the word.  `root` is the word
    at the end of the chain of forms, or the word itself.  Null and empty texts
    have no words.
    """
    words = saved(word_counts(docs), "word-counts")
    near = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    is_form = -F.col("best.less") >= TIMES * F.col("n")
    near = saved(
        near.select(
            "word", "n_near", F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
        ),
        "near-words",
    )
    most = words.agg(F.max("n")).first()[0] or 1
    return (
        words.join(near, "word", "left")
        .join(_roots(near.where("form is not null"), most), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
