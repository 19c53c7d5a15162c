"""Find benchmark texts inside documents even where some words were replaced.

A spaced seed is a mask over consecutive words that hashes some positions and
ignores the others, so a replaced word in an ignored position changes nothing.
Seeds of the benchmark are held in memory in blocks of bounded size; every
position of every document is looked up in each block.  A hit lines the two
texts up, and the words around it must agree well enough to count.

Benchmark texts of fewer than 8 words match only if every word agrees.  Those of
fewer than 5 words are too short for a seed and stand in ordinary prose by chance,
so they match a document that consists of just these words.  Null and empty texts
match nothing.  Repeated benchmark texts
each match.  Rows without an id are matched like others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import texts
from tickerlake.llm.words import Words, mix, powers, slices, split_words

# 1 marks a word that a seed hashes, 0 one that it ignores.
MASKS = ("11111", "1101011", "1110101", "1011011")
OVERLAP = 13
AGREEMENT = 0.8
# Shorter benchmark texts must agree in every word.
TOLERANT = 8
BLOCK_WORDS = 500_000


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the masked words at every position; those that run over the end of a text are the caller's to skip."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors, _ = powers(len(mask) + 1)
    return mix(sum(hashes[i : i + n] * factors[i + 1] for i, c in enumerate(mask) if c == "1") + np.uint64(int(mask, 2)))


@dataclass
class SeedIndex:
    """Seeds and words of one block of benchmark texts."""

    items: pa.Array
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    short: dict[bytes, list[int]]

    @classmethod
    def build(cls, items: pa.Array, column: pa.Array) -> SeedIndex:
        words = split_words(column, lower=True)
        found, places = [], []
        for mask in MASKS:
            own = seeds(words.hashes, mask)
            text = words.text_of_word()
            at = np.flatnonzero((text[: len(own)] == text[len(mask) - 1 :]))
            found.append(own[at])
            places.append(at)
        values, places = np.concatenate(found), np.concatenate(places)
        order = np.argsort(values, kind="stable")
        short: dict[bytes, list[int]] = {}
        for item in np.flatnonzero((words.counts() > 0) & (words.counts() < len(MASKS[0]))).tolist():
            short.setdefault(words.hashes[words.first[item] : words.first[item + 1]].tobytes(), []).append(item)
        return cls(items, words.hashes, words.first, values[order], places[order], short)

    def maybe(self) -> np.ndarray:
        bits = np.zeros(1 << 22, bool)
        bits[self.seeds & np.uint64((1 << 22) - 1)] = True
        return bits


def matches(words: Words, index: SeedIndex, maybe: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(text, item, first word, words, agreeing words) for each text and item that overlap, by their best alignment."""
    text_of = words.text_of_word()
    starts, places = [], []
    for mask in MASKS:
        own = seeds(words.hashes, mask)
        hit = np.flatnonzero(maybe[own & np.uint64((1 << 22) - 1)])
        low, high = np.searchsorted(index.seeds, own[hit]), np.searchsorted(index.seeds, own[hit], "right")
        hit, low, n = hit[high > low], low[high > low], (high - low)[high > low]
        starts.append(np.repeat(hit, n))
        places.append(index.places[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)])
    start, place = np.concatenate(starts), np.concatenate(places)
    whole = []
    for text in np.flatnonzero(words.counts() < len(MASKS[0])).tolist() if index.short else []:
        own = words.hashes[words.first[text] : words.first[text + 1]]
        whole += [(text, item, 0, len(own), len(own)) for item in index.short.get(own.tobytes(), ())]
    if not len(start):
        return whole
    item = np.searchsorted(index.first, place, "right") - 1
    lines = np.unique(np.stack([text_of[start], item, start - place]), axis=1)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text, item, shift in lines.T.tolist():
        a = max(index.first[item], words.first[text] - shift)
        b = min(index.first[item + 1], words.first[text + 1] - shift)
        size = min(OVERLAP, int(index.first[item + 1] - index.first[item]))
        if b - a < size:
            continue
        same = np.concatenate(([0], np.cumsum(index.words[a:b] == words.hashes[a + shift : b + shift])))
        good = np.flatnonzero(same[size:] - same[:-size] >= (AGREEMENT * size if size >= TOLERANT else size))
        if len(good):
            n = int(good[-1] - good[0]) + size
            found = (int(same[good[-1] + size] - same[good[0]]), n, int(a + shift + good[0] - words.first[text]))
            best[text, item] = max(best.get((text, item), found), found)
    return whole + [(t, i, at, n, agree) for (t, i), (agree, n, at) in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Seed indexes that together hold every benchmark text, each of about BLOCK_WORDS words."""
    plain = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where(F.col("text").isNotNull())
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // (BLOCK_WORDS * 4)) or 1
    for block in range(n):
        table = plain.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block).toArrow().combine_chunks()
        if table.num_rows:
            yield SeedIndex.build(*(pa.concat_arrays(table.column(c).chunks) for c in ("item_id", "text")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark text that overlap, and none for clean documents.

    `first_word` and `n_words` place the overlap in the document; `n_agreeing` counts the equal words in it.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, first_word long, n_words long, n_agreeing long"
    plain, out = texts(docs), None
    for index in _blocks(benchmark):
        found = plain.mapInArrow(_finder(docs, index, schema), schema)
        out = found if out is None else out.unionAll(found)
    return plain.sparkSession.createDataFrame([], schema) if out is None else out


def _finder(docs: DataFrame, index: SeedIndex, schema: str):
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = shared.value.maybe()
        for batch in slices(batches):
            found = matches(split_words(batch.column(1), lower=True), shared.value, maybe)
            if found:
                text, item, *rest = map(list, zip(*found))
                names = [f.split()[0] for f in schema.split(", ")]
                items = shared.value.items.take(pa.array(item))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), items, *map(pa.array, rest)], names=names)

    return run


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, unchanged, that overlap with no benchmark text."""
    for index in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            maybe = shared.value.maybe()
            for batch in slices(batches):
                text = batch.column(batch.schema.get_field_index("text"))
                clean = np.ones(batch.num_rows, bool)
                clean[[m[0] for m in matches(split_words(text, lower=True), shared.value, maybe)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
