"""Language-model scores that sum over every way to cut a word into known pieces.

The pieces come from an existing vocabulary file.  Its scores (ranks) start the
piece probabilities, and one expectation step over the training words weights
every segmentation by them and re-estimates each piece's share.  A word's
probability is the sum over all its segmentations, found by a forward recursion
in log space over many words at once; a text's is the product over its words
and one end mark.  Bytes are pieces too, so no word is impossible.

Word counts and scores live in one table of distinct words.  The few words
frequent enough to matter to most texts are sent to every task (their number is
bounded by the share of all words that each must reach); the rest are joined.

Null text counts as empty: one end mark.  Repeated rows and repeated ids each
get their own result.  Rows without an id are scored but never trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickerlake.llm.frames import saved, texts
from tickerlake.llm.words import hash_spans, per_text, slices, span_hasher, span_texts, split_words

HOLD_OUT = 10
SMOOTHING = 0.1
FREQUENT_SHARE = 200_000
WORD_START = "▁".encode()
BATCH_BYTES = 1 << 17


@dataclass
class Pieces:
    """Vocabulary pieces by the hash of their bytes, with natural-log probabilities; single bytes stand apart."""

    hashes: np.ndarray
    logs: np.ndarray
    byte_logs: np.ndarray
    longest: int

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their places."""
        hit = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[hit]), len(self.hashes) - 1)
        exact = self.hashes[at] == hashes[hit]
        return hit[exact], at[exact]


def read_pieces(vocabulary_file: str) -> Pieces:
    """Pieces of a SentencePiece model, weighted by 1 / rank; the byte pieces share the weight of the last rank."""
    model = SentencePieceProcessor(model_file=vocabulary_file)
    kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    names = [model.id_to_piece(i).encode() for i in kept]
    data = np.frombuffer(b"".join(names), np.uint8)
    ends = np.cumsum([len(n) for n in names])
    hashes = hash_spans(data, np.concatenate(([0], ends[:-1])), ends)
    ranks = np.argsort(np.argsort([-model.get_score(i) for i in kept], kind="stable")) + 10.0
    order = np.argsort(hashes)
    weights = np.concatenate(((1 / ranks)[order], np.full(256, 1 / ranks.max() / 256)))
    logs = np.log(weights / weights.sum())
    return Pieces(hashes[order], logs[:-256], logs[-256:], max(map(len, names)))


def _grouped(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one byte length at a time, as rows of bytes that begin with the word-start mark."""
    column = split_words(words)
    sizes = column.ends - column.starts
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        size = int(sizes[order[a]])
        step = max(1, BATCH_BYTES // (size + 3))
        for at in range(a, b, step):
            rows = order[at : min(at + step, b)]
            body = column.data[column.starts[rows][:, None] + np.arange(size)]
            mark = np.broadcast_to(np.frombuffer(WORD_START, np.uint8), (len(rows), 3))
            yield rows, np.concatenate((mark, body), axis=1)


class Lattice:
    """All pieces that cover parts of equally long words, given as rows of bytes."""

    def __init__(self, table: np.ndarray, pieces: Pieces):
        self.table, self.pieces = table, pieces
        m, self.length = table.shape
        hashes = span_hasher(table.ravel())
        rows = np.arange(m) * self.length
        self.arcs: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {to: [] for to in range(1, self.length + 1)}
        for size in range(1, min(self.length, pieces.longest) + 1):
            starts = (np.arange(self.length - size + 1)[:, None] + rows).ravel()
            hit, place = pieces.find(hashes(starts, starts + size))
            cuts = np.searchsorted(hit, np.arange(self.length - size + 2) * m)
            for begin in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[begin], cuts[begin + 1])
                self.arcs[int(begin) + size].append((int(begin), hit[own] % m, place[own]))

    def forward(self) -> np.ndarray:
        """Log probability of each word's first bytes, summed over all segmentations."""
        alpha = np.full((self.length + 1, len(self.table)), -np.inf)
        alpha[0] = 0
        for to in range(1, self.length + 1):
            alpha[to] = alpha[to - 1] + self.pieces.byte_logs[self.table[:, to - 1]]
            for begin, rows, place in self.arcs[to]:
                alpha[to, rows] = np.logaddexp(alpha[to, rows], alpha[begin, rows] + self.pieces.logs[place])
        return alpha

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Weighted expected uses of every piece and, after them, of every byte."""
        alpha, used = self.forward(), np.zeros(len(self.pieces.logs) + 256)
        beta = np.full_like(alpha, -np.inf)
        beta[-1] = np.log(np.maximum(weights, 1e-300)) - alpha[-1]
        for to in range(self.length, 0, -1):
            byte = self.table[:, to - 1]
            through = beta[to] + self.pieces.byte_logs[byte]
            used[-256:] += np.bincount(byte, np.exp(alpha[to - 1] + through), 256)
            beta[to - 1] = np.logaddexp(beta[to - 1], through)
            for begin, rows, place in self.arcs[to]:
                through = beta[to, rows] + self.pieces.logs[place]
                used[:-256] += np.bincount(place, np.exp(alpha[begin, rows] + through), len(self.pieces.logs))
                beta[begin, rows] = np.logaddexp(beta[begin, rows], through)
        return used


def word_counts(docs: DataFrame) -> DataFrame:
    """Distinct words of all texts, lower-cased, with their number in the training texts (`count`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1), lower=True)
            training = ~batch.column(0).to_numpy(zero_copy_only=False)
            _, at, index = np.unique(words.hashes, return_index=True, return_inverse=True)
            counts = np.bincount(index, training[words.text_of_word()], len(at)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [span_texts(words.data, words.starts[at], words.ends[at]), pa.array(counts)], names=["word", "count"]
            )

    return docs.select("held_out", "text").mapInArrow(run, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def fit_pieces(words: DataFrame, pieces: Pieces) -> Pieces:
    """One expectation step over the training words: each piece's expected share of all pieces used."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(shared.value.logs) + 256)
        for batch in batches:
            counts = batch.column(1).to_numpy()
            for rows, table in _grouped(batch.column(0)):
                used += Lattice(table, shared.value).expected(counts[rows])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(used))), pa.array(used)], names=["piece", "used"])

    sums = words.where("count > 0").mapInArrow(run, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used"))
    table = sums.orderBy("piece").toArrow()
    used = table.column("used").to_numpy() if table.num_rows else np.zeros(len(pieces.logs) + 256)
    # A little of the starting weights stays, so that pieces unseen in training keep a chance.
    start = np.exp(np.concatenate((pieces.logs, pieces.byte_logs)))
    logs = np.log(used + start * max(1.0, used.sum() * 1e-4))
    logs -= np.logaddexp.reduce(logs)
    return Pieces(pieces.hashes, logs[:-256], logs[-256:], pieces.longest)


def _scored(words: DataFrame, pieces: Pieces) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for rows, table in _grouped(batch.column(0)):
                score[rows] = Lattice(table, shared.value).forward()[-1] / np.log(10)
            hashes = split_words(batch.column(0)).hashes.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column(1), pa.array(score)], names=["hash", "count", "log10"])

    return words.mapInArrow(run, "hash long, count long, log10 double")


def held_out(doc_id: Column, parts: int = HOLD_OUT) -> Column:
    """Whether a document takes no part in training; one without an id never does."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == 0


_ROWS = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, "
    "rare array<struct<hash:long,n:long>>"
)


def score_texts(docs: DataFrame, vocabulary_file: str, hold_out: int = HOLD_OUT) -> DataFrame:
    """Per row the log10 probability of its text by word counts (`base_score`) and by pieces (`score`)."""
    plain = texts(docs).withColumn("held_out", held_out(F.col("doc_id"), hold_out))
    training = plain.where(~F.col("held_out")).count()
    words = saved(word_counts(plain), "word-counts")
    scored = saved(_scored(words, fit_pieces(words, read_pieces(vocabulary_file))), "word-scores")
    totals = scored.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count_if(F.col("count") > 0).alias("distinct")).first()
    tokens = totals["n"] + training
    size = tokens + SMOOTHING * (totals["distinct"] + (training > 0) + 1)
    frequent = scored.where(F.col("count") * FREQUENT_SHARE >= max(tokens, FREQUENT_SHARE)).orderBy("hash").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([frequent.column(c).to_numpy() for c in frequent.column_names])
    # An end mark follows each text; every other token is a word.
    end = (training + SMOOTHING) / (tokens + 2 * SMOOTHING)
    end_base, end_model, go_on = np.log10([(training + SMOOTHING) / size, end, 1 - end])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, logs = shared.value
        base = np.log10((counts + SMOOTHING) / size)
        for batch in slices(batches):
            words = split_words(batch.column(3), lower=True)
            hashes, n = words.hashes.view(np.int64), words.counts()
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            at = at if len(known) else None
            sums = [per_text(np.where(hit, v[at], 0) if len(known) else np.zeros(len(hashes)), words.first) for v in (base, logs)]
            rest, text = hashes[~hit], words.text_of_word()[~hit]
            order = np.lexsort((rest, text))
            rest, text = rest[order], text[order]
            new = np.flatnonzero(np.concatenate(([True], (rest[1:] != rest[:-1]) | (text[1:] != text[:-1])))) if len(rest) else np.zeros(0, int)
            rare = pa.StructArray.from_arrays([pa.array(rest[new]), pa.array(np.diff(np.append(new, len(rest))))], ["hash", "n"])
            offsets = pa.array(np.searchsorted(text[new], np.arange(len(n) + 1)), pa.int32())
            columns = [
                n + 1,
                per_text(hit, words.first) + (training > 0),
                sums[0] + end_base,
                sums[1] + n * go_on + end_model,
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *map(pa.array, columns), pa.ListArray.from_arrays(offsets, rare)],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare"],
            )

    numbered = plain.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    rows = saved(numbered.mapInArrow(run, _ROWS), "text-scores")
    rare = rows.select("row", F.explode("rare").alias("word")).select("row", "word.hash", "word.n")
    rest = (
        rare.join(scored, "hash")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("known"),
            F.sum(F.col("n") * F.log10((F.col("count") + SMOOTHING) / F.lit(float(size)))).alias("more_base"),
            F.sum(F.col("n") * F.col("log10")).alias("more_model"),
        )
    )
    return rows.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("model") + F.coalesce("more_model", F.lit(0.0))).alias("score"),
    )
