"""Remove passages that stand earlier in the corpus, with automata of recurring phrases.

A passage is a window of 20 consecutive words.  Equal windows agree on which of
their 6-word phrases has the smallest hash, so a window can only recur if that
phrase does.

1. One scan counts the phrases chosen by some window; those seen twice are
   confirmed as recurring.
2. Documents are dealt to shards of bounded size.  Each shard compiles an
   Aho-Corasick automaton of the recurring phrases seen in it and streams its
   documents through, which locates every occurrence.
3. Windows around the occurrences are compared by 64-bit hashes: first within
   the shard, so that a passage in very many documents leaves each shard once,
   then across shards.
4. Words covered by a window that also starts earlier are removed.

"Earlier" means a smaller document id, or an earlier start in the same document.
Null text counts as empty.  Rows without an id are kept whole and are earlier
than nothing.  Rows repeated in full all get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import KeyFilter, groups, saved
from tickerlake.llm.words import Words, chosen_positions, mix, slices, split_words, windows

PASSAGE = 20
PHRASE = 6
CODE_BITS = 10
SHARD_BYTES = 6 << 20


def phrase_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A 10-bit code for each word, and for each position the codes of its 6-word phrase packed into one number."""
    codes = (words.hashes >> np.uint64(64 - CODE_BITS)).astype(np.int64)
    keys = np.zeros(max(len(codes) - PHRASE + 1, 0), np.int64)
    for i in range(PHRASE):
        keys = (keys << CODE_BITS) | codes[i : i + len(keys)]
    return codes, keys


def chosen_phrases(words: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window within a text, and the position of the phrase with the smallest hash in it."""
    return chosen_positions(mix(keys.view(np.uint64)), words.first, PASSAGE, PHRASE)


def recurring_phrases(docs: DataFrame) -> DataFrame:
    """`phrase` and `shard` for every phrase chosen at two or more places, once for each shard that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1))
            _, keys = phrase_keys(words)
            places = np.unique(chosen_phrases(words, keys)[1])
            shard = batch.column(0).to_numpy()[words.text_of_word()[places]]
            pairs = np.stack([keys[places], shard.astype(np.int64)])
            order = np.lexsort(pairs)
            pairs = pairs[:, order]
            new = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))) if len(order) else order
            n = np.diff(np.append(new, len(order)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*pairs[:, new], n)], names=["phrase", "shard", "n"])

    found = docs.select("shard", "text").mapInArrow(run, "phrase long, shard long, n long")
    counted = found.groupBy("phrase").agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards"))
    return counted.where("n > 1").select("phrase", F.explode(F.col("shards").cast("array<int>")).alias("shard"))


def automaton(phrases: np.ndarray) -> ahocorasick.Automaton:
    """An automaton over word codes that accepts the given phrases."""
    out = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    shifts = np.arange(PHRASE - 1, -1, -1) * CODE_BITS
    for codes in ((phrases[:, None] >> shifts) & ((1 << CODE_BITS) - 1)).tolist():
        out.add_word(tuple(codes), 1)
    out.make_automaton()
    return out


_WINDOWS = "phrase long, doc_id long, key long, start int, repeated int, hashes binary"


def _windows_of_shard(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Runs of windows with recurring phrases in one shard, whose phrases come before its documents."""
    known = table.column("phrase").drop_null().to_numpy()
    if not len(known):
        return
    machine = automaton(known)
    rows = table.slice(len(known)).select(["doc_id", "key", "text"])
    found, before = [], None
    for batch in slices(iter(rows.to_batches())):
        keys = batch.column(1).to_numpy()
        new = np.append(True, keys[1:] != keys[:-1]) if before is None else np.diff(keys, prepend=before) != 0
        batch, before = batch.filter(pa.array(new)), keys[-1]
        words = split_words(batch.column(2))
        codes, phrase = phrase_keys(words)
        hit = np.zeros(len(codes) + 1, bool)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= PASSAGE:
                hit[[a + end - PHRASE + 1 for end, _ in machine.iter(tuple(codes[a:b].tolist()))]] = True
        at, place = chosen_phrases(words, phrase)
        at, place = at[hit[place]], place[hit[place]]
        text = words.text_of_word()[at]
        ids = [batch.column(i).to_numpy()[text] for i in (0, 1)]
        found.append((phrase[place], *ids, at - words.first[text], place - at, windows(words.hashes, PASSAGE)[at]))
    phrase, doc_id, key, start, offset, hashes = map(np.concatenate, zip(*found))
    if not len(phrase):
        return
    _, earliest = np.unique(hashes, return_index=True)
    first = np.zeros(len(hashes), bool)
    first[earliest] = True
    # Neighbouring windows with the same phrase at the same place form a run.
    place = start + offset
    same = (phrase[1:] == phrase[:-1]) & (key[1:] == key[:-1]) & (place[1:] == place[:-1]) & (start[1:] == start[:-1] + 1)
    runs = np.flatnonzero(np.append(True, ~same))
    bit = start - np.repeat(start[runs], np.diff(np.append(runs, len(start))))
    repeated = np.add.reduceat(np.where(first, 0, 1 << bit), runs)
    kept = np.concatenate(([0], np.cumsum(np.add.reduceat(first, runs, dtype=np.int64)))) * 8
    packed = pa.BinaryArray.from_buffers(
        pa.binary(), len(runs), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(hashes[first].tobytes())]
    )
    columns = [phrase[runs], doc_id[runs], key[runs], start[runs].astype(np.int32), repeated.astype(np.int32)]
    yield from pa.table([*map(pa.array, columns), packed], names=[f.split()[0] for f in _WINDOWS.split(", ")]).to_batches(10_000)


def _located(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Runs of windows that share a recurring phrase.

    Bits of `repeated` mark the windows that stand earlier in the same shard; `hashes` has the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "shard"):
            yield from _windows_of_shard(table)
            # Only one shard is in memory at a time.
            del table

    rows = docs.select("shard", F.lit(None).cast("long").alias("phrase"), "doc_id", "key", "text")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("doc_id", "long"), ("key", "long"), ("text", "string"))]
    both = phrases.select("shard", "phrase", *none).unionAll(rows)
    # Phrases come first in their shard, then documents by id.
    return both.repartition("shard").sortWithinPartitions("shard", F.col("phrase").isNull(), "doc_id", "key").mapInArrow(run, _WINDOWS)


def _repeated_starts(located: DataFrame) -> DataFrame:
    """Per document `key` the starts of its windows that also start earlier in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase, seen = None, set()
        for batch in batches:
            keys, starts = [], []
            columns = (batch.column(i).to_pylist() for i in (0, 2, 3, 4, 5))
            for own, key, start, repeated, hashes in zip(*columns):
                if own != phrase:
                    phrase, seen = own, set()
                bit, gone = 0, []
                for i in range(0, len(hashes), 8):
                    while repeated >> bit & 1:
                        gone.append(start + bit)
                        bit += 1
                    window = hashes[i : i + 8]
                    if window in seen:
                        gone.append(start + bit)
                    else:
                        seen.add(window)
                    bit += 1
                while repeated >> bit:
                    gone.append(start + bit)
                    bit += 1
                if gone:
                    keys.append(key)
                    starts.append(gone)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.list_(pa.int32()))], names=["key", "starts"])

    # Runs without open windows need no other rows, so a phrase found very often does not gather in one task.
    meeting = F.when(F.length("hashes") > 0, F.col("phrase")).otherwise(F.xxhash64("key", "start"))
    ordered = located.repartition(meeting).sortWithinPartitions("phrase", "doc_id", "start")
    return ordered.mapInArrow(run, "key long, starts array<int>").groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    at = np.concatenate(([0], np.cumsum(sizes)))
    take = np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)
    data = words.data[np.minimum(take, max(len(words.data) - 1, 0))]
    data[at[1:] - 1] = 32
    first = at[np.concatenate(([0], np.cumsum(keep)))[words.first]]
    full = np.diff(first) > 0
    # The space after each text's last word goes.
    data = np.delete(data, first[1:][full] - 1)
    offsets = first - np.concatenate(([0], np.cumsum(full)))
    return pa.StringArray.from_buffers(len(full), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


_CLEANED = "doc_id long, n_words long, n_removed long, text string"


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column(1))
        edges = np.zeros(len(words.hashes) + PASSAGE + 1, np.int64)
        starts = batch.column(2)
        own = np.repeat(words.first[:-1], starts.value_lengths().fill_null(0).to_numpy())
        begin = starts.flatten().to_numpy() + own
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + PASSAGE, -1)
        keep = np.cumsum(edges[: len(words.hashes)]) == 0
        kept = np.diff(np.concatenate(([0], np.cumsum(keep)))[words.first])
        columns = [batch.column(0), pa.array(words.counts()), pa.array(words.counts() - kept), _joined(words, keep)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row `doc_id`, its number of words, how many were removed, and `text` with the kept words joined by spaces."""
    text = F.col("text").cast("string")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("key"))
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    dealt = plain.where("doc_id IS NOT NULL").withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    repeated = saved(_repeated_starts(_located(dealt, recurring_phrases(dealt))), "repeated-passages")
    wanted = KeyFilter(repeated, "key")

    def picked(likely: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(wanted(batch.column(2).to_numpy()) == likely))

        return plain.mapInArrow(run, plain.schema)

    # Only texts that may lose words are shuffled to meet their windows.
    touched = picked(True).join(repeated, "key", "left").select("doc_id", "text", "starts")
    whole = picked(False).select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
    return touched.mapInArrow(_cleaned, _CLEANED).unionAll(whole.mapInArrow(_cleaned, _CLEANED))


def passage_digests(cleaned: DataFrame) -> DataFrame:
    """Per document its word counts and the SHA-256 digest of the kept words."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
