"""Group documents whose sets of 5-word shingles are nearly equal.

1. SuperMinHash gives each set a signature.  Every shingle draws a random order
   of all signature places, so the places share the shingles evenly; a shingle
   stops as soon as none of its further ranks could win a place.
2. Documents with equal sets are collapsed.  The signatures of the rest are cut
   into bands, and equal bands put documents into one bucket.
3. Within buckets, signatures that agree often enough link documents into
   families.  Families are small supersets of the true groups.
4. Within families, the full sets decide.  Links that hold are joined by
   union-find into the final groups.

Buckets and families of any size are compared in full but in blocks: members
are dealt to blocks of bounded size, and one task compares two blocks.  Tasks
return a spanning tree of what they link, never all pairs.

Null and empty texts have no shingles and are linked with nothing.  Rows without
an id are kept and in no group.  Ids should be unique: rows that repeat one may
share a group even if their texts differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import components
from tickerlake.llm.frames import KeyFilter, groups, saved, texts
from tickerlake.llm.words import mix, slices, split_words, windows

SHINGLE = 5
SIMILARITY = 85
PLACES = 64
# Share of pairs just similar enough that may never meet in a bucket.
MISSED = 1e-4
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 1 << 20
STEP = 1 << 16


def band_places(similarity: int) -> int:
    """Most places a band can have (4 at most) so that similar pairs still agree on some whole band."""
    return next(n for n in (4, 3, 2, 1) if n == 1 or (1 - (similarity / 100) ** n) ** (PLACES // n) <= MISSED)


def likely_places(similarity: int) -> float:
    """Equal places that similar pairs have but for one in 100,000: 4.5 standard deviations below the expected number."""
    share = similarity / 100
    return PLACES * share - 4.5 * (PLACES * share * (1 - share)) ** 0.5


def shingle_sets(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within it, and where each text's begin."""
    words = split_words(column, lower=lower)
    hashes, sets = windows(words.hashes, SHINGLE), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(hashes[a : b - SHINGLE + 1]))
        else:
            # With fewer words the whole sequence is the one shingle; its length keeps it apart from longer ones.
            sets.append(windows(words.hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0])
    return np.concatenate([*sets, hashes[:0]]), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def super_min_hash(hashes: np.ndarray, first: np.ndarray, places: int = PLACES) -> np.ndarray:
    """SuperMinHash signatures of sets of hashes: one row of 64-bit values for each set."""
    n = len(first) - 1
    best = np.full(n * places, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(n), np.diff(first))
    for at in range(0, len(hashes), STEP):
        element, text = hashes[at : at + STEP], owner[at : at + STEP]
        order = None
        for rank in range(places):
            draw = mix(element + np.uint64((rank + 1) * 0xD1342543DE82EF95 % 2**64))
            pick = rank + ((draw >> np.uint64(32)) % np.uint64(places - rank)).astype(np.int64)
            row = np.arange(len(element))
            if order is None:
                place = pick
            else:
                place = order[row, pick].astype(np.int64)
                order[row, pick] = order[:, rank]
            value = (np.uint64(rank) << np.uint64(56)) | (mix(draw) >> np.uint64(8))
            np.minimum.at(best, text * places + place, value)
            low, high = text[0], text[-1] + 1
            worst = best[low * places : high * places].reshape(-1, places).max(axis=1)
            going = np.flatnonzero(worst[text - low] >= np.uint64(rank + 1) << np.uint64(56))
            if not len(going):
                break
            if order is None:
                order = np.tile(np.arange(places, dtype=np.uint8), (len(going), 1))
                order[np.arange(len(going)), pick[going]] = 0
            else:
                order = order[going]
            element, text = element[going], text[going]
    return best.reshape(n, places)


_SKETCH = "doc_id long, n_shingles long, set1 long, set2 long, signature binary, bands array<long>"


def sketches(docs: DataFrame, band: int) -> DataFrame:
    """Per row the size of its shingle set, a 128-bit key of the set, its signature and the keys of its bands of `band` places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, band + 1, dtype=np.uint64)) | np.uint64(1)
        bands = np.arange(PLACES // band, dtype=np.uint64)
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column(1))
            signature = super_min_hash(hashes, first)
            keys = mix((mix(signature[:, : len(bands) * band]).reshape(-1, len(bands), band) * factors).sum(axis=2, dtype=np.uint64) + bands)
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64))) for h in (hashes, mix(hashes))]
            sets = [pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums]
            short = mix(signature).astype(np.uint16)
            offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(first)),
                    *sets,
                    pa.array([row.tobytes() for row in short], pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
                ],
                names=[f.split()[0] for f in _SKETCH.split(", ")],
            )

    return texts(docs).mapInArrow(run, _SKETCH)


def in_blocks(members: DataFrame, group: str, blocks) -> DataFrame:
    """Every member once for each pair of blocks that holds its own; `cell` names the pair.

    Any two members of a group meet in some cell, and no cell holds more than two blocks.
    """
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    return (
        members.withColumn("_blocks", blocks.cast("int"))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cell", F.xxhash64(group, F.least("_own", F.col("_other").cast("long")), F.greatest("_own", F.col("_other").cast("long"))))
        .drop("_blocks", "_own", "_other")
    )


def _linked(members: DataFrame, prepare: Callable[[pa.Table], tuple[int, Callable[[int, np.ndarray], np.ndarray]]]) -> DataFrame:
    """Links a-b that span what belongs together in each `cell`.

    `prepare` reads a cell's rows and returns their number and a function that tells which of some rows are like a given one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for table in groups(batches, "cell"):
            ids = table.column("id").to_numpy()
            n, like = prepare(table)
            left, queue = np.arange(n), []
            while len(left):
                if not queue:
                    queue, left = [int(left[0])], left[1:]
                at = queue.pop()
                near = like(at, left) if len(left) else np.zeros(0, bool)
                a += [ids[at]] * int(near.sum())
                b += ids[left[near]].tolist()
                queue += left[near].tolist()
                left = left[~near]
            if len(a) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def _by_signature(similarity: int):
    least = likely_places(similarity)

    def prepare(table: pa.Table):
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, PLACES)
        return len(signature), lambda at, rows: (signature[rows] == signature[at]).sum(axis=1) >= least

    return prepare


def _by_set(similarity: int):
    def prepare(table: pa.Table):
        sizes = table.column("n_shingles").to_numpy()
        held = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint64)
        # Small numbers for the cell's shingles make membership a table lookup.
        values, held = np.unique(held, return_inverse=True)
        first = np.concatenate(([0], np.cumsum(sizes)))
        mark = np.zeros(len(values), bool)

        def like(at: int, rows: np.ndarray) -> np.ndarray:
            out = np.zeros(len(rows), bool)
            fit = np.flatnonzero((100 * sizes[rows] >= similarity * sizes[at]) & (100 * sizes[at] >= similarity * sizes[rows]))
            if not len(fit):
                return out
            own = held[first[at] : first[at + 1]]
            mark[own] = True
            n = sizes[rows[fit]]
            ends = np.cumsum(n)
            common = np.add.reduceat(mark[held[np.arange(ends[-1]) + np.repeat(first[rows[fit]] - ends + n, n)]], ends - n, dtype=np.int64)
            mark[own] = False
            out[fit] = 100 * common >= similarity * (n + sizes[at] - common)
            return out

        return len(sizes), like

    return prepare


def shingle_rows(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Full shingle sets of the documents that `members` names by `id`."""
    wanted = KeyFilter(members, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(wanted(batch.column(0).to_numpy())))
            hashes, first = shingle_sets(batch.column(1))
            sets = [hashes[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.array(sets, pa.binary())], names=["id", "n_shingles", "shingles"]
            )

    return texts(docs).where("doc_id IS NOT NULL").mapInArrow(run, "id long, n_shingles long, shingles binary")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Per row `doc_id`, `n_shingles`, `component_id` and `kept`.

    Two documents are linked if their shingle sets share at least `similarity` percent of their union.
    A component is named by its smallest id; that document alone is kept.
    """
    sketch = saved(sketches(docs, band_places(similarity)), "sketches")
    same = ["n_shingles", "set1", "set2"]
    sets = sketch.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
    sets = saved(sets.agg(F.min(F.struct("doc_id", "signature", "bands")).alias("first")).select(*same, "first.*"), "distinct-sets")

    places = sets.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    buckets = places.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = places.join(buckets, "band").join(sets.select(F.col("doc_id").alias("id"), "signature"), "id")
    cells = in_blocks(members, "band", F.ceil(F.col("size") / BLOCK_ROWS)).select("cell", "id", "signature")
    likely = components(_linked(cells, _by_signature(similarity)))

    family = likely.select(F.col("node").alias("id"), F.col("component").alias("family"))
    family = saved(family.unionAll(family.select(F.col("family").alias("id"), "family").distinct()), "families")
    sizes = (
        family.join(sets.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
        .groupBy("family")
        .agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    )
    full = shingle_rows(docs, family).join(family.join(sizes, "family"), "id")
    links = _linked(in_blocks(full, "family", F.col("blocks")).select("cell", "id", "n_shingles", "shingles"), _by_set(similarity))
    grouped = components(links)
    classes = sets.select(*same, F.col("doc_id").alias("id")).join(grouped.withColumnRenamed("node", "id"), "id", "left")
    named = sketch.select("doc_id", *same).join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id"))
    return named.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of `docs`, unchanged, without those whose group has a document with a smaller id."""
    dropped = near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, docs["doc_id"].cast("long") == dropped["doc_id"], "left_anti")
