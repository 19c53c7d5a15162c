"""Connected components of links between documents, computed as joins and aggregates.

Each step points every document at the smallest id among its neighbours.  Links
stay a distributed table throughout; each step is written to shared storage, so
a lost executor repeats at most one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids joined by links a-b, each with the smallest id of its group, without the groups' own smallest."""
    ids, index = np.unique(np.concatenate((a, b)), return_inverse=True)
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for x, y in zip(index[: len(a)].tolist(), index[len(a) :].tolist()):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    top = np.array([root(i) for i in range(len(ids))], np.int64)
    moved = np.flatnonzero(top != np.arange(len(ids)))
    return ids[moved], ids[top[moved]]


def _thinned(links: DataFrame) -> DataFrame:
    """Links that join the same documents, with the redundant ones of each batch left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = union_find(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links.mapInArrow(run, "a long, b long")


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each document's links by links to its smallest neighbour.

    Both ways, the document's larger neighbours move; one way, its smaller ones and itself do.
    """
    ways = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = ways.groupBy("a").agg(F.min("b").alias("least"))
    if both_ways:
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = ways.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and its `component`, the smallest id reachable over links a-b, for every linked id but the smallest ones."""
    ordered = links.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).where("a > b")
    links, before = saved(_thinned(ordered).distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = saved(_to_smallest(_to_smallest(links, True), False), "links")
