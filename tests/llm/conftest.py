from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", " \n\t ", "x", "one two three", "Σ ß é 语 🎉", "a" * 50_000, "w " * 30_000, "\x1c \xa0 \x00"]


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, with further columns whose names the operators use themselves."""

    def build(texts, langs=None):
        langs = langs or ["en"] * len(texts)
        rows = [(i, t, lang) for i, (t, lang) in enumerate(zip(texts, langs))]
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        return df.withColumns({name: F.lit(1) for name in ("row", "key", "id", "shard", "spans", "score", "size", "record")})

    return build


@pytest.fixture()
def prose():
    """Made-up prose from a seeded vocabulary of `size` words."""

    def write(seed, n, size=2_000):
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(size)}" for _ in range(n))

    return write
