"""Small helpers that the corpus operators share: typed columns, saved tables and Arrow results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import new_work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Pass at most `rows` texts at a time between Spark and Python in this session.

    Spark's default of 10,000 suits short rows; with whole texts it takes much of a small executor's memory.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table `documents` in a folder, to be worked on in small batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """The two columns that most operators work on, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows read back from a table in the shared checkpoint folder.

    This ends the lineage: a lost executor costs no recomputation of earlier steps.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal keys in sorted batches, each run whole even where it spans several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        if held and held[-1].column(batch.schema.get_field_index(key))[-1].as_py() != keys[0]:
            whole, held = pa.Table.from_batches(held), []
            yield whole
            del whole
        for start, stop in zip(cuts, cuts[1:]):
            if start:
                whole, held = pa.Table.from_batches(held), []
                yield whole
                del whole
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


class KeyFilter:
    """A bitmap of fixed size that tells tasks which 64-bit keys may be among the given ones.

    It never misses a key.  A full bitmap lets everything through, so an exact join must follow.
    """

    BITS = 1 << 24

    def __init__(self, keys: DataFrame, column: str):
        bit = F.pmod(column, F.lit(self.BITS)) + 1  # Spark numbers bitmap buckets and bits from 1
        parts = (
            keys.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("at"))
            .groupBy("part")
            .agg(F.bitmap_construct_agg("at").alias("bits"))
            .collect()
        )
        bits = np.zeros((self.BITS >> 15, 1 << 12), np.uint8)
        for part in parts:
            bits[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
        self.shared: Broadcast = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    def __getstate__(self):
        return self.shared

    def __setstate__(self, shared: Broadcast):
        self.shared = shared

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = keys % self.BITS
        return (self.shared.value[at >> 3] >> (at & 7)) & 1 > 0
