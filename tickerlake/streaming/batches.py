"""How much a micro-batch takes in, how the work on it is planned, and where a stream keeps its state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES = 1 << 30
ADAPTIVE = "spark.sql.adaptive.enabled"
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def limit_batches(reader: DataStreamReader, files_per_batch: int | None = None) -> DataStreamReader:
    """Let a micro-batch take `files_per_batch` files, or as many as `BATCH_BYTES` hold if none is given.

    Every micro-batch reads and writes all partitions of the stream's state, or
    all months of a store that it changes, so the time of a stream should not
    depend on how many files its input came in.
    """
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", int(files_per_batch))


@contextmanager
def planned_by_size(session: SparkSession) -> Iterator[None]:
    """Plan the queries on a micro-batch adaptively, so that small shuffles get few partitions.

    Spark turns this off in a stream's own session, because the partitions of
    the state must stay as they are.  Queries inside foreachBatch hold no state.
    """
    before = session.conf.get(ADAPTIVE)
    session.conf.set(ADAPTIVE, "true")
    try:
        yield
    finally:
        session.conf.set(ADAPTIVE, before)


@contextmanager
def state_on_disk(session: SparkSession) -> Iterator[None]:
    """Let streams started inside keep their state on the executors' disks, in a fixed amount of memory.

    Spark's default store holds every key in memory, twice while a micro-batch
    runs, so a key per request ever seen outgrows the executors.  A stream takes
    its settings when it starts; those that the session has already are kept,
    and a stream that resumes keeps the store it began with.
    """
    added = {key: value for key, value in STATE_ON_DISK.items() if session.conf.get(key, None) is None}
    for key, value in added.items():
        session.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            session.conf.unset(key)
