"""Deal records to shards by seeded hashes, then shuffle each shard through memory-sized buckets.

Pass one scatters every record to a shard and, within it, to a bucket small
enough for one task's memory.  Pass two shuffles each bucket (Spark's `shuffle`
is a seeded Fisher-Yates) and numbers its records after those of the buckets
before it.  Both passes are DataFrame operations.

The shard is the one whose seeded hash with the document id is greatest, so a
further shard only ever takes records and never moves one between old shards.
Null text has size 1 and the checksum of an empty text.  Records without an id
hash like one shared id.  Records that are equal throughout are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved

SHARDS = 16
SEED = 17
BUCKET_BYTES = 64 << 20
BUCKET_ROWS = 200_000
# Tasks that shuffle slots; another number gives another order.
SLOT_TASKS = 64


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard, from 0 to shards - 1, that wins the key's seeded hashes."""
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(i)).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shuffled_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Every record as the struct `record`, with its `size`, `text_crc32`, `shard`, `slot` and `grown_shard`.

    `slot` numbers a shard's records from 0 without gaps, in shuffled order.
    `grown_shard` is the shard with one more shard in use.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    key = F.col("record.doc_id")
    total = sized.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // (shards * bucket_bytes)), -(-total["rows"] // (shards * bucket_rows)))
    dealt = sized.withColumns(
        {
            "shard": shard_of(key, shards, seed),
            "grown_shard": shard_of(key, shards + 1, seed),
            "bucket": F.pmod(F.xxhash64(key, "text_crc32", F.lit(seed + 1)), F.lit(buckets)).cast("int"),
        }
    )
    order = F.struct(key.alias("doc_id"), "text_crc32", "size", "grown_shard", "record")
    held = dealt.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list(order)).alias("rows"))
    placed = held.join(shuffled_slots(dealt, seed), ["shard", "bucket"]).select(
        "shard", F.explode(F.arrays_zip("rows", "slots")).alias("at")
    )
    return placed.select("at.rows.record", "at.rows.size", "at.rows.text_crc32", "shard", F.col("at.slots").alias("slot"), "at.rows.grown_shard")


def shuffled_slots(dealt: DataFrame, seed: int) -> DataFrame:
    """(shard, bucket, slots): for each bucket the slots of its records, in random order."""
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    slots = (
        sizes.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .repartition(SLOT_TASKS, "shard", "bucket")
        .sortWithinPartitions("shard", "bucket")
        .select("shard", "bucket", F.shuffle(F.sequence("start", F.col("start") + F.col("n") - 1), seed).alias("slots"))
    )
    return saved(slots, "shuffled-slots")


def write_shards(docs: DataFrame, path: str, **options: int) -> None:
    """Write the shuffled records as Parquet, one folder per shard, each file in slot order."""
    placed = shuffled_shards(docs, **options)
    placed.select("record.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot")).repartitionByRange(
        "_shard", "_slot"
    ).sortWithinPartitions("_shard", "_slot").write.partitionBy("_shard").parquet(path)


def placements(placed: DataFrame) -> DataFrame:
    """Where each document went: the columns that prove the deal without its texts."""
    return placed.select(
        F.col("record.doc_id").cast("long").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
