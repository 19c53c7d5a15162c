"""Session-level helpers: the shared work folder and file-system housekeeping.

Intermediate tables (validated batches, staging for upserts) go under the
folder the cluster names in `spark.checkpoint.dir`, which every executor can
reach; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: callers on a cluster must name shared
    storage rather than fall back to a local temporary folder.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickerlake-{purpose}-{uuid.uuid4().hex}"


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path in it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hadoop_path = fs_path(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


# Session settings suggested for large clusters; apply them when building the
# session (the state store provider must be set before a stream first starts).
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
