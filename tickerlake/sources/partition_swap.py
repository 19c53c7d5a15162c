"""Replace whole partitions of a table so that a stop at any point loses nothing.

The new partitions are written in full beside the old ones, in a hidden folder
of the table.  One rename declares them ready.  Then, partition by partition,
the old folder moves aside and the new one takes its place.  Whatever stops the
job, every partition exists in one of the two places, and the next writer
finishes a declared replacement before it reads the table.

There must be one writer at a time.  A reader that lists the table during a
replacement can miss a partition that is just changing places, so readers that
run alongside a load should retry.  Folder renames must be atomic, as they are
in HDFS and local file systems.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import fs_path, remove_own_path

READY, OLD, DONE = "_ready-", "_replaced-", "_finished-"


def _children(fs, folder, prefix: str = "") -> list:
    return sorted((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith(prefix)), key=str)


def _partitions(fs, folder, depth: int) -> list:
    """Partition folders (name=value, `depth` levels deep) under a folder."""
    found = [folder]
    for _ in range(depth):
        found = [child for parent in found for child in _children(fs, parent) if "=" in child.getName()]
    return found


def _move(fs, source, target) -> None:
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def finish_replacement(spark: SparkSession, path: str, depth: int) -> None:
    """Put every partition that an earlier writer declared ready in its place.

    Replaced partitions and emptied folders of that writer stay, hidden, for an operator to remove.
    """
    fs, root = fs_path(spark, path)
    if not fs.exists(root):
        return
    for ready in _children(fs, root, READY):
        _take_places(spark, path, ready.getName()[len(READY) :], depth)


def _take_places(spark: SparkSession, path: str, run: str, depth: int) -> None:
    fs, ready = fs_path(spark, f"{path}/{READY}{run}")
    for new in _partitions(fs, ready, depth):
        place = "/".join(new.toString().split("/")[-depth:])
        _, current = fs_path(spark, f"{path}/{place}")
        if fs.exists(current):
            _move(fs, current, fs_path(spark, f"{path}/{OLD}{run}/{place}")[1])
        _move(fs, new, current)
    _move(fs, ready, fs_path(spark, f"{path}/{DONE}{run}")[1])


def replace_partitions(
    rows: DataFrame, path: str, columns: list[str], *, format: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Replace the partitions that `rows` touch by exactly these rows.

    Call finish_replacement before reading what `rows` are merged with.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    path = path.rstrip("/")
    rows.write.partitionBy(*columns).format(format).options(**(options or {})).save(f"{path}/_writing-{run}")
    fs, written = fs_path(spark, f"{path}/_writing-{run}")
    _move(fs, written, fs_path(spark, f"{path}/{READY}{run}")[1])
    _take_places(spark, path, run, len(columns))
    remove_own_path(spark, f"{path}/{OLD}{run}")
    remove_own_path(spark, f"{path}/{DONE}{run}")
