"""Stored tables on shared storage: versioned folders that later sessions find again.

Every write goes to a new version folder. A version counts once it holds a
``_SUCCESS`` file, which is made last, and readers take the newest such version.
A stopped or refused write so leaves the earlier tables as they were, and a plan
may read the table that it replaces. Old versions are kept; remove them by the
storage's own retention rules.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, else the warehouse folder.

    Where the session has no checkpoint folder yet, one below it is set.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return base


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared work folder, unique to this run."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def home(spark: SparkSession, purpose: str, input_dir: str) -> str:
    """The folder of what ``purpose`` stores for ``input_dir``: the same in every session."""
    return f"{shared_work_dir(spark)}/gridmart/{purpose}-{hashlib.sha256(input_dir.rstrip('/').encode()).hexdigest()[:12]}"


def file_of(spark: SparkSession, path: str):
    """The path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def input_stamp(spark: SparkSession, path: str, *settings) -> str:
    """A short text that changes when the table at ``path`` is replaced or a setting differs.

    A table is known by the names, sizes and times of its files, or of the partition folders at its top.
    """
    fs, file = file_of(spark, path)
    known = [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(file)]
    return hashlib.sha256(repr((sorted(known), settings)).encode()).hexdigest()[:12]


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, file = file_of(spark, path)
    return fs.getFileStatus(file).isDirectory()


def new_version(folder: str, stamp: str = "") -> str:
    """A version folder that doesn't exist yet; later ones sort after earlier ones."""
    return f"{folder.rstrip('/')}/v{time.time_ns():020d}-{stamp or uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, folder: str, stamp: str | None = None) -> str | None:
    """The newest complete version, of the given stamp if any, or None."""
    fs, top = file_of(spark, folder)
    if not fs.exists(top):
        return None
    for name in sorted((s.getPath().getName() for s in fs.listStatus(top)), reverse=True):
        version = f"{folder.rstrip('/')}/{name}"
        if name.startswith("v") and (stamp is None or name.endswith(f"-{stamp}")) and fs.exists(file_of(spark, f"{version}/_SUCCESS")[1]):
            return version
    return None


def publish(spark: SparkSession, version: str) -> None:
    """Mark a version complete: from now on readers take it."""
    fs, mark = file_of(spark, f"{version}/_SUCCESS")
    fs.create(mark, True).close()


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def replace_table(df: DataFrame, root: str, layer: str, name: str,
                  partition_by: list[str] | None = None, sort_by: list[str] | None = None, placed: bool = False) -> DataFrame:
    """Idempotent full refresh of ``layer.name`` under ``root``; returns the table as read back.

    Rows sorted by ``sort_by`` inside each partition value let readers skip most of a file.
    ``placed``: the rows already lie together by partition value and aren't dealt anew.
    """
    if partition_by and not placed:
        # Cluster rows by partition value so each task writes few files; adaptive
        # execution splits a large partition value over several tasks and merges
        # small ones, with no sampling pass over the input.
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.option("compression", "zstd")
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    writer.parquet(new_version(table_path(root, layer, name)))
    return read_table(df.sparkSession, root, layer, name, df.schema)


def has_table(spark: SparkSession, root: str, layer: str, name: str) -> bool:
    return latest_version(spark, table_path(root, layer, name)) is not None


def read_table(spark: SparkSession, root: str, layer: str, name: str, schema=None) -> DataFrame:
    """Read a stored table; with ``schema`` the columns come back in that order and type."""
    path = latest_version(spark, table_path(root, layer, name))
    if path is None:
        raise FileNotFoundError(f"no stored table {layer}.{name} under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df
