"""Committed, versioned tables in a shared folder.

A stored table lives at ``<root>/<name>/``.  Every write goes to a fresh
version folder; the version becomes visible only when an empty commit
marker naming it is created afterwards.  Readers take the newest committed
version, so a failed or half-finished write is never read, and a refresh
replaces a table atomically without touching the previous version.
Paths go through Hadoop's FileSystem API, so the root may be any shared
file system the cluster can reach.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _jpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (creation is atomic on shared file systems)."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def input_state(spark: SparkSession, folder: str) -> str:
    """Names, sizes and modification times of all files below ``folder``, as text."""
    fs, p = _fs(spark, folder)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


class TableStore:
    """Named tables under one root, each committed as a whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/{COMMITS}"

    def current_version(self, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        versions = list_names(self.spark, self._commits(name))
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> DataFrame:
        """Write a new version of ``name`` and commit it; returns the stored table.

        ``cluster_by`` range-partitions and sorts rows on the given columns
        (a key, then time), so a key's rows sit together in few sorted files
        while one very large key still spreads over several files.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        # Mostly doubles, which the default codec hardly shortens.
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        touch(self.spark, f"{self._commits(name)}/{version}")
        return self.spark.read.parquet(path)

    def build(self, name: str, make, refresh: bool = False, **write_options) -> tuple[DataFrame, str]:
        """The stored table, written from ``make()`` only if absent or refreshed.

        Returns the table and the action taken: 'written' or 'reused'.
        """
        if not refresh and self.has(name):
            return self.read(name), "reused"
        return self.write(name, make(), **write_options), "written"
