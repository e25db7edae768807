"""Atomic replacement of a table's contents.

A table is a folder holding immutable snapshot folders and a commit log::

    <table>/_staging/<id>/     an attempt in progress, in a folder of its own
    <table>/snapshots/<v>/     complete snapshots, published by one rename
    <table>/_commits/<v>       one empty marker file per published snapshot

Readers resolve the latest commit record and read only that snapshot, so
they see either the old contents or the new ones, never a partial write.
A job stopped at any point can simply be run again: its unfinished attempt,
or a snapshot without a commit record, is never read.  The rename is atomic on HDFS and local file systems.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def partition_values(spark: SparkSession, path: str, column: str) -> list[str | None]:
    """Values of a partition column, read from the folder names under ``path``.

    A listing of the file system, not a Spark job; the default partition
    (a null value) comes back as None.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    prefix = f"{column}="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            value = name[len(prefix):]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
    return out


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The newest committed snapshot of ``table``, or None before the first.

    Versions begin with their number, so the newest is the largest name.
    """
    fs, p = _fs(spark, f"{table}/_commits")
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    names = [n for n in names if not n.startswith((".", "_"))]
    return max(names) if names else None


def read_current(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """Read the latest committed snapshot of ``table``."""
    v = latest_version(spark, table)
    if v is None:
        raise FileNotFoundError(f"table {table} has no committed snapshot")
    return spark.read.format(fmt).load(f"{table}/snapshots/{v}")


def replace_table(df: DataFrame, table: str, fmt: str = "parquet", **options) -> str:
    """Replace the contents of ``table`` with ``df`` atomically; returns the version.

    The data is written to the staging folder, published with one rename and
    only then recorded by creating its commit marker.
    """
    spark = df.sparkSession
    attempt = uuid.uuid4().hex[:12]
    staging = f"{table}/_staging/{attempt}"
    df.write.mode("overwrite").format(fmt).options(**options).save(staging)
    latest = latest_version(spark, table)
    version = f"{int(latest.split('-')[0]) + 1 if latest else 1:020d}-{attempt}"
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, f"{table}/snapshots/{version}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish snapshot {version} of {table}")
    _, marker = _fs(spark, f"{table}/_commits/{version}")
    fs.create(marker, False).close()
    return version
