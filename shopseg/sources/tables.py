"""Named Parquet tables in a data folder, and a job's working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints and intermediate tables there, so that a
    lost executor never takes the only copy of a stage's output with it.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/shopseg/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing the pipeline behind it), fixes non-deterministic columns such
    as generated ids, and gives later stages a columnar input with
    pushdown.  Cheaper than an RDD checkpoint, which computes its input twice
    unless it is cached.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
