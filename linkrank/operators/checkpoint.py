"""Cutting lineage in shared storage.

Iterative jobs checkpoint their state into the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is a shared file system, so a
lost executor never forces a recompute from the first step.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    Raises if none is configured: a machine-local default would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder on shared storage"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` into the checkpoint folder and continue from the copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one job run."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


class WorkFolder:
    """Compressed copies of a job's intermediate tables, in a fresh folder under the checkpoint folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)
        self.copies = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` into the folder and continue from the copy."""
        self.copies += 1
        target = f"{self.path}/{self.copies}"
        df.write.option("compression", "zstd").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def remove(self, copy: int | None = None) -> None:
        """Delete one copy, numbered from 1, or the whole folder once nothing reads from it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path if copy is None else f"{self.path}/{copy}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes what a query has shuffled when the query ends, not when its DataFrame is collected.

    For jobs of many rounds that save each round: they never read an earlier shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
