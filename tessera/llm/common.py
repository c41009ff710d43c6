"""Helpers the operators share: stored intermediate tables and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

#: A stored table of at most this many rows may be broadcast (a few dozen bytes a row).
BROADCAST_ROWS = 500_000


class Stages:
    """Tables one run stores under the shared checkpoint folder.

    A stored table cuts the lineage: a lost executor costs the tasks it ran,
    not the steps before them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run stored and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(stored: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored table if it has few enough rows.

    A larger table is left to a shuffle join, whose skewed partitions adaptive
    execution splits.
    """
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored
