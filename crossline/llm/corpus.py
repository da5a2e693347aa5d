"""Readers of the corpus tables and tables kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table, stored as one Parquet file or as a folder of part files."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sample_keys(rows: DataFrame, key: str, count: int) -> DataFrame:
    """At most ``count`` distinct keys, the same ones whatever the partitioning.

    Keys are chosen by their hash before anything else is read, so the result
    is small enough to broadcast.  Null keys are never chosen.
    """
    order = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    return rows.select(key).where(F.col(key).isNotNull()).distinct().orderBy(order, key).limit(count)


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows out evenly over all shuffle partitions, before each one becomes many."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


class Scratch:
    """Parquet copies of intermediate tables under the session's checkpoint folder.

    A saved table cuts lineage, so a lost executor re-reads files instead of
    replaying all earlier steps.  :meth:`drop` removes a copy this object made
    once nothing reads it any more; copies that a returned DataFrame still
    reads stay until the checkpoint folder is cleared.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.made = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.made += 1
        path = f"{self.root}/{self.made:04d}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(saved.scratch_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
