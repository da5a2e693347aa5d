"""Folder conventions and completion checks on any Hadoop-compatible file system."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def day_dir(root: str, day: dt.date) -> str:
    """Folder of one run date under ``root``: ``root/report_date=yyyy-MM-dd``."""
    return f"{root.rstrip('/')}/report_date={day.isoformat()}"


def fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target`` in one step, replacing the file of that name."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(source).toUri(), spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(path(source), path(target), options)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")
