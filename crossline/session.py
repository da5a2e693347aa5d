"""Spark session defaults and the shared work folder.

The screener's rules are stated in UTC and its plans rely on adaptive query
execution (runtime broadcast of small sides, partition coalescing, skew-join
splitting), so :func:`build_session` turns those on.  Jobs that need scratch
space for checkpoints, staged writes or streaming state use
:func:`work_dir`, which lives under the session's ``spark.checkpoint.dir``:
on a cluster that is a shared folder every executor can reach.  Only a local
run may leave the setting out; it gets a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Rows of one bucket, so that a task's sorts take the same memory however large the table is.
BUCKET_ROWS = 250_000

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A join on (ticker, date) may reuse inputs already hash-partitioned by ticker.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "crossline", master: str | None = None,
                  config: dict[str, str] | None = None) -> SparkSession:
    """A session with the screener's defaults; ``config`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONFIG, **(config or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crossline-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's outputs under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize_by(df, column: str):
    """Like :func:`materialize`, but stored in buckets of ``column``.

    Joins, aggregates and windows that keep the rows of a value together then
    read the copy without another shuffle.  A bucket is read by one task, so a
    larger table gets more of them; for that it is first written as it comes and
    counted.  Only a table can be bucketed; its catalog entry is dropped once the
    DataFrame knows the files.
    """
    spark = df.sparkSession
    rows = materialize(df)
    path = work_dir(spark, "materialized")
    name = f"materialized_{uuid.uuid4().hex}"
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // BUCKET_ROWS))
    (rows.repartition(buckets, column).write.mode("overwrite").option("path", path)
     .bucketBy(buckets, column).sortBy(column).saveAsTable(name))
    stored = spark.table(name)
    stored.schema
    spark.sql(f"drop table {name}")
    return stored


def materialize(df):
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root
    and return a DataFrame reading it.

    Used for intermediates that several branches of one plan consume (as-of
    snapshots, a scan window of current bars, the whole current-bar history):
    they are computed and shuffled once instead of once per branch, and
    lineage is cut, so a lost executor re-reads the written table instead of
    replaying the raw scans and shuffles.  Parquet keeps the copy compressed
    and columnar, so later readers prune columns and get filters pushed into
    the scan -- which an RDD checkpoint of serialized rows would not allow.
    """
    path = work_dir(df.sparkSession, "materialized")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
