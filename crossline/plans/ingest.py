"""Batch ingest runs: raw feeds into stored, typed tables with their rejects.

Under one table root a run writes:

* ``bars/current/`` -- the versions of the current bar table, kept by trade
  month, with the bad deliveries of each run;
* ``company_info/snapshots/`` -- one parsed snapshot per fetch, and
  ``company_info/rejects/`` -- fetches whose payload is not a JSON object;
* ``universe/`` -- one row per index and clean ticker.

The bar upsert is the same step as a micro-batch of the streaming upsert: the
months a delivery touches are read, merged (greatest valid ``loaded_at``
wins) and replaced, so loading the same deliveries again leaves the table as
it was, and a later run only rewrites the months it brings bars for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossline.operators.ingest import clean_universe, company_info_rejects, parse_company_info
from crossline.sinks.files import write_table
from crossline.streaming.bars import current_table, rejects_table, upsert_batch


def ingest_bars(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """Upsert raw bar deliveries into ``root/current``; returns the current table."""
    upsert_batch(spark, deliveries, root)
    return current_table(spark, root)


def bar_rejects_of(spark: SparkSession, root: str) -> DataFrame:
    """Every bad delivery set aside by the ingest runs under ``root``."""
    return rejects_table(spark, root)


def ingest_company_info(spark: SparkSession, raw_info: DataFrame, root: str) -> DataFrame:
    """Write the parsed snapshots and the rejected fetches; returns the snapshots."""
    root = root.rstrip("/")
    write_table(company_info_rejects(raw_info), f"{root}/rejects")
    write_table(parse_company_info(raw_info), f"{root}/snapshots")
    return spark.read.parquet(f"{root}/snapshots")


def company_info_rejects_of(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/rejects")


def ingest_universe(spark: SparkSession, index_members: DataFrame, path: str) -> DataFrame:
    """Write the cleaned member lists; returns the written table."""
    write_table(clean_universe(index_members), path)
    return spark.read.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it as stored."""
    write_table(df, path)
    return spark.read.parquet(path)
