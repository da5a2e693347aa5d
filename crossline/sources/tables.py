"""Declared schemas of the raw input tables and their readers.

Tables are read with an explicit schema, never inferred, so a changed file
fails loudly instead of silently re-typing a column.  Parquet column pruning
and predicate pushdown apply to everything read here: callers select and filter
after the read and Catalyst moves both into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("exchange_code", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

COMPANY_INFO = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

INDEX_MEMBERS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("suffix", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("index_code", T.StringType()),
])

SUBSCRIBERS = T.StructType([
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("subscribed_at", T.TimestampType()),
])

INDEX_CHANGES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("added", T.BooleanType()),
])

CORPORATE_ACTIONS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("shares_before", T.LongType()),
    T.StructField("shares_after", T.LongType()),
    T.StructField("announced_at", T.TimestampType()),
])

SUBSCRIPTION_CHANGES = T.StructType([
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("active", T.BooleanType()),
])

EXCHANGES = T.StructType([
    T.StructField("exchange_code", T.StringType()),
    T.StructField("suffix", T.StringType()),
    T.StructField("exchange_name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("utc_offset_minutes", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("holidays", T.ArrayType(T.DateType())),
])

SCHEMAS = {
    "daily_bars": DAILY_BARS,
    "company_info": COMPANY_INFO,
    "index_members": INDEX_MEMBERS,
    "index_changes": INDEX_CHANGES,
    "corporate_actions": CORPORATE_ACTIONS,
    "subscribers": SUBSCRIBERS,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    "exchanges": EXCHANGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """A table's path for a file stream, whether it is one file or a folder of part files.

    Spark streams from a plain path only if it is a folder, so the path is given
    as a pattern that matches just the table.
    """
    return os.path.join(tables_dir, f"[{name[0]}]{name[1:]}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The raw tables of one directory, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def daily_bars(self) -> DataFrame:
        return self._read("daily_bars")

    @property
    def company_info(self) -> DataFrame:
        return self._read("company_info")

    @property
    def index_members(self) -> DataFrame:
        return self._read("index_members")

    @property
    def index_changes(self) -> DataFrame:
        return self._read("index_changes")

    @property
    def subscribers(self) -> DataFrame:
        return self._read("subscribers")

    @property
    def exchanges(self) -> DataFrame:
        return self._read("exchanges")

    @property
    def corporate_actions(self) -> DataFrame:
        return self._read("corporate_actions")

    @property
    def subscription_changes(self) -> DataFrame:
        return self._read("subscription_changes")
