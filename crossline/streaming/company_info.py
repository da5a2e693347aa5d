"""Streaming maintenance of the latest parsed company snapshot per ticker.

Each micro-batch parses its fetches (payloads never cross a shuffle), sets
invalid payloads aside, and merges the valid snapshots into the latest-per-
ticker table: the greatest ``fetched_at`` wins whatever the arrival order.
The table holds one row per ticker, so each batch writes it as a new version; a
repeated batch merges the same snapshots again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossline.operators.ingest import company_info_rejects, parse_company_info
from crossline.operators.snapshots import AS_OF_COLUMNS, latest_snapshot
from crossline.sources.tables import COMPANY_INFO
from crossline.streaming.bars import stream_reader
from crossline.streaming.store import VersionedTable

LATEST = ("ticker string, fetched_at timestamp, short_name string, "
          "market_cap bigint, current_price double")
REJECTS = "ticker string, fetched_at timestamp, reason string, payload_length int"


def merge_batch(spark: SparkSession, batch: DataFrame, root: str) -> None:
    store = VersionedTable(spark, root)
    number = store.number()
    content = store.content(number)
    parsed = store.read(content.get("latest", []), LATEST).unionByName(parse_company_info(batch).select(*AS_OF_COLUMNS))
    store.commit({"latest": [store.write(latest_snapshot(parsed))],
                  "rejects": [*content.get("rejects", []), store.write(company_info_rejects(batch))]}, after=number)


def start_latest_company_info(spark: SparkSession, source: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = stream_reader(spark, COMPANY_INFO, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, root)

    writer = reader.parquet(source).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_company_info(spark: SparkSession, root: str) -> DataFrame:
    store = VersionedTable(spark, root)
    return store.read(store.content().get("latest", []), LATEST).select(*AS_OF_COLUMNS)


def rejected_company_info(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch set aside so far, once."""
    store = VersionedTable(spark, root)
    return store.read(store.content().get("rejects", []), REJECTS).distinct()
