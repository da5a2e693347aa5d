"""Streaming upsert of the current bar table, and streaming cross alerts.

The bar feed is read as a file stream with the declared schema.  Each
micro-batch sets its invalid rows aside and merges its valid rows into the
current table.  That table is kept by trade month: only the months the batch
touches are read, merged (greatest ``loaded_at`` wins, repeats collapse) and
replaced.  A late or revised bar always lands in the month of its session, so a
key never moves between months.

The alert job adds a step: crosses are recomputed for the exchanges the batch
touched -- a new session changes its exchange's calendar and so every listing
on it -- and the alert set of those listings is replaced.  An exchange that
loses a bar to another one is touched as well.  Alerts emitted and withdrawn
are kept per batch.  The final alert set equals the batch cross history
whatever the arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.operators.alignment import home_exchange
from crossline.operators.history import History
from crossline.operators.ingest import BAR_COLUMNS, BAR_KEY, bar_rejects, current_bars
from crossline.session import materialize
from crossline.sources.tables import DAILY_BARS
from crossline.streaming.store import VersionedTable

MONTH = "trade_month"
#: Files of a month, so that many writing tasks don't leave many small files.
FILES_PER_MONTH = 8
REJECTS = "ticker string, trade_date date, loaded_at timestamp, reason string"
ALERTS = "ticker string, cross_date date"
CHANGES = f"{ALERTS}, change string"
HOMES = "ticker string, exchange_code string"


def stream_reader(spark: SparkSession, schema, max_files_per_trigger: int | None = None):
    """File stream reader with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def read_bar_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_reader(spark, DAILY_BARS, max_files_per_trigger).parquet(source)


def bar_store_of(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/current")


def _stored_bars(store: VersionedTable, content: dict) -> DataFrame:
    return store.read(list(content.get("months", {}).values()), DAILY_BARS).select(*BAR_COLUMNS)


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored current bars, or None before the first load."""
    store = bar_store_of(spark, root)
    content = store.content()
    return _stored_bars(store, content) if content else None


def upsert_batch(spark: SparkSession, batch: DataFrame, root: str) -> int:
    """Merge deliveries into the current table under ``root``; returns its new version.

    Loading the same deliveries again changes nothing.
    """
    store = bar_store_of(spark, root)
    number = store.number()
    content = store.content(number)
    months = content.get("months", {})
    month = F.trunc("trade_date", "month")
    # An empty table has no months to merge with, so the batch isn't searched for them.
    touched = [str(row[0]) for row in batch.select(month).distinct().collect()] if months else []
    stored = store.read([months[m] for m in touched if m in months], DAILY_BARS)
    merged = current_bars(stored.select(*BAR_COLUMNS).unionByName(batch.select(*BAR_COLUMNS)), cluster_by_ticker=False)
    part = F.pmod(F.xxhash64("ticker"), F.lit(FILES_PER_MONTH))
    written = store.write(merged.withColumn(MONTH, month).repartition(MONTH, part), MONTH)
    rejects = store.write(bar_rejects(batch))
    return store.commit({"months": months | store.partitions(written),
                         "rejects": [*content.get("rejects", []), rejects]}, after=number)


def start_bar_upsert(spark: SparkSession, source: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming upsert of ``source`` into ``root``; returns the query."""

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, root)

    writer = (read_bar_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rejects_table(spark: SparkSession, root: str) -> DataFrame:
    """Every bad delivery set aside so far, once."""
    store = bar_store_of(spark, root)
    return store.read(store.content().get("rejects", []), REJECTS).distinct()


# ---------------------------------------------------------------------- alerts

def _alert_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/alerts")


def refresh_alerts(spark: SparkSession, batch: DataFrame, root: str, factor: str) -> None:
    """Upsert the batch, recompute crosses of the touched exchanges, replace their alerts.

    The alert version says which bar version it was made from, so a repeated
    batch still sees the bars as they were before its first attempt.
    """
    bar_store, store = bar_store_of(spark, root), _alert_store(spark, root)
    number = store.number()
    content = store.content(number)
    earlier_homes = store.read(content.get("homes", []), HOMES)
    previous = store.read(content.get("alerts", []), ALERTS)

    bars_version = upsert_batch(spark, batch, root)
    bars = _stored_bars(bar_store, bar_store.content(bars_version)).select("ticker", "trade_date", "close", "exchange_code")
    homes_written = store.write(home_exchange(bars).select("ticker", "exchange_code"))
    homes = store.read([homes_written], HOMES)

    # Before the first alerts every exchange is new, so the stored bars are read as they are.
    needed, listed, affected = bars, homes.select("ticker"), homes.select("ticker")
    if number:
        earlier_bars = _stored_bars(bar_store, bar_store.content(content["bars_version"]))
        # Reading a batch reads all its columns, so the few that are needed here are kept.
        arrived = materialize(batch.select(*BAR_KEY, "exchange_code").distinct())
        tickers = arrived.select("ticker").distinct()
        touched = (arrived.select("exchange_code")
                   .unionByName(earlier_bars.join(arrived, list(BAR_KEY), "left_semi").select("exchange_code"))
                   .unionByName(earlier_homes.unionByName(homes).join(tickers, "ticker", "left_semi").select("exchange_code"))
                   .distinct())
        codes = [row.exchange_code for row in touched.collect()]      # at most all venues
        on_touched = F.coalesce(F.col("exchange_code").isin(codes), F.lit(False))
        listed = homes.where(on_touched).select("ticker")
        affected = listed.unionByName(earlier_homes.where(on_touched).select("ticker")).distinct()
        elsewhere = bars.where(~on_touched).join(affected, "ticker", "left_semi")
        needed = materialize(bars.where(on_touched).unionByName(elsewhere))

    fresh = (History(needed, materialize_shared=False).crosses.where(F.col("factor") == factor)
             .join(listed, "ticker", "left_semi").select("ticker", "cross_date"))
    fresh_written = store.write(fresh)
    fresh = store.read([fresh_written], ALERTS)
    replaced = previous.join(affected, "ticker", "left_semi")
    changes = (fresh.join(previous, ["ticker", "cross_date"], "left_anti").withColumn("change", F.lit("emit"))
               .unionByName(replaced.join(fresh, ["ticker", "cross_date"], "left_anti").withColumn("change", F.lit("withdraw"))))
    alerts = previous.join(affected, "ticker", "left_anti").unionByName(fresh)
    store.commit({"bars_version": bars_version, "homes": [homes_written], "alerts": [store.write(alerts)],
                  "changes": [store.write(changes)]}, after=number)


def start_alerts(spark: SparkSession, source: str, root: str, checkpoint: str, factor: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_alerts(spark, batch, root, factor)

    writer = (read_bar_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    store = _alert_store(spark, root)
    return store.read(store.content().get("alerts", []), ALERTS)


def last_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that the latest batch emitted or withdrew."""
    store = _alert_store(spark, root)
    return store.read(store.content().get("changes", []), CHANGES)
