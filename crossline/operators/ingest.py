"""Ingest: raw deliveries to clean, typed, deduplicated tables.

* Bars: a price feed delivers ``(ticker, trade_date)`` several times (exact
  repeats and later revisions).  The current bar is the valid version with the
  greatest ``loaded_at``; invalid versions go to a rejects table.
* Company information: each fetch's JSON payload is parsed into typed fields;
  payloads that are not JSON objects go to a rejects table.
* Universe: index member lists are trimmed and deduplicated.

All three are single-pass aggregations with partial results on the map side, so
repeats are collapsed before the shuffle and no key gathers more than its own
versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions import json_fields as J
from crossline.functions.text import trim_white_space

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("ticker", "trade_date", "open", "high", "low", "close", "volume",
               "exchange_code", "loaded_at")
BAR_KEY = ("ticker", "trade_date")
INF = float("inf")


def _not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def bar_reject_reason() -> Column:
    """First validation rule a raw bar breaks, or null for a good bar.

    Rules in order: an infinite price; a price that is not null, not NaN and at
    most 0; high below low with both present; negative volume.  NaN prices
    count as missing, not as bad.
    """
    prices = [F.col(c) for c in PRICE_COLUMNS]
    non_finite = F.lit(False)
    non_positive = F.lit(False)
    for p in prices:
        non_finite = non_finite | (F.abs(p) == F.lit(INF))
        non_positive = non_positive | (_not_nan(p) & (p <= F.lit(0.0)))
    high_below_low = _not_nan(F.col("high")) & _not_nan(F.col("low")) & (F.col("high") < F.col("low"))
    negative_volume = F.col("volume") < F.lit(0)
    return (
        F.when(F.coalesce(non_finite, F.lit(False)), F.lit("non_finite_price"))
        .when(F.coalesce(non_positive, F.lit(False)), F.lit("non_positive_price"))
        .when(F.coalesce(high_below_low, F.lit(False)), F.lit("high_below_low"))
        .when(F.coalesce(negative_volume, F.lit(False)), F.lit("negative_volume"))
    )


def bar_rejects(raw_bars: DataFrame) -> DataFrame:
    """Raw bars that fail validation, one row per distinct delivery, with the reason."""
    return (
        raw_bars.select("ticker", "trade_date", "loaded_at", bar_reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def current_bars(raw_bars: DataFrame, cluster_by_ticker: bool = True) -> DataFrame:
    """One current bar per ``(ticker, trade_date)``: the latest valid delivery.

    Bad deliveries are ignored; among the rest the greatest ``loaded_at`` wins,
    and exact repeats collapse.  NaN prices become null.

    The latest version is a ``max_by`` aggregate, so each map task keeps one
    candidate per key before the shuffle: repeats and revisions never
    cross the network, and a key delivered millions of times costs its reducer
    one row per map task.  With ``cluster_by_ticker`` the deduplicated bars are
    then hash-partitioned by ticker, the partitioning that every later
    per-ticker window reuses; after deduplication a ticker holds at most one
    row per session, so that partitioning cannot gather a hot key.
    """
    good = raw_bars.where(bar_reject_reason().isNull())
    latest = (
        good.groupBy(*BAR_KEY)
        .agg(F.max_by(F.struct(*[F.col(c) for c in BAR_COLUMNS if c not in BAR_KEY]),
                      F.col("loaded_at")).alias("v"))
    )
    if cluster_by_ticker:
        latest = latest.repartition("ticker")
    return latest.select(
        "ticker", "trade_date",
        *[F.when(~F.isnan(F.col(f"v.{c}")), F.col(f"v.{c}")).alias(c) for c in PRICE_COLUMNS],
        F.col("v.volume").alias("volume"),
        F.col("v.exchange_code").alias("exchange_code"),
        F.col("v.loaded_at").alias("loaded_at"),
    )


def upsert_bars(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge newly arrived raw bars into a stored current-bar table.

    Per key the greatest ``loaded_at`` among valid versions wins.  The stored
    table is already valid and current, so only bars that were delivered again
    are compared; the others are taken over as they are.  Re-applying the same
    arrivals leaves the table unchanged.
    """
    stored, arriving = stored.select(*BAR_COLUMNS), arriving.select(*BAR_COLUMNS)
    touched = arriving.select(*BAR_KEY).distinct()
    again = stored.join(touched, list(BAR_KEY), "left_semi")
    merged = current_bars(again.unionByName(arriving), cluster_by_ticker=False)
    return stored.join(touched, list(BAR_KEY), "left_anti").select(*BAR_COLUMNS).unionByName(merged)


# ---------------------------------------------------------------- company info

SNAPSHOT_COLUMNS = ("ticker", "fetched_at", "short_name", "long_name", "exchange", "currency",
                    "sector", "market_cap", "current_price")


def _with_parsed_payload(raw_info: DataFrame) -> DataFrame:
    """Fetches with their payload as ``v``, parsed once for all fields.

    An object may repeat a key; its last value counts.  Unpacking a one-element
    array keeps the optimizer from copying the parser into every field.
    """
    raw_info.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return raw_info.select("ticker", "fetched_at", "payload",
                           F.explode(F.array(J.parse_closed(F.col("payload")))).alias("v")).withColumn(
        "v", J.single_value(F.col("v")))


def parse_company_info(raw_info: DataFrame) -> DataFrame:
    """Typed snapshot per fetch; fetches whose payload is not a JSON object give no row.

    Parsing happens before deduplication so the wide payload text never
    crosses a shuffle: only the few typed fields are deduplicated.
    """
    parsed = _with_parsed_payload(raw_info).where(J.is_object(F.col("v")))
    v = F.col("v")
    return parsed.select(
        "ticker",
        "fetched_at",
        J.string_field(v, "shortName").alias("short_name"),
        J.string_field(v, "longName").alias("long_name"),
        J.string_field(v, "exchange").alias("exchange"),
        J.string_field(v, "currency").alias("currency"),
        J.string_field(v, "sector").alias("sector"),
        J.long_field(v, "marketCap").alias("market_cap"),
        J.double_field(v, "currentPrice").alias("current_price"),
    ).dropDuplicates(["ticker", "fetched_at"])


def company_info_rejects(raw_info: DataFrame) -> DataFrame:
    """Fetches whose payload is not a JSON object, with the reason and payload length."""
    parsed = _with_parsed_payload(raw_info)
    v = F.col("v")
    reason = F.when(v.isNull(), F.lit("invalid_json")).when(~J.is_object(v), F.lit("not_an_object"))
    return (
        parsed.select("ticker", "fetched_at", reason.alias("reason"),
                      F.length("payload").cast("int").alias("payload_length"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["ticker", "fetched_at"])
    )


# -------------------------------------------------------------------- universe

def clean_universe(index_members: DataFrame) -> DataFrame:
    """One row per ``(index_code, ticker)`` with tickers trimmed; blank tickers dropped."""
    t = trim_white_space(F.col("ticker"))
    return (
        index_members.select("index_code", t.alias("ticker"))
        .where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
        .distinct()
    )
