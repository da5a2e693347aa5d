"""The stored bar history on today's share count, kept up to date.

Beside the current bars, ``root/adjusted`` holds the same bars with prices and
volume adjusted for corporate actions.  The table is kept in units of a trade
month and a part of the tickers.  New or revised bars replace the units of
their months; a new or corrected action replaces only its ticker's part of the
months up to its ``ex_date``.  The version file names the bar folders that each
unit came from, so a run that stopped between loading bars and adjusting
them is made up for by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.operators.corporate_actions import USABLE, adjusted_bars, counted_actions
from crossline.sources.tables import CORPORATE_ACTIONS, DAILY_BARS
from crossline.streaming.bars import bar_store_of
from crossline.streaming.store import VersionedTable

ADJUSTED = ("ticker string, trade_date date, open double, high double, low double, close double, volume double, "
            "price_factor double, actions int")
#: Parts into which the tickers of a month are dealt.
TICKER_PARTS = 16
UNIT = "unit"


def _store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/adjusted")


def adjusted_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored adjusted bars; empty before the first update."""
    store = _store(spark, root)
    return store.read(list(store.content().get("units", {}).values()), ADJUSTED)


def action_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every announcement set aside because a share count is missing or not positive."""
    store = _store(spark, root)
    return store.read(store.content().get("rejects", []), CORPORATE_ACTIONS)


def update_adjusted_bars(spark: SparkSession, announcements: DataFrame, root: str) -> DataFrame:
    """Adjust what changed since the last update; returns the whole adjusted table.

    The bars are those that :func:`crossline.plans.ingest.ingest_bars` keeps
    under ``root``.  ``announcements`` are the corporate actions that arrived
    since the last update; those seen before change nothing.
    """
    bars, store = bar_store_of(spark, root), _store(spark, root)
    months = bars.content().get("months", {})
    number = store.number()
    content = store.content(number)

    columns = CORPORATE_ACTIONS.fieldNames()
    rejected = store.read(content.get("rejects", []), CORPORATE_ACTIONS)
    rejects = store.write(rejected.unionByName(announcements.where(f"not {USABLE}").select(*columns)).distinct())
    known = store.read(content.get("announcements", []), CORPORATE_ACTIONS)
    heard = known.unionByName(announcements.where(USABLE).select(*columns))
    latest = heard.groupBy("ticker", "ex_date").agg(
        F.max_by(F.struct("shares_before", "shares_after"), "announced_at").alias("counts"), F.max("announced_at").alias("announced_at"))
    kept = store.write(latest.select("ticker", "ex_date", "counts.*", "announced_at"))
    actions = counted_actions(store.read([kept], CORPORATE_ACTIONS))

    part = F.pmod(F.xxhash64("ticker"), F.lit(TICKER_PARTS))
    month = F.trunc("trade_date", "month")
    changed = actions.exceptAll(counted_actions(known)).groupBy(part.alias("part")).agg(F.max("ex_date").alias("until")).collect()
    new_months = [m for m, folder in months.items() if content.get("months", {}).get(m) != folder]
    touched = [month.cast("string").isin(new_months)] + [(part == row.part) & (month <= F.lit(row.until)) for row in changed]
    last = max([str(row.until) for row in changed], default="")
    # Only the months that can hold touched bars are read.
    source = bars.read([folder for m, folder in months.items() if m in new_months or m <= last], DAILY_BARS)
    adjusted = adjusted_bars(source.where(reduce(lambda a, b: a | b, touched)), actions)
    unit = F.concat_ws("_", month, part)
    written = store.write(adjusted.withColumn(UNIT, unit).repartition(UNIT), UNIT)
    store.commit({"months": months, "units": content.get("units", {}) | store.partitions(written),
                  "announcements": [kept], "rejects": [rejects]}, after=number)
    return adjusted_table(spark, root)
