"""Universe screening: which tickers are scanned on a run date.

A ticker is screened when it belongs to the universe (optionally one index)
and its as-of snapshot reports a market capitalisation of at least the
threshold, an absent value counting as zero.  The threshold is compared with
the raw ``marketCap`` in listing currency units, unconverted.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.operators.ingest import clean_universe
from crossline.params import DEFAULT_MIN_MARKET_CAP


def universe_tickers(index_members: DataFrame, index_code: str | None = None) -> DataFrame:
    """Distinct clean tickers of all indices, or of one index when given."""
    members = clean_universe(index_members)
    if index_code is not None:
        members = members.where(F.col("index_code") == F.lit(index_code))
    return members.select("ticker").distinct()


def market_cap_filter(snapshots: DataFrame, min_market_cap: int = DEFAULT_MIN_MARKET_CAP) -> DataFrame:
    """Tickers whose snapshot capitalisation, null counted as 0, reaches the threshold."""
    return (
        snapshots.where(F.coalesce(F.col("market_cap"), F.lit(0)) >= F.lit(min_market_cap))
        .select("ticker", "market_cap")
    )


def screen_universe(universe: DataFrame, snapshots: DataFrame,
                    min_market_cap: int = DEFAULT_MIN_MARKET_CAP) -> DataFrame:
    """Universe tickers with a snapshot whose capitalisation reaches the threshold."""
    passing = market_cap_filter(snapshots, min_market_cap).select("ticker")
    return passing.join(universe.select("ticker"), "ticker", "left_semi")


def index_screen(members: DataFrame, snapshots: DataFrame,
                 min_market_cap: int = DEFAULT_MIN_MARKET_CAP) -> DataFrame:
    """Screened tickers of every index at once, with their capitalisation."""
    passing = market_cap_filter(snapshots, min_market_cap)
    return members.select("index_code", "ticker").join(passing, "ticker").select(
        "index_code", "ticker", "market_cap")


def no_company_info(universe: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Universe tickers without an as-of snapshot, with the reason ``no_company_info``."""
    return (universe.select("ticker").join(snapshots.select("ticker"), "ticker", "left_anti")
            .withColumn("reason", F.lit("no_company_info")))


def ticker_quarantine(universe: DataFrame, snapshots: DataFrame, screened: DataFrame,
                      priced_tickers: DataFrame) -> DataFrame:
    """Universe tickers left out of a run, with one reason each.

    ``no_company_info``: no as-of snapshot.  ``no_prices``: screened, but no
    current bar with a close inside the scan window (``priced_tickers`` holds
    the tickers that do have one).  The two cannot overlap, because a ticker
    without a snapshot is never screened.
    """
    no_info = no_company_info(universe, snapshots)
    no_prices = (screened.select("ticker").join(priced_tickers.select("ticker"), "ticker", "left_anti")
                 .withColumn("reason", F.lit("no_prices")))
    return no_info.unionByName(no_prices)


