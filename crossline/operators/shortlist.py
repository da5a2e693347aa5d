"""Screened companies on several factors at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.operators.alignment import CLOSE_TYPE, in_window
from crossline.operators.crosses import DROP, GOLDEN
from crossline.operators.indicators import ticker_window
from crossline.operators.scan import Screener, attach_company
from crossline.params import DEFAULT_LOOKBACK_DAYS

HIGH = "high"
VOLUME = "volume"


def _sessions(bars: DataFrame, column: str, factor: str, earlier: int, fires: Column) -> DataFrame:
    """Sessions on which ``fires`` holds against the ``earlier`` known values of ``column`` before them."""
    known = bars.where(F.col(column).isNotNull())
    frame = ticker_window().rowsBetween(-earlier, -1)
    compared = known.select("ticker", "trade_date", F.col(column).alias("now"), F.max(column).over(frame).alias("greatest"),
                            F.sum(column).over(frame).alias("total"), F.count(column).over(frame).alias("n"))
    return compared.where((F.col("n") == earlier) & fires).select(F.lit(factor).alias("factor"), "ticker", "trade_date")


def new_highs(bars: DataFrame, sessions: int = 252) -> DataFrame:
    """Sessions whose close is greater than each of the ``sessions`` closes before it."""
    closes = bars.select("ticker", "trade_date", F.col("close").cast(CLOSE_TYPE).alias("close"))
    return _sessions(closes, "close", HIGH, sessions, F.col("now") > F.col("greatest"))


def heavy_trading(bars: DataFrame, times: int = 3, sessions: int = 21) -> DataFrame:
    """Sessions whose volume is greater than ``times`` the mean of the ``sessions`` volumes before it."""
    return _sessions(bars, "volume", VOLUME, sessions, F.col("now") * sessions > F.col("total") * times)


def multi_factor_shortlist(screener: Screener, adjusted: DataFrame) -> DataFrame:
    """Screened tickers with a recent cross, yearly high or heavy trading, and the latest date of each.

    ``adjusted`` are whole histories of bars on today's share count; only those
    of screened tickers are compared.
    """
    bars = adjusted.join(screener.screened, "ticker", "left_semi")
    crosses = screener.recent_union().withColumnRenamed("cross_date", "trade_date")
    signs = new_highs(bars).unionByName(heavy_trading(bars)).where(
        in_window(screener.as_of, DEFAULT_LOOKBACK_DAYS - 1)).unionByName(crosses)
    latest = lambda factor: F.max(F.when(F.col("factor") == factor, F.col("trade_date")))
    dates = signs.groupBy("ticker").agg(
        F.count_distinct("factor").cast("int").alias("factors"), latest(GOLDEN).alias("golden_cross_date"),
        latest(DROP).alias("drop_cross_date"), latest(HIGH).alias("high_date"), latest(VOLUME).alias("volume_date"))
    return attach_company(dates, screener.snapshots).select(
        "ticker", "company_name", "market_cap_crores", "share_price", "factors", "golden_cross_date", "drop_cross_date",
        "high_date", "volume_date")
