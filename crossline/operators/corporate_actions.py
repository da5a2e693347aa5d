"""Closes on today's share count, and what that changes about the crosses.

A bonus issue or a consolidation changes how many shares there are, and the
price steps although nobody gained or lost.  A feed that misses one leaves the
closes before it on the old count, so the means cross at the step.  Multiplying
each earlier close by ``shares_before / shares_after`` of every later action
puts a listing's whole history on one count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.operators.alignment import CLOSE_TYPE
from crossline.operators.history import History, flag_crosses
from crossline.operators.indicators import moving_averages
from crossline.operators.ingest import PRICE_COLUMNS

#: Whole numbers of any size that Spark computes with exactly.
WHOLE = "decimal(38,0)"


#: Announcements that say how many shares become how many.
USABLE = "coalesce(shares_before > 0 and shares_after > 0, false)"


def counted_actions(actions: DataFrame) -> DataFrame:
    """The share counts that hold for each ``(ticker, ex_date)``: those announced last.

    Announcements without two positive share counts are ignored; repeats count once.
    """
    latest = actions.where(USABLE).groupBy("ticker", "ex_date").agg(
        F.max_by(F.struct("shares_before", "shares_after"), "announced_at").alias("counts"))
    return latest.select("ticker", "ex_date", "counts.*")


def with_later_actions(rows: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``_later``, the ticker's actions with ``ex_date`` after the row's ``trade_date``, in date order.

    Only a ticker's few actions are gathered.  The array is null for tickers without any.
    """
    by_ticker = actions.groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("ex_date", "shares_before", "shares_after"))).alias("_actions"))
    return rows.join(by_ticker, "ticker", "left").withColumn("_later", F.expr("filter(_actions, a -> a.ex_date > trade_date)"))


def adjusted_closes(aligned: DataFrame, actions: DataFrame) -> DataFrame:
    """Aligned closes on today's share count, rounded half away from zero to 6 decimals.

    ``actions`` are :func:`counted_actions`.  Both products of share counts are
    kept as whole numbers and divided once, so the result is exact; each
    may have about 18 digits.
    """
    rows = with_later_actions(aligned, actions)
    product = lambda shares: f"aggregate(_later, cast(1 as {WHOLE}), (all, a) -> cast(all * a.{shares} as {WHOLE}))"
    parts = rows.withColumn("_before", F.expr(product("shares_before"))).withColumn("_after", F.expr(product("shares_after")))
    millionths = f"cast(close * 1000000 as {WHOLE})"
    exact = F.expr(f"cast((2 * {millionths} * _before + _after) div (2 * _after) as {WHOLE}) * 0.000001BD").cast(CLOSE_TYPE)
    return parts.withColumn("close", F.when(F.size("_later") > 0, exact).otherwise(F.col("close"))).select(*aligned.columns)


def adjusted_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Current bars with prices and volume on today's share count, unrounded.

    ``actions`` are :func:`counted_actions`; ``price_factor`` is the product of
    their share ratios after the session and ``actions`` their number.
    """
    rows = with_later_actions(bars, actions)
    ratio = "cast(a.shares_before as double) / a.shares_after"
    factor = F.expr(f"coalesce(aggregate(_later, 1D, (all, a) -> all * ({ratio})), 1D)")
    priced = rows.withColumn("price_factor", factor)
    return priced.select(
        "ticker", "trade_date", *[(F.col(price) * F.col("price_factor")).alias(price) for price in PRICE_COLUMNS],
        (F.col("volume") / F.col("price_factor")).alias("volume"), "price_factor",
        F.coalesce(F.size("_later"), F.lit(0)).alias("actions"))


def adjusted_flags(history: History, actions: DataFrame) -> DataFrame:
    """All aligned rows on today's share count, with means, sign and the factor fired."""
    return flag_crosses(moving_averages(adjusted_closes(history.aligned, counted_actions(actions))))


def split_adjusted_cross_audit(history: History, actions: DataFrame) -> DataFrame:
    """Every cross of the stored or of the adjusted closes, and which of them have it.

    Only listings with actions are computed a second time; all others keep
    their stored crosses.
    """
    actions = counted_actions(actions)
    acted = actions.select("ticker").distinct()
    stored = history.crosses.join(acted.withColumn("acted", F.lit(True)), "ticker", "left").select(
        "factor", "ticker", "cross_date", F.lit(True).alias("stored_cross"), F.col("acted").isNull().alias("adjusted_cross"))
    closes = adjusted_closes(history.aligned.join(acted, "ticker", "left_semi"), actions)
    adjusted = flag_crosses(moving_averages(closes)).where(F.col("factor").isNotNull()).select(
        "factor", "ticker", F.col("trade_date").alias("cross_date"), F.lit(False).alias("stored_cross"), F.lit(True).alias("adjusted_cross"))
    return stored.unionByName(adjusted).groupBy("factor", "ticker", "cross_date").agg(
        F.max("stored_cross").alias("stored_cross"), F.max("adjusted_cross").alias("adjusted_cross"))
