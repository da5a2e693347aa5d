"""What following the crosses would have earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.operators.crosses import DROP, GOLDEN
from crossline.operators.history import DEFAULT_GRID, History, parameter_grid_crosses
from crossline.operators.indicators import ticker_window


def session_change() -> Column:
    """Return of an aligned row over the ticker's latest earlier close.

    Null where a close is missing, or where the price halved or doubled beyond belief.
    """
    close = F.col("close").cast("double")
    ratio = F.try_divide(close, F.last(close, ignorenulls=True).over(ticker_window().rowsBetween(Window.unboundedPreceding, -1)))
    return F.when(ratio.between(0.5, 2.0), ratio - 1)


def session_returns(flagged: DataFrame) -> DataFrame:
    """Each ticker's return on a session, and whether it was held.

    ``flagged`` are aligned rows with ``factor``.  A ticker is held on a session
    when its latest cross before it was golden.  Sessions without a return are
    left out.
    """
    earlier = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    held = F.last("factor", ignorenulls=True).over(earlier) == GOLDEN
    return flagged.select("ticker", "trade_date", session_change().alias("change"), F.coalesce(held, F.lit(False)).alias("held")).where(
        "change is not null")


def index_strategy_backtest(flagged: DataFrame, periods: DataFrame) -> DataFrame:
    """Per index and session, the return of all members and of those held, and what each has grown to.

    ``periods`` are membership periods.  Members count alike; a session on which
    no member is held earns nothing.  The last step runs through one row per
    session of an index.
    """
    returns = session_returns(flagged)
    day = F.col("trade_date")
    belongs = (F.col("member_from").isNull() | (day >= F.col("member_from"))) & (F.col("member_to").isNull() | (day < F.col("member_to")))
    days = returns.join(periods, "ticker").where(belongs).groupBy("index_code", "trade_date").agg(
        F.count("*").alias("members"), F.count_if("held").alias("held"), F.avg("change").alias("index_return"),
        F.coalesce(F.avg(F.when(F.col("held"), F.col("change"))), F.lit(0.0)).alias("strategy_return"))
    so_far = Window.partitionBy("index_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    grown = lambda change: F.product(F.col(change) + 1).over(so_far)
    return days.withColumn("index_value", grown("index_return")).withColumn("strategy_value", grown("strategy_return"))


def round_trips(aligned: DataFrame, pairs=DEFAULT_GRID) -> DataFrame:
    """Trades of each pair of mean lengths: from a golden cross to the ticker's next drop cross."""
    closes = aligned.select("ticker", F.col("trade_date").alias("cross_date"), F.col("close").cast("double").alias("close"))
    crosses = parameter_grid_crosses(aligned, pairs).join(closes, ["ticker", "cross_date"])
    later_first = Window.partitionBy("fast", "slow", "ticker").orderBy(F.desc("cross_date")).rowsBetween(Window.unboundedPreceding, -1)
    sale = F.last(F.when(F.col("factor") == DROP, F.struct("cross_date", "close")), ignorenulls=True).over(later_first)
    return crosses.withColumn("sale", sale).where((F.col("factor") == GOLDEN) & F.col("sale").isNotNull()).select(
        "fast", "slow", "ticker", F.col("cross_date").alias("entry"), F.col("sale.cross_date").alias("exit"),
        (F.col("sale.close") / F.col("close") - 1).alias("change"))


def walk_forward_mean_lengths(history: History, pairs=DEFAULT_GRID) -> DataFrame:
    """The mean lengths that did best over the year before each quarter, and how they did in it.

    A trade teaches the quarters that start after its exit and within a year of
    its entry, so a choice never knows what came later.  Lengths are compared by
    their mean change at 9 decimals; of equal ones the shorter win.
    """
    trades = round_trips(history.aligned, pairs).join(history.homes, "ticker")
    last = history.bars.agg(F.trunc(F.max("trade_date"), "quarter")).first()[0]
    quarter_after = F.add_months(F.trunc("exit", "quarter"), 3)
    # Quarters start on the first of a month, as does the bound of a year before.
    until = F.least(F.trunc(F.add_months(F.trunc("entry", "month"), 12), "quarter"), F.lit(last))
    keys = ["exchange_code", "quarter_start", "fast", "slow"]
    summed = lambda rows, kind: rows.groupBy(*keys).agg(F.count("*").alias(f"{kind}_trades"), F.avg("change").alias(f"{kind}_change"))
    training = trades.withColumn("until", until).where(quarter_after <= F.col("until")).withColumn(
        "quarter_start", F.explode(F.sequence(quarter_after, F.col("until"), F.expr("interval 3 months"))))
    training = training.where(F.col("entry") >= F.add_months("quarter_start", -12))
    best = summed(training, "training").groupBy("exchange_code", "quarter_start").agg(F.min_by(
        F.struct("fast", "slow", "training_trades", "training_change"),
        F.struct(-F.round("training_change", 9), "fast", "slow")).alias("best")).select("exchange_code", "quarter_start", "best.*")
    test = summed(trades.withColumn("quarter_start", F.trunc("entry", "quarter")), "test")
    return best.join(test, keys, "left").select(
        *keys, "training_trades", "training_change", F.coalesce("test_trades", F.lit(0)).alias("test_trades"), "test_change")
