"""What prices did around crosses: returns beyond the market's, and ranges to expect.

Everything runs on aligned rows with closes on today's share count and the
factor of the cross fired there (if any).  Sessions around a cross are read by
row offset within the ticker's own window, so no cross is joined to its
neighbouring rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.operators.alignment import CALENDAR_BROADCAST_MAX_ROWS
from crossline.operators.backtests import session_change
from crossline.operators.indicators import ticker_window
from crossline.session import materialize


def cross_event_study(flagged: DataFrame, before: int = 10, after: int = 21) -> DataFrame:
    """Mean return beyond the exchange's, per factor and session around the cross.

    A ticker's excess return is its return minus the mean return of all tickers
    of its exchange on that date.  A cross without one at an offset is left out
    there only.  ``standard_error`` is null for a single cross.
    """
    changes = materialize(flagged.select("ticker", "exchange_code", "trade_date", "factor", session_change().alias("change")))
    # One row per session of an exchange, like the calendar, so it is broadcast within the same limit.
    market = materialize(changes.groupBy("exchange_code", "trade_date").agg(F.avg("change").alias("market")))
    market = F.broadcast(market) if market.count() <= CALENDAR_BROADCAST_MAX_ROWS else market.hint("merge")
    excess = changes.join(market, ["exchange_code", "trade_date"]).withColumn("excess", F.col("change") - F.col("market"))
    offsets = range(-before, after + 1)
    around = F.array(*[F.struct(F.lit(n).alias("session_offset"), F.lag("excess", -n).over(ticker_window()).alias("excess")) for n in offsets])
    cells = excess.select("factor", around.alias("around")).where("factor is not null").select("factor", F.inline("around"))
    spread = F.stddev_samp("excess") / F.sqrt(F.count("excess"))
    studied = cells.where("excess is not null").groupBy("factor", "session_offset").agg(
        F.count("excess").alias("crosses"), F.avg("excess").alias("mean_excess"), spread.alias("standard_error"))
    so_far = Window.partitionBy("factor").orderBy("session_offset").rowsBetween(Window.unboundedPreceding, 0)
    return studied.withColumn("cumulative_excess", F.sum("mean_excess").over(so_far))


def cross_price_ranges(flagged: DataFrame, from_date: dt.date, horizon: int = 21, history: int = 63, share: float = 0.8) -> DataFrame:
    """The change that ``share`` of crosses should keep to over ``horizon`` sessions, and what happened.

    Listings differ in how much they move, so past outcomes are compared in
    units of the ticker's own deviation over ``history`` sessions and scaled
    back by that of the cross at hand.  Without a usable deviation the plain outcomes
    serve.  A cross learns from the outcomes known on its date and no later ones.
    """
    in_order = ticker_window()
    close = F.col("close").cast("double")
    changes = flagged.select("ticker", "trade_date", "factor", close.alias("close"), session_change().alias("change"))
    measured = changes.select(
        "factor", "ticker", F.col("trade_date").alias("cross_date"),
        F.stddev_samp("change").over(in_order.rowsBetween(1 - history, 0)).alias("past_deviation"),
        (F.try_divide(F.lead("close", horizon).over(in_order), F.col("close")) - 1).alias("outcome"),
        F.lead("trade_date", horizon).over(in_order).alias("known_on"))
    crosses = materialize(measured.where("factor is not null"))
    learned = known_ranges(crosses, (1 - share) / 2)
    recent = crosses.where(F.col("cross_date") >= F.lit(from_date))
    deviation = F.when(F.col("past_deviation") > 0, F.col("past_deviation"))
    scaled = lambda end: F.coalesce(deviation * F.col("scaled")[end], F.col("plain")[end])
    return recent.join(learned, "cross_date", "left").select(
        "factor", "ticker", "cross_date", "past_deviation", scaled(0).alias("low_change"), scaled(1).alias("high_change"), "outcome")


def known_ranges(crosses: DataFrame, tail: float) -> DataFrame:
    """Per date, the lower and upper ``tail`` of all outcomes known by then, plain and in deviations.

    Outcomes are counted in steps of 0.1 deviations and of 0.001.  A count holds
    from the day it was reached to the day before it grows, so the work
    depends on the numbers of steps and dates, not on that of crosses.
    """
    outcome = F.col("outcome")
    deviation = F.when(F.col("past_deviation") > 0, F.col("past_deviation"))
    steps = F.array(F.struct(F.round(outcome / deviation, 1).alias("scaled"), F.lit(None).cast("double").alias("plain")),
                    F.struct(F.lit(None).cast("double").alias("scaled"), F.round(outcome, 3).alias("plain")))
    counts = crosses.where("outcome is not null").select("known_on", F.inline(steps)).where(
        "scaled is not null or plain is not null").groupBy("scaled", "plain", "known_on").agg(F.count("*").alias("n"))
    step = Window.partitionBy("scaled", "plain").orderBy("known_on")
    last = F.lit(crosses.agg(F.max("cross_date")).first()[0]).cast("date")
    held = counts.withColumn("n", F.sum("n").over(step)).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("known_on").over(step), 1), last)).where("known_on <= until")
    daily = held.select(F.explode(F.sequence("known_on", "until")).alias("cross_date"), "scaled", "plain", "n")
    ends = F.array(F.lit(tail), F.lit(1 - tail))
    return daily.groupBy("cross_date").agg(F.percentile("scaled", ends, F.col("n")).alias("scaled"), F.percentile("plain", ends, F.col("n")).alias("plain"))
