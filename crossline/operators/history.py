"""Crosses over the whole price history, and the analytics built on them.

Unlike the daily scan, history work has no universe, screening or date window:
every listing with current bars is aligned on its exchange's full calendar.
All per-listing steps (means, signs, crosses, forward returns, holding periods)
are window functions partitioned by ticker.  A ticker's partition holds one
row per session of its exchange -- about 250 rows a year -- so no window ever
gathers more than one listing's own history, however skewed the venues are.
Per-exchange and per-day summaries are hash aggregates with map-side combining.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.operators.alignment import align_calendar, home_exchange
from crossline.operators.crosses import DROP, GOLDEN, fires, previous_sign
from crossline.operators.indicators import moving_averages, ticker_window, trailing_sums
from crossline.params import BRIDGE, DEFAULT_FAST, DEFAULT_SLOW, STRICT, as_date
from crossline.session import materialize_by

DEFAULT_GRID = ((5, 20), (7, 21), (10, 50), (20, 50), (50, 200))


class History:
    """Aligned closes, means and crosses of every listing over ``bars``.

    ``bars`` are current bars (any date range); the calendar of an exchange is
    every session date among them and a ticker's exchange is that of its
    latest bar.
    """

    def __init__(self, bars: DataFrame, materialize_shared: bool = True):
        """With ``materialize_shared`` the bars are stored once in buckets of their
        ticker, so the calendar, the home exchanges and the aligned closes read
        one copy, and nothing per ticker shuffles it again.
        """
        bars = bars.select("ticker", "trade_date", "close", "exchange_code")
        self.bars = materialize_by(bars, "ticker") if materialize_shared else bars

    @cached_property
    def aligned(self) -> DataFrame:
        return align_calendar(self.bars)

    @cached_property
    def homes(self) -> DataFrame:
        return home_exchange(self.bars)

    def averages(self, fast: int = DEFAULT_FAST, slow: int = DEFAULT_SLOW) -> DataFrame:
        return moving_averages(self.aligned, fast, slow)

    @cached_property
    def flagged(self) -> DataFrame:
        """Aligned rows with means, sign and the factor of the cross fired there (if any)."""
        return flag_crosses(self.averages())

    @cached_property
    def crosses(self) -> DataFrame:
        """``(factor, ticker, cross_date)``: golden by the bridge rule, drop by the strict rule."""
        return self.flagged.where(F.col("factor").isNotNull()).select(
            "factor", "ticker", F.col("trade_date").alias("cross_date"))


def flag_crosses(averages: DataFrame, golden_gaps: str = BRIDGE, drop_gaps: str = STRICT) -> DataFrame:
    """Add ``factor``: 'golden', 'drop' or null, evaluated in one window pass."""
    sign = F.col("spread_sign")
    prev_g = previous_sign(golden_gaps)
    prev_d = previous_sign(drop_gaps)
    with_prev = averages.withColumn("_pg", prev_g).withColumn("_pd", prev_d)
    factor = (
        F.when(F.coalesce(fires(GOLDEN, sign, F.col("_pg")), F.lit(False)), F.lit(GOLDEN))
        .when(F.coalesce(fires(DROP, sign, F.col("_pd")), F.lit(False)), F.lit(DROP))
    )
    return with_prev.withColumn("factor", factor).drop("_pg", "_pd")


# --------------------------------------------------------------- parameter grid

def parameter_grid_crosses(aligned: DataFrame, pairs=DEFAULT_GRID) -> DataFrame:
    """Crosses for several (fast, slow) pairs in one pass over the aligned rows.

    All lengths come from one pair of running totals (see
    :func:`crossline.operators.indicators.trailing_sums`) over the ticker
    partitioning and date order, so there is a single sort; the pairs are then
    unpacked with one ``explode``.
    """
    lengths = sorted({n for pair in pairs for n in pair})
    w = ticker_window()
    sums = trailing_sums(aligned, lengths).withColumnsRenamed({f"_sum{n}": f"_s{n}" for n in lengths})
    for fast, slow in pairs:
        spread = F.col(f"_s{fast}") * F.lit(slow) - F.col(f"_s{slow}") * F.lit(fast)
        sums = sums.withColumn(f"_sign_{fast}_{slow}", F.signum(spread).cast("int"))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    for fast, slow in pairs:
        sign = F.col(f"_sign_{fast}_{slow}")
        sums = sums.withColumn(f"_pb_{fast}_{slow}", F.last(sign, ignorenulls=True).over(earlier))
        sums = sums.withColumn(f"_ps_{fast}_{slow}", F.lag(sign).over(w))
    cells = []
    for fast, slow in pairs:
        sign = F.col(f"_sign_{fast}_{slow}")
        factor = (
            F.when(F.coalesce(fires(GOLDEN, sign, F.col(f"_pb_{fast}_{slow}")), F.lit(False)), F.lit(GOLDEN))
            .when(F.coalesce(fires(DROP, sign, F.col(f"_ps_{fast}_{slow}")), F.lit(False)), F.lit(DROP))
        )
        cells.append(F.struct(F.lit(fast).alias("fast"), F.lit(slow).alias("slow"),
                              factor.alias("factor")))
    exploded = sums.select("ticker", "trade_date", F.explode(F.array(*cells)).alias("c"))
    return exploded.where(F.col("c.factor").isNotNull()).select(
        F.col("c.fast").alias("fast"), F.col("c.slow").alias("slow"), F.col("c.factor").alias("factor"),
        "ticker", F.col("trade_date").alias("cross_date"))


# --------------------------------------------------------------- summaries

def latest_regime(history: History) -> DataFrame:
    """Per ticker: last session with a sign, its side, and the latest cross of each factor.

    ``history`` must be built from bars before the run date only, so later bars
    change nothing.
    """
    flagged = history.flagged
    signed = flagged.where(F.col("spread_sign").isNotNull())
    last_sign = signed.groupBy("ticker").agg(
        F.max_by(F.col("spread_sign"), F.col("trade_date")).alias("sign"),
        F.max("trade_date").alias("last_bar_date"))
    last_cross = flagged.where(F.col("factor").isNotNull()).groupBy("ticker").agg(
        F.max(F.when(F.col("factor") == GOLDEN, F.col("trade_date"))).alias("last_golden_date"),
        F.max(F.when(F.col("factor") == DROP, F.col("trade_date"))).alias("last_drop_date"))
    state = (F.when(F.col("sign") == 1, F.lit("above")).when(F.col("sign") == -1, F.lit("below"))
             .when(F.col("sign") == 0, F.lit("equal")))
    return (
        history.homes.select("ticker")
        .join(last_sign, "ticker", "left")
        .join(last_cross, "ticker", "left")
        .select("ticker", "last_bar_date", state.alias("state"), "last_golden_date", "last_drop_date")
    )


def market_breadth(averages: DataFrame) -> DataFrame:
    """Per exchange and session: listings with a sign, those above, and the share above."""
    signed = averages.where(F.col("spread_sign").isNotNull())
    return signed.groupBy("exchange_code", "trade_date").agg(
        F.count(F.lit(1)).alias("valid_tickers"),
        F.count(F.when(F.col("spread_sign") == 1, F.lit(1))).alias("above_tickers"),
    ).withColumn("above_share", F.col("above_tickers") / F.col("valid_tickers"))


def crosses_with_exchange(history: History) -> DataFrame:
    return history.crosses.join(history.homes, "ticker")


def exchange_cross_summary(history: History) -> DataFrame:
    """Monthly golden and drop counts and distinct crossing listings, per exchange."""
    c = crosses_with_exchange(history).withColumn("month", F.trunc("cross_date", "month"))
    return c.groupBy("exchange_code", "month").agg(
        F.count(F.when(F.col("factor") == GOLDEN, F.lit(1))).alias("golden_crosses"),
        F.count(F.when(F.col("factor") == DROP, F.lit(1))).alias("drop_crosses"),
        F.countDistinct("ticker").alias("crossing_tickers"),
    )


def approx_crossing_ticker_count(history: History, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct crossing listings per exchange and month."""
    c = crosses_with_exchange(history).withColumn("month", F.trunc("cross_date", "month"))
    return c.groupBy("exchange_code", "month").agg(
        F.approx_count_distinct("ticker", rsd=relative_sd).cast("double").alias("approx_crossing_tickers"))


def crosses_per_day(history: History) -> DataFrame:
    """Daily counts of golden and drop crosses over all listings."""
    return history.crosses.groupBy("cross_date").agg(
        F.count(F.when(F.col("factor") == GOLDEN, F.lit(1))).alias("golden_crosses"),
        F.count(F.when(F.col("factor") == DROP, F.lit(1))).alias("drop_crosses"),
    )


def cross_forward_returns(history: History, horizons=(5, 21)) -> DataFrame:
    """Change of the aligned close ``h`` sessions after each cross."""
    w = ticker_window()
    flagged = history.flagged
    ahead = flagged.select(
        "ticker", "trade_date", "close", "factor",
        *[F.lead("close", h).over(w).alias(f"_c{h}") for h in horizons])
    crosses = ahead.where(F.col("factor").isNotNull())
    base = F.col("close").cast("double")
    return crosses.select(
        "factor", "ticker", F.col("trade_date").alias("cross_date"),
        F.col("close").alias("close_at_cross"),
        *[(F.col(f"_c{h}").cast("double") / base - F.lit(1.0)).alias(f"return_{h}") for h in horizons],
    )


def signal_hit_rate(history: History, horizon: int = 21) -> DataFrame:
    """Per exchange, factor and month: how often a cross was followed by a move its way.

    A golden cross hits when the aligned close ``horizon`` sessions later is
    above the close at the cross, a drop cross when it is below.  ``measured``
    counts the crosses with a close at that horizon; ``hit_rate`` is
    ``hits / measured``, null when nothing could be measured.
    """
    ret = F.col(f"return_{horizon}")
    returns = cross_forward_returns(history, horizons=(horizon,)).join(history.homes, "ticker")
    hit = F.when(F.col("factor") == GOLDEN, ret > F.lit(0.0)).otherwise(ret < F.lit(0.0))
    counts = returns.groupBy("exchange_code", "factor", F.trunc("cross_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("crosses"),
        F.count(ret).alias("measured"),
        F.count(F.when(hit, F.lit(1))).alias("hits"),
    )
    return counts.withColumn(
        "hit_rate", F.when(F.col("measured") > 0, F.col("hits") / F.col("measured")))


def whipsaw_tickers(history: History, max_gap_days: int = 10) -> DataFrame:
    """Listings whose consecutive crosses lie at most ``max_gap_days`` apart."""
    w = Window.partitionBy("ticker").orderBy("cross_date")
    pairs = history.crosses.select(
        "ticker", "cross_date", F.lag("cross_date").over(w).alias("prev_date"))
    close_pairs = pairs.where(F.datediff("cross_date", "prev_date") <= F.lit(max_gap_days))
    return close_pairs.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("whipsaws"),
        F.max("cross_date").alias("last_whipsaw_date"))


def regime_segments(history: History) -> DataFrame:
    """Holding periods from each golden cross to the ticker's next drop cross.

    Everything is a window over the ticker's aligned rows: the row number gives
    session counts, and the next drop cross is the nearest drop date strictly
    after the row.  It is found walking the rows in descending date order with
    a running ``last(..., ignorenulls)``: running frames are evaluated
    incrementally, where a frame reaching to the partition's end would be
    re-scanned for every row.
    """
    w = ticker_window()
    later_first = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    numbered = history.flagged.select(
        "ticker", "trade_date", "close", "factor", F.row_number().over(w).alias("rn"))
    drop_mark = F.when(F.col("factor") == DROP, F.struct(F.col("trade_date").alias("d"),
                                                          F.col("rn").alias("rn"),
                                                          F.col("close").alias("c")))
    with_exit = numbered.withColumn("_exit", F.last(drop_mark, ignorenulls=True).over(later_first))
    entries = with_exit.where(F.col("factor") == GOLDEN)
    return entries.select(
        "ticker",
        F.col("trade_date").alias("entry_date"),
        F.col("_exit.d").alias("exit_date"),
        (F.col("_exit.rn") - F.col("rn")).cast("int").alias("sessions"),
        F.col("close").alias("entry_close"),
        F.col("_exit.c").alias("exit_close"),
        (F.col("_exit.c").cast("double") / F.col("close").cast("double") - F.lit(1.0)).alias("change"),
    )


def cross_signal_persistence(history: History) -> DataFrame:
    """For each cross, how many sessions the fast mean stayed on its new side.

    After a golden cross the new side is a spread sign of 1, after a drop cross
    -1.  The run starts on the cross session and lasts while the sign keeps
    that value; the first session with another sign, or with no sign (a gap
    in the means), ends it.  ``sessions`` counts the run's sessions, the cross
    included; ``ended_on`` is the first session off the side, null when the
    run lasts to the ticker's last session.

    The first session off each side after a row is found walking the rows in
    descending date order with a running ``last(..., ignorenulls)``, as in
    :func:`regime_segments`: one sort of the ticker's rows, evaluated
    incrementally.
    """
    w = ticker_window()
    later_first = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("ticker")
    sign = F.col("spread_sign")
    numbered = history.flagged.select(
        "ticker", "trade_date", "spread_sign", "factor",
        F.row_number().over(w).alias("rn"), F.count(F.lit(1)).over(whole).alias("n"))

    def first_off(side: int) -> Column:
        off = F.when(~sign.eqNullSafe(F.lit(side)), F.struct(F.col("rn").alias("rn"),
                                                             F.col("trade_date").alias("d")))
        return F.last(off, ignorenulls=True).over(later_first)

    ends = numbered.withColumn("_off_up", first_off(1)).withColumn("_off_down", first_off(-1))
    crosses = ends.where(F.col("factor").isNotNull())
    end = F.when(F.col("factor") == GOLDEN, F.col("_off_up")).otherwise(F.col("_off_down"))
    return crosses.select(
        "factor", "ticker", F.col("trade_date").alias("cross_date"),
        (F.coalesce(end["rn"], F.col("n") + F.lit(1)) - F.col("rn")).cast("int").alias("sessions"),
        end["d"].alias("ended_on"),
    )


def approx_spread_quantiles(averages: DataFrame, quantiles=(0.1, 0.5, 0.9),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``ma_fast / ma_slow - 1`` per exchange.

    ``percentile_approx`` keeps a mergeable sketch per exchange (rank error
    about 1/accuracy), so even a venue with a third of all rows is summarised
    without gathering its values.
    """
    valid = averages.where(F.col("ma_fast").isNotNull() & F.col("ma_slow").isNotNull())
    rel = (F.col("ma_fast") / F.col("ma_slow") - F.lit(1.0))
    qs = valid.groupBy("exchange_code").agg(
        F.percentile_approx(rel, list(quantiles), accuracy).alias("vals"))
    return qs.select(
        "exchange_code",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                               F.col("vals").alias("value"))).alias("z"),
    ).select("exchange_code", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_market_cap_quantiles(snapshots: DataFrame, homes: DataFrame, quantiles=(0.5, 0.9),
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of positive as-of capitalisation per exchange."""
    caps = snapshots.where(F.col("market_cap") > 0).select("ticker", "market_cap").join(homes, "ticker")
    qs = caps.groupBy("exchange_code").agg(
        F.percentile_approx("market_cap", list(quantiles), accuracy).alias("vals"))
    return qs.select(
        "exchange_code",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                               F.col("vals").alias("value"))).alias("z"),
    ).select("exchange_code", F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"))


def bars_before(bars: DataFrame, as_of: dt.date) -> DataFrame:
    return bars.where(F.col("trade_date") < F.lit(as_date(as_of)))




def home_exchange_of(bars: DataFrame) -> DataFrame:
    """Each ticker's exchange: that of its latest current bar."""
    return home_exchange(bars)
