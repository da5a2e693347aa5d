"""Golden and drop cross detection.

A golden cross fires on a row whose fast mean is above the slow mean when the
previous comparable row had it at or below; a drop cross is the mirror image.
Which row is "previous" is the gap policy:

* ``bridge`` -- the ticker's previous row with both means, whatever lies in
  between (the golden scan's default);
* ``strict`` -- the immediately preceding calendar row; a missing mean there
  blocks the cross (the drop scan's default).

A ticker's first comparable row never fires.  Crosses need not alternate: a
touch of equality and a move away again fires again.  Both policies are window
functions over the same ticker partitioning and order as the means, so they add
no shuffle and no sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.operators.indicators import ticker_window
from crossline.params import BRIDGE, STRICT, as_date

GOLDEN = "golden"
DROP = "drop"


def previous_sign(gaps: str, by: tuple[str, ...] = ()) -> Column:
    """The spread sign a row is compared with under a gap policy."""
    if gaps == STRICT:
        return F.lag("spread_sign").over(ticker_window(by))
    if gaps == BRIDGE:
        earlier = ticker_window(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("spread_sign", ignorenulls=True).over(earlier)
    raise ValueError(f"unknown gap policy {gaps!r}")


def fires(factor: str, sign: Column, prev: Column) -> Column:
    """Whether a row with ``sign`` after a row with ``prev`` is a cross of ``factor``."""
    if factor == GOLDEN:
        return (sign == F.lit(1)) & prev.isin(0, -1)
    if factor == DROP:
        return (sign == F.lit(-1)) & prev.isin(0, 1)
    raise ValueError(f"unknown factor {factor!r}")


def detect_crosses(averages: DataFrame, factor: str, gaps: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Every cross of one factor under one gap policy: ``(*by, ticker, cross_date)``."""
    sign = F.col("spread_sign")
    return (
        averages.select(*by, "ticker", "trade_date", "spread_sign", previous_sign(gaps, by).alias("_prev"))
        .where(F.coalesce(fires(factor, sign, F.col("_prev")), F.lit(False)))
        .select(*by, "ticker", F.col("trade_date").alias("cross_date"))
    )


def detect_both(averages: DataFrame, golden_gaps: str = BRIDGE, drop_gaps: str = STRICT) -> DataFrame:
    """Crosses of both factors in one pass: ``(factor, ticker, cross_date)``."""
    sign = F.col("spread_sign")
    flagged = averages.select(
        "ticker", "trade_date", "spread_sign",
        previous_sign(golden_gaps).alias("_prev_golden"),
        previous_sign(drop_gaps).alias("_prev_drop"),
    )
    factor = (
        F.when(F.coalesce(fires(GOLDEN, sign, F.col("_prev_golden")), F.lit(False)), F.lit(GOLDEN))
        .when(F.coalesce(fires(DROP, sign, F.col("_prev_drop")), F.lit(False)), F.lit(DROP))
    )
    return (
        flagged.select(factor.alias("factor"), "ticker", F.col("trade_date").alias("cross_date"))
        .where(F.col("factor").isNotNull())
    )


def recent(crosses: DataFrame, as_of: dt.date, lookback_days: int) -> DataFrame:
    """Crosses with ``as_of - lookback_days < cross_date < as_of``.

    Applied after detection: the warm-up bars before the look-back must still
    feed the means.
    """
    as_of = as_date(as_of)
    lo = as_of - dt.timedelta(days=lookback_days)
    d = F.col("cross_date")
    return crosses.where((d > F.lit(lo)) & (d < F.lit(as_of)))
