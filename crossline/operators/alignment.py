"""Scan windows and calendar alignment.

A moving average over *rows* only means "the last n sessions" if every
listing has a row for every session.  The long form has no row for a session a
ticker missed, so bars are first aligned on their exchange's calendar: each
ticker gets one row per calendar date of its exchange, with a null close where
it has no bar.

Plan shape: the home exchange of each ticker is an aggregate by ticker, so
its output is hash-partitioned by ticker.  The calendar, one row per
``(exchange_code, session date)``, is bounded by venues x sessions -- about
250 rows per venue-year -- and its row count is checked before it is
broadcast.  The grid of ticker x calendar is then a broadcast hash join that
keeps the ticker partitioning, and the per-ticker windows over the aligned
rows reuse it: one shuffle of the bars for the whole scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.params import as_date
from crossline.session import materialize

CLOSE_TYPE = "decimal(18,6)"
# Largest calendar (exchange x session rows) that is broadcast: about 40 MB as a hash relation.
CALENDAR_BROADCAST_MAX_ROWS = 1_000_000


def window_bounds(as_of: dt.date, window_days: int) -> tuple[dt.date, dt.date]:
    """Inclusive start and exclusive end of a scan window."""
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=window_days), as_of


def in_window(as_of: dt.date, window_days: int, column: str = "trade_date") -> Column:
    """``as_of - window_days <= trade_date < as_of``, with literal bounds.

    Literal date bounds reach the Parquet reader as pushed filters.
    """
    lo, hi = window_bounds(as_of, window_days)
    c = F.col(column)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def scan_window_bars(bars: DataFrame) -> DataFrame:
    """Columns a scan needs from current bars already restricted to its window."""
    return bars.select("ticker", "trade_date", "close", "exchange_code")


def exchange_calendars(bars: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per exchange (and value of ``by``), the set of session dates present among ``bars``."""
    return bars.select(*by, "exchange_code", "trade_date").distinct()


def home_exchange(bars: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each ticker's exchange: that of its latest bar in ``bars`` (per value of ``by``)."""
    return bars.groupBy(*by, "ticker").agg(
        F.max_by(F.col("exchange_code"), F.col("trade_date")).alias("exchange_code"))


def checked_calendar(bars: DataFrame, by: tuple[str, ...] = (),
                     max_broadcast_rows: int = CALENDAR_BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """The calendar of ``bars``, written once to the checkpoint folder, and whether
    its row count allows a broadcast."""
    calendar = materialize(exchange_calendars(bars, tuple(by)))
    return calendar, calendar.count() <= max_broadcast_rows


def align_calendar(bars: DataFrame, max_broadcast_rows: int = CALENDAR_BROADCAST_MAX_ROWS,
                   by: tuple[str, ...] = (),
                   calendar: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """Closes of each ticker on its exchange's calendar; a missing session is a null close.

    The calendar of an exchange is every ``trade_date`` among ``bars`` with that
    code.  A ticker takes the exchange of its latest bar and gets a row for
    every date of that calendar, also before its first and after its last bar.
    Closes are rounded half away from zero to 6 decimals so that ties between
    means are decided exactly.

    The calendar is written once to the checkpoint folder and counted.  Up to
    ``max_broadcast_rows`` rows it is broadcast, so the grid keeps the ticker
    partitioning of the home exchanges.  Beyond that it is joined by sort-merge
    on the exchange code, where adaptive execution splits the partition of a
    venue that holds a large share of the tickers.

    With ``by`` columns (such as a run date) each value is aligned on its own:
    calendars, home exchanges and rows are all keyed by ``by`` as well.

    ``calendar`` passes a calendar already checked by :func:`checked_calendar`
    (for example a wider window's, filtered), so it is not written again.
    """
    by = tuple(by)
    dates, small = calendar if calendar is not None else checked_calendar(bars, by, max_broadcast_rows)
    dates = F.broadcast(dates) if small else dates.hint("merge")
    grid = home_exchange(bars, by).join(dates, [*by, "exchange_code"])
    closes = bars.select(*by, "ticker", "trade_date", F.col("close").cast(CLOSE_TYPE).alias("close"))
    if by:
        # Keyed rows are copies made by ``explode``, whose size the optimizer
        # takes to be that of its input; they are joined by sort-merge, never
        # broadcast on that under-estimate.
        closes = closes.hint("merge")
    return (
        grid.join(closes, [*by, "ticker", "trade_date"], "left")
        .select(*by, "ticker", "exchange_code", "trade_date", "close")
    )
