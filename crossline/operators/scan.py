"""Composition of the screener's steps for one run date.

:class:`Screener` holds the inputs of a run -- current bars, raw company
information and index members -- and one ``as_of`` date, and derives every
intermediate table from them lazily.  Nothing reads the clock: the run date is
always explicit, so a run is reproducible and a backfill is the same code with
another date.

The order of steps matters for cost and for correctness: the scan window and
the screened tickers restrict the bars *before* calendar alignment (the grid is
tickers x sessions), the recency filter comes *after* the windows (the warm-up
bars feed the means), and company details are joined last, to the few recent
crosses only.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.money import market_cap_crores
from crossline.functions.timeutil import end_of_day_utc
from crossline.operators.alignment import align_calendar, checked_calendar, in_window, scan_window_bars
from crossline.operators.crosses import DROP, GOLDEN, detect_crosses, recent
from crossline.operators.indicators import moving_averages
from crossline.operators.screening import screen_universe, universe_tickers
from crossline.operators.snapshots import company_info_as_of, latest_snapshot
from crossline.params import DROP as DROP_PARAMS
from crossline.params import GOLDEN as GOLDEN_PARAMS
from crossline.params import ScanParams, as_date
from crossline.session import materialize

SIGNAL_COLUMNS = ("ticker", "company_name", "market_cap_crores", "share_price", "cross_date")


def attach_company(crosses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the run date's company details to crosses; crosses without a snapshot drop out."""
    details = snapshots.select(
        "ticker",
        F.col("short_name").alias("company_name"),
        "market_cap",
        market_cap_crores(F.col("market_cap")).alias("market_cap_crores"),
        F.col("current_price").alias("share_price"),
    )
    return crosses.join(details, "ticker")


class Screener:
    """All derived tables of one run date."""

    def __init__(self, bars: DataFrame, company_info: DataFrame, index_members: DataFrame,
                 as_of: dt.date, index_code: str | None = None,
                 min_market_cap: int | None = None, materialize_shared: bool = True,
                 info_is_parsed: bool = False):
        """``bars`` are current bars; ``company_info`` raw fetches, or parsed
        snapshots when ``info_is_parsed``.  With ``materialize_shared`` the
        snapshots and the widest scan window are checkpointed once and shared
        by every branch of the run's plans.
        """
        self.bars = bars
        self.company_info = company_info
        self.index_members = index_members
        self.as_of = as_date(as_of)
        self.index_code = index_code
        self.min_market_cap = GOLDEN_PARAMS.min_market_cap if min_market_cap is None else min_market_cap
        self.materialize_shared = materialize_shared
        self.info_is_parsed = info_is_parsed
        self._windows: dict[int, DataFrame] = {}
        self._calendars: dict[int, tuple[DataFrame, bool]] = {}

    def _shared(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialize_shared else df

    # -- screening ---------------------------------------------------------
    @cached_property
    def snapshots(self) -> DataFrame:
        if self.info_is_parsed:
            cutoff = end_of_day_utc(self.as_of)
            snaps = latest_snapshot(self.company_info.where(F.col("fetched_at") < cutoff))
        else:
            snaps = company_info_as_of(self.company_info, self.as_of)
        return self._shared(snaps)

    @cached_property
    def universe(self) -> DataFrame:
        return universe_tickers(self.index_members, self.index_code)

    @cached_property
    def screened(self) -> DataFrame:
        return screen_universe(self.universe, self.snapshots, self.min_market_cap)

    # -- bars ----------------------------------------------------------------
    def window_bars(self, window_days: int) -> DataFrame:
        """Current bars with ``as_of - window_days <= trade_date < as_of``.

        The widest window asked for so far (at least both standard scans') is
        computed once; narrower windows are filters over it.
        """
        widest = max([window_days, GOLDEN_PARAMS.window_days, DROP_PARAMS.window_days])
        for days, bars in self._windows.items():
            if days >= window_days:
                return bars if days == window_days else bars.where(in_window(self.as_of, window_days))
        bars = self._shared(scan_window_bars(self.bars.where(in_window(self.as_of, widest))))
        self._windows[widest] = bars
        return bars if widest == window_days else bars.where(in_window(self.as_of, window_days))

    def screened_bars(self, window_days: int) -> DataFrame:
        return self.window_bars(window_days).join(self.screened, "ticker", "left_semi")

    def calendar(self, window_days: int) -> tuple[DataFrame, bool]:
        """The checked calendar of the screened bars inside a window.

        The widest window's calendar is written and counted once; a narrower
        window's is the same dates filtered to it, since both come from the
        same screened bars.
        """
        for days, (dates, small) in self._calendars.items():
            if days >= window_days:
                return (dates if days == window_days else dates.where(in_window(self.as_of, window_days)),
                        small)
        widest = max([window_days, GOLDEN_PARAMS.window_days, DROP_PARAMS.window_days])
        dates, small = checked_calendar(self.screened_bars(widest))
        self._calendars[widest] = (dates, small)
        return (dates if widest == window_days else dates.where(in_window(self.as_of, window_days))), small

    def aligned(self, params: ScanParams) -> DataFrame:
        return align_calendar(self.screened_bars(params.window_days),
                              calendar=self.calendar(params.window_days))

    def averages(self, params: ScanParams) -> DataFrame:
        return moving_averages(self.aligned(params), params.fast, params.slow)

    # -- crosses ---------------------------------------------------------------
    def crosses_all(self, params: ScanParams) -> DataFrame:
        return detect_crosses(self.averages(params), params.factor, params.gaps)

    def recent_crosses(self, params: ScanParams) -> DataFrame:
        return recent(self.crosses_all(params), self.as_of, params.lookback_days)

    def recent_union(self, golden: ScanParams = GOLDEN_PARAMS, drop: ScanParams = DROP_PARAMS) -> DataFrame:
        g = self.recent_crosses(golden).withColumn("factor", F.lit(GOLDEN))
        d = self.recent_crosses(drop).withColumn("factor", F.lit(DROP))
        return g.unionByName(d).select("factor", "ticker", "cross_date")

    def signals_with_company(self, golden: ScanParams = GOLDEN_PARAMS,
                             drop: ScanParams = DROP_PARAMS) -> DataFrame:
        return attach_company(self.recent_union(golden, drop), self.snapshots).select(
            "factor", "ticker", "company_name", "market_cap", "market_cap_crores", "share_price",
            "cross_date")

    def scan(self, params: ScanParams) -> DataFrame:
        """Recent crosses of one factor with company details (the signal table)."""
        return attach_company(self.recent_crosses(params), self.snapshots).select(*SIGNAL_COLUMNS)

    def golden_scan(self, params: ScanParams = GOLDEN_PARAMS) -> DataFrame:
        return self.scan(params)

    def drop_scan(self, params: ScanParams = DROP_PARAMS) -> DataFrame:
        return self.scan(params)

    # -- rejects -------------------------------------------------------------
    def priced_tickers(self, window_days: int) -> DataFrame:
        """Tickers with a current bar that has a close inside the window."""
        return (self.window_bars(window_days).where(F.col("close").isNotNull())
                .select("ticker").distinct())
