"""Many run dates in one plan.

A backfill asks for the daily report of every date in a range, each as if
run on that date.  Instead of a driver loop that launches one small Spark job
per date, every table of the daily run gains a ``report_date`` column and the
whole block of dates is one plan, parallel over dates and tickers:

* **As-of snapshots.**  Per ticker and UTC day only the day's last parsed
  fetch can be an as-of snapshot.  It is the snapshot of every run date from
  its day up to the day before the ticker's next fetch, and is kept as one row
  with these two dates.
* **Scan windows.**  A current bar of session ``t`` lies in the window of run
  date ``d`` when ``d - window_days <= t < d``.  The run dates that see a bar and
  on which its ticker is screened are bits of one number, so a bar is moved once
  however many run dates there are.  An exchange's sessions on a run date are
  the union of these bits over its bars.
* **Alignment and means** are computed per run date from one table sorted by
  ticker (see :mod:`crossline.operators.sign_changes`), and **crosses** by the
  single-run operator, keyed by ``(report_date, ticker)``, on the few rows on
  which the sign of the gap between the means changes.

The result of a block equals the single-day runs of each of its dates.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.functions.money import market_cap_crores
from crossline.functions.timeutil import end_of_day_utc, utc_date
from crossline.operators.alignment import CLOSE_TYPE
from crossline.operators.crosses import detect_crosses
from crossline.operators.report import daily_report
from crossline.operators.scan import SIGNAL_COLUMNS
from crossline.operators.screening import universe_tickers
from crossline.operators.sign_changes import MOST_RUNS, run_bits, sign_changes
from crossline.params import DROP as DROP_PARAMS
from crossline.params import GOLDEN as GOLDEN_PARAMS
from crossline.params import ScanParams, as_date
from crossline.session import materialize

RUN = "report_date"


def snapshot_spans(parsed: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each ticker's as-of snapshots with the first and last date of ``days`` that they serve.

    ``parsed`` holds parsed fetches (ticker, fetched_at, short_name,
    market_cap, current_price).  A run date's snapshot is the latest fetch
    before the end of that day, UTC.
    """
    first, last = min(days), max(days)
    fields = ("fetched_at", "short_name", "market_cap", "current_price")
    visible = parsed.where(F.col("fetched_at") < end_of_day_utc(last))
    daily = visible.groupBy("ticker", utc_date(F.col("fetched_at")).alias("fetch_day")).agg(
        F.max_by(F.struct(*fields), F.col("fetched_at")).alias("s"))
    following = F.lead("fetch_day").over(Window.partitionBy("ticker").orderBy("fetch_day"))
    ranged = daily.select(
        "ticker", *[F.col(f"s.{c}").alias(c) for c in fields],
        F.greatest(F.col("fetch_day"), F.lit(first)).alias("serves_from"),
        F.least(F.date_sub(following, 1), F.lit(last)).alias("serves_to"))
    return ranged.where("serves_from <= serves_to")


class ManyRuns:
    """The daily run's tables for a block of run dates, keyed by ``report_date``."""

    def __init__(self, bars: DataFrame, parsed_info: DataFrame, index_members: DataFrame,
                 days: list[dt.date], index_code: str | None = None,
                 min_market_cap: int = GOLDEN_PARAMS.min_market_cap):
        """``bars`` are current bars, ``parsed_info`` parsed company fetches."""
        self.days = sorted({as_date(d) for d in days})
        self.bars = bars
        self.snapshots = snapshot_spans(parsed_info, self.days)
        self.universe = universe_tickers(index_members, index_code)
        self.min_market_cap = min_market_cap
        self._seen: dict[tuple, tuple] = {}

    def known(self) -> tuple[Column, ...]:
        """First and last run date on which a bar is current, where that isn't always so."""
        return ()

    def member_bits(self, first: dt.date, last: dt.date) -> DataFrame:
        """``ticker`` and the run dates from ``first`` to ``last`` on which it is in the universe, as bits."""
        return self.universe.select("ticker", run_bits(F.lit(first), F.lit(last), F.lit(first)).alias("members"))

    def _bars_seen(self, first: dt.date, last: dt.date, window_days: int) -> tuple[DataFrame, pa.Table]:
        """Bars of screened tickers with the run dates that see them, and each exchange's sessions.

        The sessions, one row per exchange and date, come to the driver.
        """
        if (first, window_days) not in self._seen:
            start, end = F.greatest("serves_from", F.lit(first)), F.least("serves_to", F.lit(last))
            capitalised = self.snapshots.where(F.coalesce(F.col("market_cap"), F.lit(0)) >= F.lit(self.min_market_cap)).where(
                start <= end).groupBy("ticker").agg(F.bit_or(run_bits(start, end, F.lit(first))).alias("capitalised"))
            # Stored first: a join that knows how small this is doesn't shuffle the bars.
            screened = materialize(capitalised.join(self.member_bits(first, last), "ticker").select(
                "ticker", F.col("capitalised").bitwiseAND(F.col("members")).alias("screened")).where("screened <> 0"))
            t = F.col("trade_date")
            start = F.greatest(F.date_add(t, 1), F.lit(first), *self.known()[:1])
            end = F.least(F.date_add(t, window_days), F.lit(last), *self.known()[1:])
            in_reach = self.bars.where((t >= F.lit(first - dt.timedelta(days=window_days))) & (t < F.lit(last))).where(start <= end)
            millionths = (F.col("close").cast(CLOSE_TYPE) * 1_000_000).cast("long")
            seen = materialize(in_reach.select(
                "ticker", F.datediff(t, F.lit(first - dt.timedelta(days=window_days))).alias("day"), millionths.alias("close"),
                "exchange_code", run_bits(start, end, F.lit(first)).alias("runs")).join(screened, "ticker").withColumn(
                "runs", F.col("runs").bitwiseAND(F.col("screened"))).where("runs <> 0").drop("screened"))
            self._seen[first, window_days] = seen, seen.groupBy("exchange_code", "day").agg(F.bit_or("runs").alias("runs")).toArrow()
        return self._seen[first, window_days]

    def recent_crosses(self, params: ScanParams) -> DataFrame:
        """``(report_date, ticker, cross_date)`` of one factor for every run date."""
        widest = max(params.window_days, GOLDEN_PARAMS.window_days, DROP_PARAMS.window_days)
        changes, days = [], self.days
        while days:
            first, last = days[0], min(days[-1], days[0] + dt.timedelta(days=MOST_RUNS - 1))
            found = sign_changes(*self._bars_seen(first, last, widest), (last - first).days + 1, widest, params)
            changes.append(found.select(
                F.date_add(F.lit(first), F.col("run")).alias(RUN), "ticker",
                F.date_add(F.lit(first - dt.timedelta(days=widest)), F.col("day")).alias("trade_date"), "spread_sign"))
            days = [d for d in days if d > last]
        crosses = detect_crosses(reduce(DataFrame.unionByName, changes).where(F.col(RUN).isin(*self.days)),
                                 params.factor, params.gaps, by=(RUN,))
        d, run = F.col("cross_date"), F.col(RUN)
        return crosses.where((d > F.date_sub(run, params.lookback_days)) & (d < run))

    def _company(self) -> DataFrame:
        return self.snapshots.select(
            "serves_from", "serves_to", "ticker", F.col("short_name").alias("company_name"), "market_cap",
            market_cap_crores(F.col("market_cap")).alias("market_cap_crores"),
            F.col("current_price").alias("share_price"))

    def details(self) -> DataFrame:
        """Company details of every run date, keyed by ``(report_date, ticker)``."""
        return self._company().select(F.explode(F.sequence("serves_from", "serves_to")).alias(RUN), "*").drop(
            "serves_from", "serves_to").where(F.col(RUN).isin(*self.days))

    def scan(self, params: ScanParams) -> DataFrame:
        """The signal table of one factor for every run date."""
        return (self.recent_crosses(params).join(self._company(), "ticker")
                .where(F.col(RUN).between(F.col("serves_from"), F.col("serves_to"))).select(RUN, *SIGNAL_COLUMNS))

    def recent_union(self, golden: ScanParams = GOLDEN_PARAMS, drop: ScanParams = DROP_PARAMS) -> DataFrame:
        """Both factors' recent crosses of every run date: ``(report_date, factor, ticker, cross_date)``."""
        g = self.recent_crosses(golden).withColumn("factor", F.lit(golden.factor))
        d = self.recent_crosses(drop).withColumn("factor", F.lit(drop.factor))
        return g.unionByName(d).select(RUN, "factor", "ticker", "cross_date")

    def reports(self, golden: ScanParams = GOLDEN_PARAMS, drop: ScanParams = DROP_PARAMS) -> DataFrame:
        """The daily report of every run date: ``report_date`` and the six report columns."""
        return daily_report(self.scan(golden), self.scan(drop), keys=(RUN, "company_name"))
