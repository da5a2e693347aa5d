"""Named jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the raw tables as Parquet files named after the tables
(``daily_bars.parquet``, ``company_info.parquet``, ``index_members.parquet``,
``subscribers.parquet``, ``exchanges.parquet``).  Each function returns a
DataFrame over the whole tables with the job's standard parameters; the
operators they call take every parameter explicitly for other uses.  Jobs that
write files (the daily run, backfills, round trips, streams) write under a new
folder in the session's checkpoint folder (see :mod:`crossline.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.operators import backtests, cross_studies, portfolio, shortlist
from crossline.operators import corporate_actions as actions
from crossline.operators import history as H
from crossline.operators import quality as QA
from crossline.operators.crosses import GOLDEN
from crossline.operators.indicators import valid_average_bars as valid_average_rows
from crossline.operators.ingest import bar_rejects, clean_universe, company_info_rejects
from crossline.operators.membership import membership_periods
from crossline.operators.notify import DEFAULT_SENDER, digest_text, recipients, report_status
from crossline.operators.report import combine_values, index_report, merge_signals_outer, report_by_ticker
from crossline.operators.report import signal_texts
from crossline.operators.scan import Screener
from crossline.operators.screening import index_screen as index_screen_op
from crossline.operators.screening import market_cap_filter as market_cap_filter_op
from crossline.operators.screening import ticker_quarantine as ticker_quarantine_op
from crossline.operators.screening import universe_tickers as universe_tickers_op
from crossline.operators.snapshots import company_info_as_of as company_info_as_of_op
from crossline.params import DEFAULT_AS_OF, DROP as DROP_PARAMS, GOLDEN as GOLDEN_PARAMS
from crossline.plans import daily as plans
from crossline.plans import ingest, replay
from crossline.plans.adjusted_bars import update_adjusted_bars
from crossline.plans.inputs import RawInputs
from crossline.session import work_dir
from crossline.sinks.files import write_signal_file
from crossline.sources.files import read_signal_file
from crossline.sources.tables import Tables, stream_path

AS_OF = DEFAULT_AS_OF
# Default range of the multi-day jobs: the two weeks ending on the standard run date.
RANGE_FROM = dt.date(2025, 10, 12)
RANGE_TO = DEFAULT_AS_OF
# First run date of the replays, which end on the standard run date.
REPLAY_FROM = dt.date(2025, 7, 1)
# First cross date with an expected range; earlier crosses only teach the ranges.
RANGES_FROM = dt.date(2025, 1, 1)


def _inputs(spark: SparkSession, tables_dir: str) -> RawInputs:
    return RawInputs.from_dir(spark, tables_dir)


def _screener(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> Screener:
    i = _inputs(spark, tables_dir)
    return Screener(i.current_bars(), i.company_info, i.index_members, as_of)


def _history(spark: SparkSession, tables_dir: str) -> H.History:
    return H.History(_inputs(spark, tables_dir).current_bars())


def _adjusted_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actions.adjusted_flags(_history(spark, tables_dir), Tables(spark, tables_dir).corporate_actions)


# ------------------------------------------------------------------ ingest

def bar_ingest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every bar delivery into a new current bar table; bad rows go to its rejects."""
    return ingest.ingest_bars(spark, Tables(spark, tables_dir).daily_bars, work_dir(spark, "bar-ingest"))


def bar_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad bar deliveries with the first validation rule each breaks; writes the rejects table."""
    return ingest.write_and_read(spark, bar_rejects(Tables(spark, tables_dir).daily_bars),
                                 work_dir(spark, "bar-rejects"))


def adjusted_bar_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all bars and keep them on today's share count; unusable corporate actions go to a rejects table."""
    t, out = Tables(spark, tables_dir), work_dir(spark, "adjusted-bars")
    ingest.ingest_bars(spark, t.daily_bars, out)
    return update_adjusted_bars(spark, t.corporate_actions, out)


def company_info_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every fetch into the snapshot table; invalid payloads go to its rejects."""
    return ingest.ingest_company_info(spark, Tables(spark, tables_dir).company_info,
                                      work_dir(spark, "company-info-ingest"))


def company_info_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches whose payload is not a JSON object; writes the rejects table."""
    return ingest.write_and_read(spark, company_info_rejects(Tables(spark, tables_dir).company_info),
                                 work_dir(spark, "company-info-rejects"))


def universe_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index member lists trimmed and deduplicated, one row per index and ticker; writes the table."""
    return ingest.ingest_universe(spark, Tables(spark, tables_dir).index_members,
                                  work_dir(spark, "universe"))


def company_info_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's latest parsed snapshot fetched by the end of the run date."""
    return company_info_as_of_op(Tables(spark, tables_dir).company_info, AS_OF)


def universe_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean tickers of every index."""
    return universe_tickers_op(Tables(spark, tables_dir).index_members)


def subscriber_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber with an email, exactly as stored; repeated addresses kept."""
    return recipients(Tables(spark, tables_dir).subscribers)


# ---------------------------------------------------------------- screening

def screen_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen the universe; writes the ticker list and the tickers without company information."""
    return plans.publish_screening(_screener(spark, tables_dir), work_dir(spark, "screening"))


def market_cap_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose run-date capitalisation, null counted as 0, reaches the threshold."""
    t = Tables(spark, tables_dir)
    return market_cap_filter_op(company_info_as_of_op(t.company_info, AS_OF))


def market_cap_crores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-date capitalisation in crores (units of ten million); null when absent or zero."""
    from crossline.functions.money import market_cap_crores as crores
    snaps = company_info_as_of_op(Tables(spark, tables_dir).company_info, AS_OF)
    return snaps.select("ticker", "market_cap", crores(F.col("market_cap")).alias("market_cap_crores"))


def index_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened tickers of every index at once, with their capitalisation."""
    t = Tables(spark, tables_dir)
    return index_screen_op(clean_universe(t.index_members), company_info_as_of_op(t.company_info, AS_OF))


def ticker_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe tickers left out of the run, with why; writes the rejects table."""
    s = _screener(spark, tables_dir)
    rejects = ticker_quarantine_op(s.universe, s.snapshots, s.screened,
                                   s.priced_tickers(GOLDEN_PARAMS.window_days))
    return ingest.write_and_read(spark, rejects, work_dir(spark, "ticker-rejects"))


# ------------------------------------------------------------- scan stages

def scan_window_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars inside the golden scan's window: 50 days before the run date."""
    return _screener(spark, tables_dir).window_bars(GOLDEN_PARAMS.window_days)


def screened_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan-window bars of screened tickers only."""
    return _screener(spark, tables_dir).screened_bars(GOLDEN_PARAMS.window_days)


def calendar_aligned_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened closes on each exchange's session calendar; a missing session is a null close."""
    return _screener(spark, tables_dir).aligned(GOLDEN_PARAMS)


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7- and 21-session trailing means of the aligned closes and the sign of their gap."""
    return _screener(spark, tables_dir).averages(GOLDEN_PARAMS).drop("exchange_code")


def valid_average_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned rows on which both means exist."""
    return valid_average_rows(moving_averages(spark, tables_dir))


def golden_cross_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every golden cross in the scan window, before the recency filter."""
    return _screener(spark, tables_dir).crosses_all(GOLDEN_PARAMS)


def drop_cross_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drop cross in the drop scan's window, before the recency filter."""
    return _screener(spark, tables_dir).crosses_all(DROP_PARAMS)


def recent_crosses_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both factors' crosses of the last ten days, before company details."""
    return _screener(spark, tables_dir).recent_union()


def signals_with_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both factors' recent crosses with the run date's company details."""
    return _screener(spark, tables_dir).signals_with_company()


def multi_factor_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened companies with a recent cross, yearly high or unusually heavy trading."""
    s = _screener(spark, tables_dir)
    counted = actions.counted_actions(Tables(spark, tables_dir).corporate_actions)
    return shortlist.multi_factor_shortlist(s, actions.adjusted_bars(s.bars, counted))


# -------------------------------------------------------------------- scans

def golden_cross_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent golden crosses with company details; also writes the golden signal file."""
    path = f"{work_dir(spark, 'golden-scan')}/golden_cross_results"
    return plans.publish_scan(_screener(spark, tables_dir), GOLDEN_PARAMS, path)


def drop_cross_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent drop crosses with company details; also writes the drop signal file."""
    path = f"{work_dir(spark, 'drop-scan')}/drop_cross_results"
    return plans.publish_scan(_screener(spark, tables_dir), DROP_PARAMS, path)


def golden_cross_lookback_365(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden crosses of screened tickers over the past year, bridging gaps in the means."""
    return _screener(spark, tables_dir).scan(GOLDEN_PARAMS.with_(lookback_days=365))


def golden_cross_strict_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden crosses over the past year where a missing mean blocks the cross."""
    return _screener(spark, tables_dir).scan(GOLDEN_PARAMS.with_(lookback_days=365, gaps="strict"))


def drop_cross_warmup_40(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop crosses with a 40-day warm-up, enough sessions for the slow mean."""
    return _screener(spark, tables_dir).scan(DROP_PARAMS.with_(warmup_days=40))


def top_market_cap_crossers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per factor and exchange, the recent crossers with the largest capitalisation."""
    from pyspark.sql import Window
    s = _screener(spark, tables_dir)
    homes = H.home_exchange_of(s.bars)
    ranked = s.signals_with_company().where(F.col("market_cap").isNotNull()).join(homes, "ticker")
    w = Window.partitionBy("factor", "exchange_code").orderBy(
        F.col("market_cap").desc(), F.col("ticker"), F.col("cross_date"))
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "factor", "exchange_code", "rank", "ticker", "cross_date", "market_cap")


# ------------------------------------------------------------------- report

def _scans(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    s = _screener(spark, tables_dir)
    return s.golden_scan(), s.drop_scan()


def daily_cross_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run date's report, written under its report date and returned as written."""
    root = f"{work_dir(spark, 'daily-report')}/reports"
    return plans.publish_report(spark, *_scans(spark, tables_dir), root, AS_OF)


def report_attachment_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run date's report as the one file that the mail attaches, returned record by record."""
    report = daily_cross_report(spark, tables_dir)
    return plans.publish_attachment(report, AS_OF, f"{work_dir(spark, 'attachment')}/attachments")


def combine_values_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden signals grouped by company name, each column its distinct values in order."""
    golden = _screener(spark, tables_dir).golden_scan()
    return combine_values(golden, "company_name", signal_texts(golden, "golden_cross_date"))


def merge_signals_outer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped golden and drop signals fully merged on company name, suffixed layout."""
    return merge_signals_outer(*_scans(spark, tables_dir))


def report_by_ticker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report keyed by ticker, so listings that share a name stay apart."""
    return report_by_ticker(*_scans(spark, tables_dir))


def index_cross_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report of every index at once, keyed by index and company name."""
    s = _screener(spark, tables_dir)
    return index_report(s.golden_scan(), s.drop_scan(), clean_universe(s.index_members))


def report_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the run date's report, as written, has rows to send."""
    return report_status(daily_cross_report(spark, tables_dir), AS_OF)


def digest_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject, body and attachment name of the run date's notification."""
    return digest_text(report_status_job(spark, tables_dir), GOLDEN_PARAMS.lookback_days)


def subscriber_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the run date's report, then the outbox decided from the report file as stored."""
    out = work_dir(spark, "subscriber-outbox")
    plans.publish_report(spark, *_scans(spark, tables_dir), f"{out}/reports", AS_OF)
    return plans.publish_outbox(spark, Tables(spark, tables_dir).subscribers, f"{out}/reports", AS_OF,
                                f"{out}/outbox", GOLDEN_PARAMS.lookback_days, DEFAULT_SENDER)


def signal_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden signals written as the display file and read back by header."""
    path = f"{work_dir(spark, 'signal-file')}/golden_cross_results"
    write_signal_file(_screener(spark, tables_dir).golden_scan(), path, GOLDEN)
    return read_signal_file(spark, path, GOLDEN)


# ------------------------------------------------------------ daily runs

def daily_screener_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run for the run date: screening, both scans, report, outbox and rejects."""
    return plans.run_daily(spark, _inputs(spark, tables_dir), AS_OF, work_dir(spark, "daily-run"))


def daily_run_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole day, then list every output it wrote with its row count."""
    out = work_dir(spark, "daily-run")
    plans.run_daily(spark, _inputs(spark, tables_dir), AS_OF, out)
    return plans.run_outputs(spark, out, AS_OF)


def report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of every date of the standard two-week range, each as if run that day."""
    return plans.report_backfill(spark, _inputs(spark, tables_dir), RANGE_FROM, RANGE_TO,
                                 work_dir(spark, "report-backfill"))


def outbox_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outboxes of every date of the standard range, from the backfilled reports."""
    return plans.outbox_backfill(spark, _inputs(spark, tables_dir), RANGE_FROM, RANGE_TO,
                                 work_dir(spark, "outbox-backfill"))


def vintage_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run date's report from only the bars and snapshots that had arrived by then."""
    return plans.vintage_daily_report(_inputs(spark, tables_dir), AS_OF)


def historical_report_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports since July 2025, each from the index members, bars and snapshots of its own date."""
    return replay.historical_report_replay(spark, _inputs(spark, tables_dir), Tables(spark, tables_dir).index_changes,
                                           REPLAY_FROM, AS_OF, work_dir(spark, "report-replay"))


def revised_signal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosses since July 2025 that late or revised bars made wrong or kept from being reported."""
    return replay.revised_signal_audit(_inputs(spark, tables_dir), REPLAY_FROM, AS_OF)


def historical_outbox_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages since July 2025 to those subscribed on each date, about that date's replayed report."""
    t = Tables(spark, tables_dir)
    return replay.historical_outbox_replay(spark, _inputs(spark, tables_dir), t.index_changes, t.subscription_changes,
                                           REPLAY_FROM, AS_OF, work_dir(spark, "outbox-replay"))


def signal_correction_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One correction per present subscriber whose reports since July 2025 were wrong or incomplete."""
    sent = replay.signal_correction_outbox(spark, _inputs(spark, tables_dir), Tables(spark, tables_dir).subscription_changes,
                                           REPLAY_FROM, AS_OF, work_dir(spark, "corrections"))
    return sent.drop("days_id")


def new_signals_vs_previous_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent crosses of the run date that the previous day's run did not have."""
    return plans.new_signals_vs_previous_day(_inputs(spark, tables_dir), AS_OF)


def report_changes_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies entering or leaving the daily report, for every run date of the range."""
    return plans.report_changes(spark, _inputs(spark, tables_dir), RANGE_FROM, RANGE_TO)


def report_changes_digest_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject and body of a change digest for every run date since July 2025."""
    return plans.report_changes_digest(spark, _inputs(spark, tables_dir), REPLAY_FROM, AS_OF)


def index_membership_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each ticker belonged to each index, from the present lists and past changes."""
    t = Tables(spark, tables_dir)
    return membership_periods(clean_universe(t.index_members), t.index_changes)


def incremental_daily_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily signals advanced one date at a time over the range, with stored state."""
    return plans.incremental_daily_scan(spark, _inputs(spark, tables_dir), RANGE_FROM, RANGE_TO,
                                        work_dir(spark, "incremental-scan"))


# ------------------------------------------------------------------ history

def cross_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every golden and drop cross of every listing over the whole history."""
    return _history(spark, tables_dir).crosses


def latest_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's side of the means on its last session before the run date, with its latest crosses."""
    bars = H.bars_before(_inputs(spark, tables_dir).current_bars(), AS_OF)
    return H.latest_regime(H.History(bars))


def market_breadth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and session, how many listings have the fast mean above the slow one."""
    return H.market_breadth(_history(spark, tables_dir).averages())


def exchange_cross_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cross counts and distinct crossing listings per exchange."""
    return H.exchange_cross_summary(_history(spark, tables_dir))


def approx_crossing_ticker_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct crossing listings per exchange and month."""
    return H.approx_crossing_ticker_count(_history(spark, tables_dir))


def cross_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the close 5 and 21 sessions after each historical cross."""
    return H.cross_forward_returns(_history(spark, tables_dir))


def signal_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, factor and month, how often the close 21 sessions later moved the cross's way."""
    return H.signal_hit_rate(_history(spark, tables_dir))


def ma_parameter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosses over the whole history for several fast and slow mean lengths at once."""
    return H.parameter_grid_crosses(_history(spark, tables_dir).aligned)


def crosses_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of golden and drop crosses over all listings."""
    return H.crosses_per_day(_history(spark, tables_dir))


def whipsaw_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose consecutive crosses lie at most ten days apart."""
    return H.whipsaw_tickers(_history(spark, tables_dir))


def regime_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding periods from each golden cross to the next drop cross, with length and price change."""
    return H.regime_segments(_history(spark, tables_dir))


def cross_signal_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cross, how many sessions the fast mean stayed on its new side."""
    return H.cross_signal_persistence(_history(spark, tables_dir))


def split_adjusted_cross_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which historical crosses stand, vanish or appear once closes are on today's share count."""
    return actions.split_adjusted_cross_audit(_history(spark, tables_dir), Tables(spark, tables_dir).corporate_actions)


def index_strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return of each index's members while their latest cross is golden, beside that of all members."""
    return backtests.index_strategy_backtest(_adjusted_flags(spark, tables_dir), index_membership_periods(spark, tables_dir))


def walk_forward_mean_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and quarter, the mean lengths that did best in the year before, and their result."""
    return backtests.walk_forward_mean_lengths(_history(spark, tables_dir))


def limited_capital_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily worth of a five-place portfolio per exchange that follows the crosses."""
    return portfolio.limited_capital_backtest(_adjusted_flags(spark, tables_dir))


def cross_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean return around a cross beyond that of its exchange, from ten sessions before to 21 after."""
    return cross_studies.cross_event_study(_adjusted_flags(spark, tables_dir))


def cross_price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cross since 2025 the range that should hold its price change over 21 sessions, and the change."""
    return cross_studies.cross_price_ranges(_adjusted_flags(spark, tables_dir), RANGES_FROM)


def approx_spread_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch deciles of the relative gap between the means, per exchange."""
    return H.approx_spread_quantiles(_history(spark, tables_dir).averages())


def approx_market_cap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and 90th percentile of run-date capitalisation per exchange."""
    i = _inputs(spark, tables_dir)
    snaps = company_info_as_of_op(i.company_info, AS_OF)
    return H.approx_market_cap_quantiles(snaps, H.home_exchange_of(i.current_bars()))


# ------------------------------------------------------------------ quality

def bar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected sessions for which a listing has no usable close."""
    i = _inputs(spark, tables_dir)
    return QA.bar_gap_report(i.current_bars(), i.exchanges)


def bar_revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered in several versions, with the first and last close delivered."""
    return QA.bar_revision_summary(Tables(spark, tables_dir).daily_bars)


def late_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar versions that arrived more than three days after their session."""
    return QA.late_bar_report(Tables(spark, tables_dir).daily_bars)


def stale_company_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe tickers whose company information is missing or over a month old."""
    t = Tables(spark, tables_dir)
    return QA.stale_company_info(universe_tickers_op(t.index_members),
                                 company_info_as_of_op(t.company_info, AS_OF), AS_OF)


def shared_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names held by several tickers, which the name-keyed report merges."""
    return QA.shared_company_names(company_info_as_of_op(Tables(spark, tables_dir).company_info, AS_OF))


def recipient_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber addresses that are malformed or collide once case and spaces are ignored."""
    return QA.recipient_audit(Tables(spark, tables_dir).subscribers)



# ---------------------------------------------------------------- streaming

def _stream_work(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return f"{root}/data", f"{root}/checkpoint"


def streaming_bar_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the streaming upsert of the bar feed to completion; returns the current table."""
    from crossline.streaming import bars as streamed
    data, checkpoint = _stream_work(spark, "stream-bars")
    streamed.start_bar_upsert(spark, stream_path(tables_dir, "daily_bars"), data, checkpoint).awaitTermination()
    return streamed.current_table(spark, data)


def _alerts(spark: SparkSession, tables_dir: str, factor: str) -> DataFrame:
    from crossline.streaming import bars as streamed
    data, checkpoint = _stream_work(spark, f"stream-{factor}-alerts")
    streamed.start_alerts(spark, stream_path(tables_dir, "daily_bars"), data, checkpoint, factor).awaitTermination()
    return streamed.current_alerts(spark, data)


def streaming_golden_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the streaming golden-cross alerts to completion; returns the alert set."""
    return _alerts(spark, tables_dir, GOLDEN)


def streaming_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the streaming drop-cross alerts to completion; returns the alert set."""
    return _alerts(spark, tables_dir, "drop")


def streaming_company_info_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the streaming latest-snapshot job to completion; returns the table."""
    from crossline.streaming import company_info as streamed
    data, checkpoint = _stream_work(spark, "stream-company-info")
    streamed.start_latest_company_info(spark, stream_path(tables_dir, "company_info"), data, checkpoint).awaitTermination()
    return streamed.latest_company_info(spark, data)
