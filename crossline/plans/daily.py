"""The daily run and its multi-day variants.

One run date, ``as_of``, is used throughout; the clock is never read.  The
daily run writes, under one output root:

* ``screened_tickers/``    -- the screened list (CSV with a header);
* ``golden_cross_results/`` and ``drop_cross_results/`` -- display signal files;
* ``reports/report_date=<as_of>/`` -- the dated report, the mail attachment;
* ``outbox/report_date=<as_of>/`` -- one message per subscriber address;
* ``ticker_rejects/`` and ``bar_rejects/`` -- what was left out and why.

Every output is a deterministic function of the inputs and ``as_of`` and is
replaced as a whole, so a rerun, or a restart after a stop, ends in the same
state as one uninterrupted run, and other days' reports and outboxes are never
touched.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.functions.timeutil import end_of_day_utc
from crossline.operators.crosses import DROP, GOLDEN
from crossline.operators.many_runs import RUN, ManyRuns
from crossline.operators.ingest import bar_rejects, current_bars, parse_company_info, upsert_bars
from crossline.operators.notify import (DEFAULT_SENDER, OUTBOX_COLUMNS, attachment_name, changes_digest,
                                        daily_outbox, digest_text, outbox, recipients, report_status)
from crossline.operators.report import daily_report
from crossline.operators.scan import SIGNAL_COLUMNS, Screener
from crossline.operators.screening import no_company_info, ticker_quarantine
from crossline.operators.snapshots import latest_snapshot
from crossline.params import DROP as DROP_PARAMS, GOLDEN as GOLDEN_PARAMS
from crossline.params import ScanParams, as_date
from crossline.plans.inputs import RawInputs
from crossline.session import materialize
from crossline.sinks.files import (report_records, write_attachment, write_dated_report, write_day_table, write_signal_file,
                                   write_table, write_ticker_list)
from crossline.sinks.paths import day_dir, is_complete
from crossline.sources.files import read_dated_report, read_signal_file, read_ticker_list


# Run dates computed together by a backfill: each bar is copied into at most
# this many run dates' windows at once.
BACKFILL_BLOCK_DAYS = 31


def run_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every calendar day of a range, both ends included."""
    first, last = as_date(first), as_date(last)
    if last < first:
        raise ValueError("to_date is before from_date")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def run_daily(spark: SparkSession, inputs: RawInputs, as_of: dt.date, out_root: str,
              golden: ScanParams = GOLDEN_PARAMS, drop: ScanParams = DROP_PARAMS,
              sender: str = DEFAULT_SENDER) -> DataFrame:
    """Screen, scan both factors, write the report and the outbox for one date.

    Returns the day's report as written.
    """
    as_of = as_date(as_of)
    out = out_root.rstrip("/")
    screener = Screener(inputs.current_bars(), inputs.company_info, inputs.index_members, as_of,
                        index_code=golden.index_code, min_market_cap=golden.min_market_cap)

    screened = materialize(screener.screened)
    write_ticker_list(screened, f"{out}/screened_tickers")

    signals = materialize(screener.signals_with_company(golden, drop))
    golden_rows = signals.where(F.col("factor") == GOLDEN).select(*SIGNAL_COLUMNS)
    drop_rows = signals.where(F.col("factor") == DROP).select(*SIGNAL_COLUMNS)
    write_signal_file(golden_rows, f"{out}/golden_cross_results", GOLDEN)
    write_signal_file(drop_rows, f"{out}/drop_cross_results", DROP)

    write_dated_report(daily_report(golden_rows, drop_rows), f"{out}/reports", as_of)
    written = read_dated_report(spark, f"{out}/reports", as_of)

    if not written.isEmpty():
        publish_attachment(written, as_of, f"{out}/attachments")

    if inputs.subscribers is not None:
        publish_outbox(spark, inputs.subscribers, f"{out}/reports", as_of, f"{out}/outbox",
                       golden.lookback_days, sender)

    rejects = ticker_quarantine(screener.universe, screener.snapshots, screened,
                                screener.priced_tickers(golden.window_days))
    write_table(rejects, f"{out}/ticker_rejects")
    write_table(bar_rejects(inputs.daily_bars), f"{out}/bar_rejects")
    return written


def publish_screening(screener: Screener, out_root: str) -> DataFrame:
    """Write the screened ticker list and the tickers without company information.

    Writes ``screened_tickers/`` (CSV with a header) and ``ticker_rejects/``
    under ``out_root``, both replaced; returns the screened tickers as stored.
    """
    out = out_root.rstrip("/")
    screened = materialize(screener.screened)
    write_ticker_list(screened, f"{out}/screened_tickers")
    write_table(no_company_info(screener.universe, screener.snapshots), f"{out}/ticker_rejects")
    return screened


def publish_scan(screener: Screener, params: ScanParams, path: str) -> DataFrame:
    """Scan one factor and replace its display signal file at ``path``; returns the signals."""
    signals = materialize(screener.scan(params))
    write_signal_file(signals, path, params.factor)
    return signals


def publish_report(spark: SparkSession, golden: DataFrame, drop: DataFrame, root: str,
                   as_of: dt.date) -> DataFrame:
    """Write the report of ``as_of`` under ``root``, replacing that day only; returns it as written."""
    write_dated_report(daily_report(golden, drop), root, as_of)
    return read_dated_report(spark, root, as_of).orderBy("company_name")


def publish_attachment(report: DataFrame, as_of: dt.date, folder: str) -> DataFrame:
    """Write the report of ``as_of`` as the file that the mail attaches; returns its records."""
    as_of = as_date(as_of)
    name = report.sparkSession.range(1).select(attachment_name(F.lit(as_of))).first()[0]
    records = materialize(report_records(report))
    write_attachment(records, folder, name)
    return records.select(F.lit(name).alias("file_name"), "record_number", "record")


def publish_outbox(spark: SparkSession, subscribers: DataFrame, report_root: str, as_of: dt.date,
                   out_root: str, lookback_days: int | None = GOLDEN_PARAMS.lookback_days,
                   sender: str = DEFAULT_SENDER) -> DataFrame:
    """Write the outbox of ``as_of`` from the report file as stored; returns the outbox.

    Whether the report is attached is decided by reading the written file: a
    missing or blank file is a day without crosses, any other read failure
    stops the run.
    """
    as_of = as_date(as_of)
    written = read_dated_report(spark, report_root, as_of)
    digest = digest_text(report_status(written, as_of), lookback_days)
    messages = daily_outbox(subscribers, digest, as_of, sender)
    write_day_table(messages.drop("report_date"), out_root, as_of)
    return read_outbox(spark, out_root, [as_of])


def read_outbox(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """Stored outbox messages of ``days``; the day folders are pruned by ``report_date``."""
    stored = spark.read.option("basePath", root).parquet(root)
    return stored.where(F.col("report_date").isin(*days)).select(*OUTBOX_COLUMNS)


def run_outputs(spark: SparkSession, out_root: str, as_of: dt.date) -> DataFrame:
    """The outputs a daily run left under ``out_root``, each read back with its row count.

    Each file is read the way its consumer reads it (CSV files by header,
    tables as Parquet), so a count of 0 for a file that should have rows, or
    a read failure, shows a broken run.
    """
    as_of = as_date(as_of)
    out = out_root.rstrip("/")
    outputs = {
        "screened_tickers": read_ticker_list(spark, f"{out}/screened_tickers"),
        "golden_cross_results": read_signal_file(spark, f"{out}/golden_cross_results", GOLDEN),
        "drop_cross_results": read_signal_file(spark, f"{out}/drop_cross_results", DROP),
        "report": read_dated_report(spark, f"{out}/reports", as_of),
        "outbox": read_outbox(spark, f"{out}/outbox", [as_of]),
        "ticker_rejects": spark.read.parquet(f"{out}/ticker_rejects"),
        "bar_rejects": spark.read.parquet(f"{out}/bar_rejects"),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
              for name, df in outputs.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def read_reports(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """Reports of ``days`` under ``root`` as one table with ``report_date``."""
    frames = [read_dated_report(spark, root, d).select(F.lit(d).alias("report_date"), "*")
              for d in days]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def report_backfill(spark: SparkSession, inputs: RawInputs, from_date: dt.date, to_date: dt.date,
                    out_root: str, golden: ScanParams = GOLDEN_PARAMS,
                    drop: ScanParams = DROP_PARAMS, block_days: int = BACKFILL_BLOCK_DAYS) -> DataFrame:
    """Write the report of every date in the range, each as if run on that date.

    Bars are made current once for the union of all scan windows, and company
    payloads are parsed once; both are kept in the checkpoint folder.  The
    reports of up to ``block_days`` pending dates are then computed in one
    plan (see :mod:`crossline.operators.many_runs`) and kept as one small
    table, from which each day's report file is written to its own folder.
    Days whose report folder has committed are skipped, so a stopped backfill
    resumes without missing or doubled days, and the result does not depend
    on the order days are processed in.
    """
    days = run_dates(from_date, to_date)
    widest = max(golden.window_days, drop.window_days)
    root = f"{out_root.rstrip('/')}/reports"
    pending = [d for d in days if not is_complete(spark, day_dir(root, d))]
    if pending:
        bars = materialize(current_bars(
            inputs.bars_between(pending[0] - dt.timedelta(days=widest), pending[-1]), cluster_by_ticker=False))
        parsed = materialize(parse_company_info(
            inputs.company_info.where(F.col("fetched_at") < end_of_day_utc(pending[-1]))))
    for start in range(0, len(pending), block_days):
        block = pending[start:start + block_days]
        runs = ManyRuns(bars, parsed, inputs.index_members, block, index_code=golden.index_code,
                        min_market_cap=golden.min_market_cap)
        reports = materialize(runs.reports(golden, drop))
        for day in block:
            write_dated_report(reports.where(F.col(RUN) == F.lit(day)).drop(RUN), root, day)
    return read_reports(spark, root, days)


def outbox_backfill(spark: SparkSession, inputs: RawInputs, from_date: dt.date, to_date: dt.date,
                    out_root: str, sender: str = DEFAULT_SENDER,
                    golden: ScanParams = GOLDEN_PARAMS, drop: ScanParams = DROP_PARAMS) -> DataFrame:
    """Outbox of every date in the range, from the backfilled reports.

    The reports' row counts give one digest row per date, kept as a small
    table; each day's outbox is the recipients with that day's date joined to
    that day's digest (broadcast: one row), so a day's job reads the
    recipients once and never the other days' reports.  Each day's outbox
    folder is written on its own, and committed days are skipped on resume.
    """
    days = run_dates(from_date, to_date)
    reports = report_backfill(spark, inputs, from_date, to_date, out_root, golden, drop)
    counts = reports.groupBy("report_date").agg(F.count(F.lit(1)).alias("row_count"))
    calendar = spark.createDataFrame([(d,) for d in days], "report_date date")
    status = calendar.join(F.broadcast(counts), "report_date", "left").select(
        "report_date",
        (F.coalesce(F.col("row_count"), F.lit(0)) > 0).alias("has_rows"),
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"))
    digests = materialize(digest_text(status, golden.lookback_days))
    root = f"{out_root.rstrip('/')}/outbox"
    for day in days:
        if is_complete(spark, day_dir(root, day)):
            continue
        rows = recipients(inputs.subscribers).withColumn("report_date", F.lit(day))
        messages = outbox(rows, digests.where(F.col("report_date") == F.lit(day)), sender)
        write_day_table(messages.drop("report_date"), root, day)
    return read_outbox(spark, root, days)


def report_changes(spark: SparkSession, inputs: RawInputs, from_date: dt.date, to_date: dt.date,
                   golden: ScanParams = GOLDEN_PARAMS, drop: ScanParams = DROP_PARAMS) -> DataFrame:
    """Companies that entered or left the daily report from one run date to the next.

    The reports of the range and of the day before are computed in one plan
    (:class:`~crossline.operators.many_runs.ManyRuns`); each run date's report
    is then fully joined with the previous run date's on the company name.
    ``entered`` rows carry the new report's cross dates, ``left`` rows the
    previous report's.
    """
    days = run_dates(as_date(from_date) - dt.timedelta(days=1), to_date)
    return _changes_between(*_feeds(inputs, days, golden, drop), inputs.index_members, days, golden, drop)


def _feeds(inputs: RawInputs, days: list[dt.date], golden: ScanParams, drop: ScanParams) -> tuple[DataFrame, DataFrame]:
    """Current bars and parsed company fetches for the runs of ``days``, stored once."""
    widest = max(golden.window_days, drop.window_days)
    bars = materialize(current_bars(inputs.bars_between(days[0] - dt.timedelta(days=widest), days[-1]),
                                    cluster_by_ticker=False))
    return bars, materialize(parse_company_info(
        inputs.company_info.where(F.col("fetched_at") < end_of_day_utc(days[-1]))))


def _changes_between(bars: DataFrame, parsed: DataFrame, index_members: DataFrame, days: list[dt.date],
                     golden: ScanParams = GOLDEN_PARAMS, drop: ScanParams = DROP_PARAMS) -> DataFrame:
    """Companies that entered or left from each of ``days`` to the next."""
    runs = ManyRuns(bars, parsed, index_members, days, index_code=golden.index_code,
                    min_market_cap=golden.min_market_cap)
    reports = materialize(runs.reports(golden, drop)).select(
        RUN, "company_name", "golden_cross_date", "drop_cross_date")
    previous = reports.select(
        F.date_add(F.col(RUN), 1).alias(RUN), "company_name",
        F.col("golden_cross_date").alias("_prev_golden"), F.col("drop_cross_date").alias("_prev_drop"))
    joined = reports.join(previous, [RUN, "company_name"], "full_outer").where(
        F.col(RUN).between(F.lit(days[1]), F.lit(days[-1])))
    entered = F.col("_prev_golden").isNull() & F.col("_prev_drop").isNull()
    left = F.col("golden_cross_date").isNull() & F.col("drop_cross_date").isNull()
    change = F.when(entered, F.lit("entered")).when(left, F.lit("left"))
    return joined.select(
        RUN, "company_name", change.alias("change"),
        F.when(entered, F.col("golden_cross_date")).otherwise(F.col("_prev_golden")).alias("golden_cross_date"),
        F.when(entered, F.col("drop_cross_date")).otherwise(F.col("_prev_drop")).alias("drop_cross_date"),
    ).where(F.col("change").isNotNull())


def report_changes_digest(spark: SparkSession, inputs: RawInputs, from_date: dt.date, to_date: dt.date,
                          block_days: int = BACKFILL_BLOCK_DAYS) -> DataFrame:
    """A change digest for every date of the range, also for dates without changes."""
    days = run_dates(from_date, to_date)
    before = [days[0] - dt.timedelta(days=1), *days]
    feeds = _feeds(inputs, before, GOLDEN_PARAMS, DROP_PARAMS)
    # Each block begins with the last day of the one before.
    blocks = [before[start:start + block_days + 1] for start in range(0, len(days), block_days)]
    changes = [materialize(_changes_between(*feeds, inputs.index_members, block).select(RUN, "company_name", "change"))
               for block in blocks]
    return changes_digest(reduce(DataFrame.unionByName, changes), spark.createDataFrame([(d,) for d in days], f"{RUN} date"))


def vintage_screener(inputs: RawInputs, as_of: dt.date, params: ScanParams = GOLDEN_PARAMS) -> Screener:
    """A screener that sees only bars and snapshots that had arrived by ``as_of``."""
    as_of = as_date(as_of)
    bars = current_bars(inputs.bars_loaded_by(as_of))
    return Screener(bars, inputs.company_info, inputs.index_members, as_of,
                    index_code=params.index_code, min_market_cap=params.min_market_cap)


def vintage_daily_report(inputs: RawInputs, as_of: dt.date) -> DataFrame:
    s = vintage_screener(inputs, as_of)
    return daily_report(s.golden_scan(), s.drop_scan())


def new_signals_vs_previous_day(inputs: RawInputs, as_of: dt.date) -> DataFrame:
    """Today's recent crosses that yesterday's run did not have, with today's company details.

    Both run dates are computed in one plan
    (:class:`~crossline.operators.many_runs.ManyRuns`) over the same current
    bars, each with its own snapshots and screening; every screened ticker
    has a snapshot, so yesterday's crosses are exactly its signals.
    """
    as_of = as_date(as_of)
    before = as_of - dt.timedelta(days=1)
    parsed = parse_company_info(inputs.company_info.where(F.col("fetched_at") < end_of_day_utc(as_of)))
    runs = ManyRuns(inputs.current_bars(), parsed, inputs.index_members, [before, as_of])
    crosses = materialize(runs.recent_union())
    keys = ["factor", "ticker", "cross_date"]
    today = crosses.where(F.col(RUN) == F.lit(as_of)).drop(RUN)
    earlier = crosses.where(F.col(RUN) == F.lit(before)).select(*keys)
    details = runs.details().where(F.col(RUN) == F.lit(as_of)).drop(RUN)
    return today.join(earlier, keys, "left_anti").join(details, "ticker").select(
        "factor", "ticker", "company_name", "market_cap_crores", "share_price", "cross_date")


def incremental_daily_scan(spark: SparkSession, inputs: RawInputs, from_date: dt.date,
                           to_date: dt.date, state_root: str, golden: ScanParams = GOLDEN_PARAMS,
                           drop: ScanParams = DROP_PARAMS) -> DataFrame:
    """Advance the scan one date at a time, carrying current bars and snapshots forward.

    State after day ``d`` is (a) the current bars of the scan windows still
    ahead, i.e. with ``trade_date >= d + 1 - window``, and (b) each ticker's
    latest parsed snapshot.  Day ``d`` reads only deliveries and fetches that
    became visible during ``d`` (UTC), merges them into the state, writes the
    new state and the day's signals, and marks the day done.  Older sessions
    than any future window can use are dropped from the state, so it stays the
    size of one window however long the run.  A restart resumes after the
    last finished day.
    """
    days = run_dates(from_date, to_date)
    root = state_root.rstrip("/")
    widest = max(golden.window_days, drop.window_days)
    prev_bars = prev_snaps = None
    start = 0
    for i, day in enumerate(days):
        if is_complete(spark, day_dir(f"{root}/signals", day)):
            start = i + 1
    if start > 0:
        done = days[start - 1]
        prev_bars = spark.read.parquet(day_dir(f"{root}/bars", done))
        prev_snaps = spark.read.parquet(day_dir(f"{root}/snapshots", done))
    for day in days[start:]:
        begin = F.lit(_utc_midnight(day))
        end = F.lit(_utc_midnight(day + dt.timedelta(days=1)))
        if prev_bars is None:
            arriving_bars = inputs.daily_bars.where(F.col("loaded_at") < end)
            arriving_info = inputs.company_info.where(F.col("fetched_at") < end)
        else:
            arriving_bars = inputs.daily_bars.where((F.col("loaded_at") >= begin) & (F.col("loaded_at") < end))
            arriving_info = inputs.company_info.where((F.col("fetched_at") >= begin) & (F.col("fetched_at") < end))
        keep_from = F.lit(day + dt.timedelta(days=1) - dt.timedelta(days=widest))
        arriving_bars = arriving_bars.where(F.col("trade_date") >= F.lit(day - dt.timedelta(days=widest)))
        bars = (current_bars(arriving_bars, cluster_by_ticker=False) if prev_bars is None
                else upsert_bars(prev_bars, materialize(arriving_bars)))
        parsed = parse_company_info(arriving_info).select(
            "ticker", "fetched_at", "short_name", "market_cap", "current_price")
        snaps = latest_snapshot(parsed if prev_snaps is None else prev_snaps.unionByName(parsed))
        bars_path = day_dir(f"{root}/bars", day)
        snaps_path = day_dir(f"{root}/snapshots", day)
        write_table(bars, bars_path)
        write_table(snaps, snaps_path)
        day_bars = spark.read.parquet(bars_path)
        day_snaps = spark.read.parquet(snaps_path)
        screener = _SnapshotScreener(day_bars, day_snaps, inputs.index_members, day)
        write_day_table(screener.signals_with_company(golden, drop), f"{root}/signals", day)
        prev_bars = day_bars.where(F.col("trade_date") >= keep_from)
        prev_snaps = day_snaps
    result = spark.read.parquet(f"{root}/signals")
    return result.where(F.col("report_date").between(F.lit(days[0]), F.lit(days[-1]))).select(
        "report_date", "factor", "ticker", "company_name", "market_cap_crores", "share_price",
        "cross_date")


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


class _SnapshotScreener(Screener):
    """A screener whose as-of snapshots are given rather than derived from raw fetches."""

    def __init__(self, bars: DataFrame, snapshots: DataFrame, index_members: DataFrame,
                 as_of: dt.date):
        # Bars and snapshots are the day's state tables as stored, so nothing is copied again.
        super().__init__(bars, None, index_members, as_of, materialize_shared=False)
        self.__dict__["snapshots"] = snapshots


