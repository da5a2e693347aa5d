"""Reports and messages of past run dates as they should have been at the time.

Run dates are computed in blocks of up to a month, each block in one plan, and
each day's rows are written under their own ``report_date=...`` folder.  A rerun
replaces the days it covers and no others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.functions.timeutil import end_of_day_utc
from crossline.operators.corrections import (correction_messages, corrections, crosses_to_correct, disputed_signals,
                                              report_readers)
from crossline.operators.ingest import clean_universe, current_bars, parse_company_info
from crossline.operators.many_runs import RUN, ManyRuns
from crossline.operators.membership import membership_periods
from crossline.operators.notify import DEFAULT_SENDER, digest_text, outbox
from crossline.operators.replay import (KnownRuns, active_subscribers, dealt_days, delivered_bars, revised_signals,
                                        subscribed_stretches)
from crossline.params import DEFAULT_LOOKBACK_DAYS, GOLDEN, DROP
from crossline.plans.daily import BACKFILL_BLOCK_DAYS, run_dates
from crossline.plans.inputs import RawInputs
from crossline.session import materialize
from crossline.sinks.files import write_table

#: Messages that a task writes; it sorts them by day in memory.
MESSAGES_PER_TASK = 500_000


def write_by_day(rows: DataFrame, root: str) -> None:
    """Write each ``report_date`` to its own folder, replacing only the days that have rows.

    Rows are dealt out by day and hash, so a day with many rows is written by several tasks.
    """
    _write_days(rows.repartitionByRange(RUN, F.xxhash64(*rows.columns)), root)


def _write_days(rows: DataFrame, root: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(root)


def _read_days(spark: SparkSession, root: str, like: DataFrame, days: list[dt.date]) -> DataFrame:
    stored = spark.read.schema(like.schema).parquet(root)
    return stored.where(F.col(RUN).between(F.lit(days[0]), F.lit(days[-1]))).select(*like.columns)


def _in_blocks(days: list[dt.date], compute: Callable[[list[dt.date]], DataFrame]) -> DataFrame:
    """The stored results of blocks of run dates as one table."""
    blocks = [days[start:start + BACKFILL_BLOCK_DAYS] for start in range(0, len(days), BACKFILL_BLOCK_DAYS)]
    return reduce(DataFrame.unionByName, [materialize(compute(block)) for block in blocks])


def _feeds(inputs: RawInputs, days: list[dt.date]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deliveries for the scan windows of ``days``, their versions by day of arrival, and parsed company fetches."""
    widest = max(GOLDEN.window_days, DROP.window_days)
    raw = inputs.bars_between(days[0] - dt.timedelta(days=widest), days[-1])
    parsed = parse_company_info(inputs.company_info.where(F.col("fetched_at") < end_of_day_utc(days[-1])))
    return raw, materialize(delivered_bars(raw)), materialize(parsed)


def historical_report_replay(spark: SparkSession, inputs: RawInputs, index_changes: DataFrame, from_date: dt.date,
                             to_date: dt.date, out_root: str) -> DataFrame:
    """The report of every date from the members, bars and snapshots of that date; written and read back."""
    days = run_dates(from_date, to_date)
    _, delivered, parsed = _feeds(inputs, days)
    periods = materialize(membership_periods(clean_universe(inputs.index_members), index_changes))
    reports = _in_blocks(days, lambda block: KnownRuns(delivered, parsed, inputs.index_members, block, periods).reports())
    root = f"{out_root.rstrip('/')}/reports"
    write_by_day(reports, root)
    return _read_days(spark, root, reports, days)


def revised_signal_audit(inputs: RawInputs, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Crosses that past runs reported or missed because bars were late or revised, per run date."""
    days = run_dates(from_date, to_date)
    raw, delivered, parsed = _feeds(inputs, days)
    current = materialize(current_bars(raw, cluster_by_ticker=False))
    return _in_blocks(days, lambda block: revised_signals(
        KnownRuns(delivered, parsed, inputs.index_members, block), ManyRuns(current, parsed, inputs.index_members, block)))


def historical_outbox_replay(spark: SparkSession, inputs: RawInputs, index_changes: DataFrame, subscription_changes: DataFrame,
                             from_date: dt.date, to_date: dt.date, out_root: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Messages of every date to those subscribed on it, about the replayed report; written and read back."""
    days = run_dates(from_date, to_date)
    reports = historical_report_replay(spark, inputs, index_changes, from_date, to_date, out_root)
    calendar = spark.createDataFrame([(day,) for day in days], f"{RUN} date")
    status = calendar.join(reports.groupBy(RUN).count(), RUN, "left").select(RUN, F.col("count").isNotNull().alias("has_rows"))
    digests = materialize(digest_text(status, DEFAULT_LOOKBACK_DAYS))
    stretches = materialize(subscribed_stretches(inputs.subscribers, subscription_changes, days[0], days[-1]))
    messages = outbox(dealt_days(stretches, MESSAGES_PER_TASK), digests, sender, keep=("subscriber_id",))
    root = f"{out_root.rstrip('/')}/outbox"
    _write_days(messages, root)
    return _read_days(spark, root, messages, days)


def signal_correction_outbox(spark: SparkSession, inputs: RawInputs, subscription_changes: DataFrame, from_date: dt.date,
                             to_date: dt.date, out_root: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    """One correction per present subscriber whose reports of the range named wrong crosses or missed some.

    Writes the messages, whose ``days_id`` names their set of report days, under
    ``out_root/outbox``.  Under ``out_root/days`` each set has a row for every
    cross date with corrections; its ``cross_date`` and ``read`` name the
    crosses under ``out_root/crosses``.
    """
    days, root = run_dates(from_date, to_date), out_root.rstrip("/")
    raw, delivered, parsed = _feeds(inputs, days)
    current = materialize(current_bars(raw, cluster_by_ticker=False))
    signals = _in_blocks(days, lambda block: disputed_signals(
        KnownRuns(delivered, parsed, inputs.index_members, block), ManyRuns(current, parsed, inputs.index_members, block)))
    readers = materialize(report_readers(active_subscribers(inputs.subscribers, subscription_changes, days), days[-1]))
    write_table(crosses_to_correct(signals, readers), f"{root}/crosses")
    write_table(corrections(signals, readers), f"{root}/days")
    write_table(correction_messages(readers, spark.read.parquet(f"{root}/days"), sender), f"{root}/outbox")
    return spark.read.parquet(f"{root}/outbox")
