"""Daily run, backfills and the incremental scan: reruns, resumes and equality with fresh runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crossline.operators.ingest import current_bars
from crossline.operators.report import daily_report
from crossline.operators.scan import Screener
from crossline.plans import daily as plans
from crossline.plans.inputs import RawInputs
from crossline.sinks.paths import day_dir

from .compare import same_rows

D1, D2, D3 = dt.date(2025, 10, 22), dt.date(2025, 10, 23), dt.date(2025, 10, 24)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return RawInputs.from_dir(spark, sf001)


def fresh_report(inputs, day):
    s = Screener(inputs.current_bars(), inputs.company_info, inputs.index_members, day)
    return daily_report(s.golden_scan(), s.drop_scan())


def marker_time(root, day):
    return os.path.getmtime(os.path.join(day_dir(root, day), "_SUCCESS"))


def test_daily_run_rerun_touches_only_its_day(spark, inputs, tmp_path):
    out = str(tmp_path / "run")
    first = plans.run_daily(spark, inputs, D1, out).collect()
    plans.run_daily(spark, inputs, D2, out)
    before = marker_time(f"{out}/reports", D1)
    plans.run_daily(spark, inputs, D2, out)
    assert marker_time(f"{out}/reports", D1) == before
    assert same_rows(first, fresh_report(inputs, D1).collect())[0]
    outbox = spark.read.parquet(day_dir(f"{out}/outbox", D1))
    assert outbox.count() == inputs.subscribers.where(F.col("email").isNotNull()).count()
    for name in ("screened_tickers", "golden_cross_results", "drop_cross_results", "ticker_rejects", "bar_rejects"):
        assert os.path.isdir(os.path.join(out, name))


def test_report_backfill_resumes_without_rewriting(spark, inputs, tmp_path):
    out = str(tmp_path / "backfill")
    plans.report_backfill(spark, inputs, D1, D2, out)
    stamps = {d: marker_time(f"{out}/reports", d) for d in (D1, D2)}
    result = plans.report_backfill(spark, inputs, D1, D3, out)
    assert {d: marker_time(f"{out}/reports", d) for d in (D1, D2)} == stamps
    for day in (D1, D2, D3):
        got = result.where(F.col("report_date") == F.lit(day)).drop("report_date").collect()
        assert same_rows(got, fresh_report(inputs, day).collect())[0], day


def visible_signals(inputs, day):
    s = Screener(current_bars(inputs.bars_loaded_by(day)), inputs.company_info, inputs.index_members, day)
    return s.signals_with_company().select(
        "factor", "ticker", "company_name", "market_cap_crores", "share_price", "cross_date")


def test_incremental_scan_matches_recomputation_and_restarts(spark, inputs, tmp_path):
    state = str(tmp_path / "state")
    plans.incremental_daily_scan(spark, inputs, D1, D2, state)
    result = plans.incremental_daily_scan(spark, inputs, D1, D3, state)
    for day in (D1, D2, D3):
        got = result.where(F.col("report_date") == F.lit(day)).drop("report_date").collect()
        ok, message = same_rows(got, visible_signals(inputs, day).collect())
        assert ok, (day, message)


def test_backfill_blocks_equal_single_day_runs(spark, inputs, tmp_path):
    first, last = dt.date(2025, 10, 14), dt.date(2025, 10, 22)
    result = plans.report_backfill(spark, inputs, first, last, str(tmp_path / "blocks"), block_days=4)
    day = first
    while day <= last:
        got = result.where(F.col("report_date") == F.lit(day)).drop("report_date").collect()
        ok, message = same_rows(got, fresh_report(inputs, day).collect())
        assert ok, (day, message)
        day += dt.timedelta(days=1)


def test_report_changes_follow_the_single_day_reports(spark, inputs):
    first, last = dt.date(2025, 10, 21), dt.date(2025, 10, 23)
    got = plans.report_changes(spark, inputs, first, last).collect()
    names = {}
    day = first - dt.timedelta(days=1)
    while day <= last:
        names[day] = {r["company_name"] for r in fresh_report(inputs, day).collect()}
        day += dt.timedelta(days=1)
    expected = set()
    for day in sorted(names)[1:]:
        before = names[day - dt.timedelta(days=1)]
        expected |= {(day, n, "entered") for n in names[day] - before}
        expected |= {(day, n, "left") for n in before - names[day]}
    assert {(r["report_date"], r["company_name"], r["change"]) for r in got} == expected
    assert len(got) == len(expected)


def test_outbox_backfill_has_every_recipient_each_day_and_resumes(spark, inputs, tmp_path):
    out = str(tmp_path / "outbox")
    plans.outbox_backfill(spark, inputs, D1, D2, out)
    stamps = {d: marker_time(f"{out}/outbox", d) for d in (D1, D2)}
    result = plans.outbox_backfill(spark, inputs, D1, D3, out)
    assert {d: marker_time(f"{out}/outbox", d) for d in (D1, D2)} == stamps
    recipients = inputs.subscribers.where(F.col("email").isNotNull()).count()
    for day in (D1, D2, D3):
        rows = result.where(F.col("report_date") == F.lit(day)).collect()
        assert len(rows) == recipients
        has_rows = fresh_report(inputs, day).count() > 0
        assert {r["attachment_name"] is not None for r in rows} == {has_rows}
