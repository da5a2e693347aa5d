"""Plan shape: pushed filters, no Python evaluation, partitioned windows."""

import datetime as dt
import re

from crossline import session
from crossline.operators.ingest import current_bars
from crossline.operators.scan import Screener
from crossline.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def screener(spark, folder, materialize=True):
    t = Tables(spark, folder)
    return Screener(current_bars(t.daily_bars), t.company_info, t.index_members,
                    dt.date(2025, 10, 25), materialize_shared=materialize)


def test_scan_window_reaches_the_parquet_reader(spark, sf001):
    plan = plan_text(screener(spark, sf001, materialize=False).window_bars(50))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date,2025-09-05)" in plan


def test_snapshot_cutoff_reaches_the_parquet_reader(spark, sf001):
    plan = plan_text(screener(spark, sf001, materialize=False).snapshots)
    assert "LessThan(fetched_at,2025-10-26 00:00:00.0)" in plan


def test_no_python_and_partitioned_windows(spark, sf001):
    s = screener(spark, sf001)
    for df in (s.golden_scan(), s.drop_scan(), s.signals_with_company()):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Window [" in plan
        for line in plan.splitlines():
            if "windowspecdefinition(" in line:
                assert "windowspecdefinition(ticker" in line, line
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_text(Tables(spark, sf001).daily_bars.select("ticker", "trade_date").where("trade_date > '2025-01-01'"))
    assert "ReadSchema: struct<ticker:string,trade_date:date>" in plan


def test_history_reads_the_stored_bars_without_another_shuffle(spark, sf001):
    from crossline.operators.history import History

    t = Tables(spark, sf001)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        crosses = History(current_bars(t.daily_bars)).crosses
        crosses.write.format("noop").mode("overwrite").save()
        plan = plan_text(crosses)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Exchange hashpartitioning" not in plan, plan


def test_many_run_dates_window_by_run_date_and_ticker(spark, sf001):
    from crossline.operators.ingest import parse_company_info
    from crossline.operators.many_runs import ManyRuns

    t = Tables(spark, sf001)
    days = [dt.date(2025, 10, 20), dt.date(2025, 10, 21)]
    runs = ManyRuns(current_bars(t.daily_bars), parse_company_info(t.company_info), t.index_members, days)
    plan = plan_text(runs.recent_union())
    # Windows over bars (ordered by session) are per run date and ticker; the
    # only other window orders one ticker's fetch days.
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    over_bars = [line for line in windows if "fetch_day" not in line]
    assert over_bars and all("windowspecdefinition(report_date" in line for line in over_bars)
    assert all("windowspecdefinition(ticker" in line for line in windows if "fetch_day" in line)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_larger_tables_are_stored_in_more_buckets(spark, monkeypatch):
    """A task reads one bucket, so buckets must not grow with the table."""
    monkeypatch.setattr(session, "BUCKET_ROWS", 50)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(100 * partitions).selectExpr("cast(id as string) as ticker")
    stored = session.materialize_by(rows, "ticker")
    assert len(stored.inputFiles()) == 2 * partitions
    assert sorted(stored.collect()) == sorted(rows.collect())


def test_event_study_moves_rows_only_by_ticker(spark, sf001):
    """The exchanges' mean returns are sent to the rows, not the rows to them."""
    from crossline.operators.corporate_actions import adjusted_flags
    from crossline.operators.cross_studies import cross_event_study
    from crossline.operators.history import History

    t = Tables(spark, sf001)
    plan = plan_text(cross_event_study(adjusted_flags(History(current_bars(t.daily_bars)), t.corporate_actions)))
    assert "hashpartitioning(exchange_code" not in plan and plan.count("hashpartitioning(ticker") == 1, plan
