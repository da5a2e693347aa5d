"""CSV files, the grouped report, the outbox and dated writes."""

import datetime as dt
import os

import pytest

from crossline.operators.notify import daily_outbox, digest_text, report_status
from crossline.operators.report import REPORT_COLUMNS, combine_values, daily_report, merge_signals_outer
from crossline.operators.report import report_by_ticker
from crossline.sinks.files import write_dated_report, write_signal_file
from crossline.sinks.paths import day_dir
from crossline.sources.files import (read_csv_or_empty, read_dated_report, read_signal_file,
                                     read_universe_file)
from pyspark.sql import functions as F

SIGNALS = "ticker string, company_name string, market_cap_crores double, share_price double, cross_date date"
D1, D2, D3 = dt.date(2025, 10, 20), dt.date(2025, 10, 21), dt.date(2025, 10, 22)


def signals(spark, rows):
    return spark.createDataFrame(rows, SIGNALS)


@pytest.mark.parametrize("content", [None, b"", b"\n", b"email\n"])
def test_missing_or_blank_file_is_empty(spark, tmp_path, content):
    path = tmp_path / "recipients.csv"
    if content is not None:
        path.write_bytes(content)
    df = read_csv_or_empty(spark, str(path), {"email": "string"})
    assert df.columns == ["email"] and df.count() == 0


def test_signal_file_binds_by_header_and_reads_na(spark, tmp_path):
    path = tmp_path / "golden.csv"
    path.write_text("Golden Cross Date,Company Name,Share Price (rupees),Market Cap (crores)\n"
                    "2025-10-20,N/A,12.5,N/A\n2025-10-21,Acme,N/A,2.5\n")
    rows = sorted((tuple(r) for r in read_signal_file(spark, str(path), "golden").collect()),
                  key=lambda r: r[3])
    assert rows == [(None, None, 12.5, D1), ("Acme", 2.5, None, D2)]


def test_universe_file_without_header_keeps_every_row(spark, tmp_path):
    # Made-up member file with CRLF endings and no final newline.
    path = tmp_path / "members.csv"
    path.write_bytes(b"A&B,.NS,A&B.NS\r\nC-D,.NS,C-D.NS\r\n3E,.NS,3E.NS")
    assert sorted(r.ticker for r in read_universe_file(spark, str(path)).collect()) == [
        "3E.NS", "A&B.NS", "C-D.NS"]


def test_signal_file_round_trip(spark, tmp_path):
    rows = [("A.NS", "Acme", 1105074.5234458, 12.25, D1), ("B.NS", None, None, 0.1, D2),
            ("C.NS", "Cee", 12345678.0, None, D3)]
    path = str(tmp_path / "golden")
    write_signal_file(signals(spark, rows), path, "golden")
    back = sorted((tuple(r) for r in read_signal_file(spark, path, "golden").collect()), key=repr)
    assert back == sorted(((r[1], r[2], r[3], r[4]) for r in rows), key=repr)
    write_signal_file(signals(spark, []), path, "golden")
    assert read_signal_file(spark, path, "golden").count() == 0


def test_combine_values_orders_distinct_values(spark):
    rows = [("T1", "Co", None, None, D1), ("T2", "Co", 2.0, None, D2), ("T1", "Co", 1.0, None, D3),
            ("T3", "Solo", None, 5.0, D1), ("T4", None, 3.0, 3.0, D1)]
    df = signals(spark, rows)
    out = {r.company_name: r for r in combine_values(
        df, "company_name", {"ticker": F.col("ticker"), "market_cap_crores": F.col("market_cap_crores").cast("string"),
                             "share_price": F.col("share_price").cast("string")}).collect()}
    assert set(out) == {"Co", "Solo"}
    assert out["Co"].ticker == "T1, T2" and out["Co"].market_cap_crores == "1.0, 2.0"
    assert out["Co"].share_price is None and out["Solo"].share_price == "5.0"


def test_daily_report_merges_both_sides(spark):
    golden = signals(spark, [("G.NS", "Gold", 2.5, 10.0, D1), ("B.NS", "Both", 1.0, 1.0, D2),
                             ("N.NS", None, None, None, D3), ("S1.NS", "Same", 1.0, 2.0, D1),
                             ("S2.NS", "Same", 3.0, 4.0, D1)])
    drop = signals(spark, [("D.NS", "Drop", 5.0, 6.0, D1), ("B.NS", "Both", 1.0, 1.0, D3)])
    report = daily_report(golden, drop)
    assert tuple(report.columns) == REPORT_COLUMNS
    rows = report.collect()
    assert [r.company_name for r in rows] == ["Both", "Drop", "Gold", "N.NS", "Same"]
    by = {r.company_name: r for r in rows}
    assert (by["Both"].golden_cross_date, by["Both"].drop_cross_date) == ("2025-10-21", "2025-10-22")
    assert by["Drop"].golden_cross_date is None and by["Drop"].ticker == "D.NS"
    assert by["Same"].ticker == "S1.NS, S2.NS" and by["Same"].market_cap_crores == "1.0, 3.0"
    assert by["N.NS"].market_cap_crores is None
    merged = merge_signals_outer(golden, drop)
    assert "N.NS" not in {r.company_name for r in merged.collect()}
    assert {r.ticker for r in report_by_ticker(golden, drop).collect()} == {
        "G.NS", "B.NS", "N.NS", "S1.NS", "S2.NS", "D.NS"}


def test_empty_sides_give_six_columns(spark):
    empty = signals(spark, [])
    report = daily_report(empty, empty)
    assert tuple(report.columns) == REPORT_COLUMNS and report.count() == 0


def test_dated_report_rerun_replaces_only_that_day(spark, tmp_path):
    root = str(tmp_path / "reports")
    full = daily_report(signals(spark, [("G.NS", "Gold", 2.5, 10.0, D1)]), signals(spark, []))
    empty = daily_report(signals(spark, []), signals(spark, []))
    write_dated_report(full, root, D1)
    write_dated_report(full, root, D2)
    write_dated_report(empty, root, D2)
    assert read_dated_report(spark, root, D1).count() == 1
    assert read_dated_report(spark, root, D2).count() == 0
    assert os.path.isdir(day_dir(root, D2))
    assert read_dated_report(spark, root, D3).count() == 0


def test_outbox_without_rows_has_no_attachment(spark):
    # Made-up addresses; one repeats and one is missing.
    subscribers = spark.createDataFrame([(1, "a@example.com"), (2, None), (3, "a@example.com")],
                                        "subscriber_id long, email string")
    empty = daily_report(signals(spark, []), signals(spark, []))
    digest = digest_text(report_status(empty, D1), 10)
    rows = daily_outbox(subscribers, digest, D1).collect()
    assert len(rows) == 2 and all(r.attachment_name is None for r in rows)
    assert "last 10 days" in rows[0].body and "No attachment" in rows[0].body
    full = daily_report(signals(spark, [("G.NS", "Gold", 2.5, 10.0, D1)]), signals(spark, []))
    digest = digest_text(report_status(full, D1), None).collect()[0]
    assert digest.attachment_name == "MA Cross results on 2025_10_20.csv"
    assert "recent lookback window" in digest.body and digest.attachment_name in digest.body
