"""Ingest rules over small rows with odd values."""

import datetime as dt

from crossline.operators.ingest import bar_rejects, clean_universe, company_info_rejects, current_bars
from crossline.operators.ingest import parse_company_info
from crossline.sources.tables import COMPANY_INFO, DAILY_BARS, INDEX_MEMBERS

D = dt.date(2025, 1, 2)
T0 = dt.datetime(2025, 1, 2, 18, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2025, 1, 3, 18, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 1, 4, 18, 0, tzinfo=dt.timezone.utc)
NAN = float("nan")
INF = float("inf")


def bar(ticker, loaded_at, o=10.0, h=11.0, low=9.0, c=10.5, v=100, day=D):
    return (ticker, day, o, h, low, c, v, "QAAA", loaded_at)


def test_latest_valid_version_wins(spark):
    rows = [
        bar("A", T0, c=10.0), bar("A", T1, c=11.0), bar("A", T1, c=11.0),  # repeat
        bar("A", T2, c=-1.0),                                              # bad, later
        bar("B", T0, c=NAN), bar("C", T0, h=8.0, low=9.0), bar("D", T0, o=INF),
        bar("E", T0, v=-5), bar("F", T0, o=None, h=None, low=None), bar("G", T0, h=NAN, low=9.0),
    ]
    raw = spark.createDataFrame(rows, DAILY_BARS)
    current = {r.ticker: r for r in current_bars(raw).collect()}
    assert current["A"].close == 11.0 and current["A"].loaded_at.replace(tzinfo=None) == T1.replace(tzinfo=None)
    assert current["B"].close is None
    assert set(current) == {"A", "B", "F", "G"}
    reasons = {(r.ticker, r.reason) for r in bar_rejects(raw).collect()}
    assert reasons == {("A", "non_positive_price"), ("C", "high_below_low"),
                       ("D", "non_finite_price"), ("E", "negative_volume")}


def test_upsert_is_idempotent(spark):
    raw = spark.createDataFrame([bar("A", T0), bar("A", T1, c=12.0)], DAILY_BARS)
    once = current_bars(raw)
    twice = current_bars(once.unionByName(raw))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_company_info_parsing_and_rejects(spark):
    # Made-up payloads; the second fetch of X repeats the first exactly.
    rows = [
        ("X", T0, '{"shortName": "Xeno", "marketCap": 5000, "currentPrice": 1.5}'),
        ("X", T0, '{"shortName": "Xeno", "marketCap": 5000, "currentPrice": 1.5}'),
        ("Y", T0, '{"shortName": "Yak", "marketCap": 0}'),
        ("Z", T0, '{"shortName": "Zed", "marketCap": 1'),
        ("W", T0, '["not", "an", "object"]'),
    ]
    raw = spark.createDataFrame(rows, COMPANY_INFO)
    parsed = {r.ticker: r for r in parse_company_info(raw).collect()}
    assert set(parsed) == {"X", "Y"}
    assert parsed["Y"].market_cap == 0 and parsed["X"].current_price == 1.5
    rejects = {(r.ticker, r.reason, r.payload_length) for r in company_info_rejects(raw).collect()}
    assert rejects == {("Z", "invalid_json", len(rows[3][2])), ("W", "not_an_object", len(rows[4][2]))}


def test_universe_keeps_every_ticker_once(spark):
    # Made-up member rows: padded, CRLF-ended, repeated and blank tickers.
    rows = [("A&B", ".NS", "A&B.NS\r", "IDX1"), ("C-D", ".NS", " C-D.NS", "IDX1"),
            ("3E", None, "3E.NS", "IDX1"), ("3E", None, "3E.NS", "IDX1"),
            ("X", ".NS", None, "IDX1"), ("Y", ".NS", "  ", "IDX2")]
    clean = clean_universe(spark.createDataFrame(rows, INDEX_MEMBERS)).collect()
    assert sorted((r.index_code, r.ticker) for r in clean) == [
        ("IDX1", "3E.NS"), ("IDX1", "A&B.NS"), ("IDX1", "C-D.NS")]
