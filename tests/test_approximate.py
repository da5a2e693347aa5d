"""Approximate counts and quantiles stay within their sketches' error bounds of the exact answers."""

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crossline.operators import history as H
from crossline.operators.ingest import current_bars
from crossline.operators.snapshots import company_info_as_of
from crossline.sources.tables import Tables


@pytest.fixture(scope="module")
def history(spark, sf001):
    return H.History(current_bars(Tables(spark, sf001).daily_bars))


def within_rank(values, q, v, accuracy):
    """Whether ``v`` is a value of ``values`` whose rank is within the sketch's error of ``q``."""
    values = sorted(values)
    n = len(values)
    slack = n / accuracy + 1
    below = bisect.bisect_left(values, v)
    at_or_below = bisect.bisect_right(values, v)
    return at_or_below > below and below <= q * n + slack and at_or_below >= q * n - slack


def test_approx_crossing_ticker_count_is_close_to_exact(history):
    exact = {(r["exchange_code"], r["month"]): r["crossing_tickers"]
             for r in H.exchange_cross_summary(history).collect()}
    approx = {(r["exchange_code"], r["month"]): r["approx_crossing_tickers"]
              for r in H.approx_crossing_ticker_count(history).collect()}
    assert set(approx) == set(exact)
    for key, count in exact.items():
        assert abs(approx[key] - count) <= max(1.0, 0.05 * count), key


def test_approx_spread_quantiles_are_within_rank_error(history):
    accuracy = 10_000
    rows = history.averages().where(F.col("ma_fast").isNotNull() & F.col("ma_slow").isNotNull()) \
        .select("exchange_code", (F.col("ma_fast") / F.col("ma_slow") - F.lit(1.0)).alias("rel")).collect()
    by_exchange = defaultdict(list)
    for r in rows:
        by_exchange[r["exchange_code"]].append(r["rel"])
    got = H.approx_spread_quantiles(history.averages(), accuracy=accuracy).collect()
    assert {r["exchange_code"] for r in got} == set(by_exchange)
    for r in got:
        assert within_rank(by_exchange[r["exchange_code"]], r["q"], r["value"], accuracy), tuple(r)


def test_approx_market_cap_quantiles_are_within_rank_error(spark, sf001, history):
    accuracy = 10_000
    snaps = company_info_as_of(Tables(spark, sf001).company_info, dt.date(2025, 10, 25))
    caps = snaps.where(F.col("market_cap") > 0).join(history.homes, "ticker").collect()
    by_exchange = defaultdict(list)
    for r in caps:
        by_exchange[r["exchange_code"]].append(r["market_cap"])
    got = H.approx_market_cap_quantiles(snaps, history.homes, accuracy=accuracy).collect()
    assert {r["exchange_code"] for r in got} == set(by_exchange)
    for r in got:
        assert within_rank(by_exchange[r["exchange_code"]], r["q"], r["value"], accuracy), tuple(r)
