"""Portfolios, event studies and expected ranges on small series, against written answers and plain loops."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from crossline.operators import cross_studies, portfolio
from crossline.operators.shortlist import heavy_trading, new_highs

from .series import START

DAY = lambda n: START + dt.timedelta(days=n)
FLAGGED = "exchange_code string, ticker string, trade_date date, close decimal(18,6), factor string"


def flagged(spark, closes, crosses, venues=None):
    """``closes`` by ticker, ``crosses`` by ticker and day."""
    rows = [((venues or {}).get(ticker, "QA"), ticker, DAY(day), None if close is None else float(close), crosses.get((ticker, day)))
            for ticker, series in closes.items() for day, close in enumerate(series)]
    frame = spark.createDataFrame(rows, FLAGGED.replace("decimal(18,6)", "double"))
    return frame.withColumn("close", F.col("close").cast("decimal(18,6)"))


def returns(series):
    """A ticker's return by day, where it has one."""
    found, before = {}, None
    for day, close in enumerate(series):
        if close is not None:
            if before is not None and 0.5 <= close / before <= 2:
                found[day] = close / before - 1
            before = close
    return found


def random_market(seed, tickers=14, days=40):
    dice = random.Random(seed)
    closes, crosses = {}, {}
    for name in range(tickers):
        price, series, ticker = 50.0, [], f"T{name:02}"
        for day in range(days):
            price = round(price * dice.uniform(0.9, 1.12), 6)
            series.append(None if dice.random() < 0.08 else price)
            if dice.random() < 0.15:
                crosses[ticker, day] = dice.choice(["golden", "golden", "drop"])
        closes[ticker] = series
    return closes, crosses


@pytest.mark.parametrize("positions", [1, 3])
def test_portfolios_equal_a_walk_through_all_tickers(spark, positions):
    closes, crosses = random_market(positions)
    changes = {ticker: returns(series) for ticker, series in closes.items()}
    cash, worth, expected = 1.0, {}, []
    for day in range(40):
        worth = {ticker: w * (1 + changes[ticker].get(day, 0)) for ticker, w in worth.items()}
        sold = [ticker for ticker in worth if crosses.get((ticker, day)) == "drop"]
        cash += sum(worth.pop(ticker) for ticker in sold)
        wanted = [t for t in sorted(closes) if crosses.get((t, day)) == "golden" and t not in worth][:positions - len(worth)]
        price = cash / (positions - len(worth)) if wanted else 0
        worth |= {ticker: price for ticker in wanted}
        cash -= price * len(wanted)
        expected.append((DAY(day), len(wanted), len(sold), len(worth), pytest.approx(cash + sum(worth.values()))))
    got = portfolio.limited_capital_backtest(flagged(spark, closes, crosses), positions).orderBy("trade_date").collect()
    assert [tuple(row)[1:] for row in got] == expected
    assert sum(row.bought for row in got) > 2


def test_portfolios_of_exchanges_are_apart_and_idle_ones_keep_their_cash(spark):
    rows = flagged(spark, {"A": [10, 11, 22], "B": [5, 5, 5]}, {("A", 0): "golden"}, {"B": "QB"})
    got = {(r.exchange_code, r.trade_date): r.value for r in portfolio.limited_capital_backtest(rows, 2).collect()}
    assert got[("QA", DAY(2))] == pytest.approx(1.6) and got[("QB", DAY(2))] == 1 and len(got) == 6
    assert portfolio.limited_capital_backtest(rows.limit(0)).count() == 0


def test_event_study_equals_plain_means(spark):
    closes, crosses = random_market(7)
    venues = {ticker: "QA" if ticker < "T05" else "QB" for ticker in closes}
    changes = {ticker: returns(series) for ticker, series in closes.items()}
    market = {}
    for ticker, found in changes.items():
        for day, change in found.items():
            market.setdefault((venues[ticker], day), []).append(change)
    excess = {(t, d): c - statistics.fmean(market[venues[t], d]) for t, found in changes.items() for d, c in found.items()}
    expected = {}
    for factor in ("golden", "drop"):
        total = 0.0
        for offset in range(-3, 5):
            known = [excess[t, d + offset] for (t, d), f in crosses.items() if f == factor and (t, d + offset) in excess]
            total += statistics.fmean(known)
            expected[factor, offset] = (len(known), pytest.approx(statistics.fmean(known)),
                                        pytest.approx(statistics.stdev(known) / len(known) ** 0.5), pytest.approx(total))
    got = cross_studies.cross_event_study(flagged(spark, closes, crosses, venues), 3, 4).collect()
    assert {(r.factor, r.session_offset): tuple(r)[2:] for r in got} == expected


def test_a_single_cross_has_no_standard_error(spark):
    rows = flagged(spark, {"A": [10, 11, 12], "B": [10, 10, 10]}, {("A", 1): "golden"})
    got = cross_studies.cross_event_study(rows, 1, 1).orderBy("session_offset").collect()
    assert [(r.session_offset, r.crosses, r.standard_error) for r in got] == [(0, 1, None), (1, 1, None)]


def test_ranges_learn_only_what_was_known(spark):
    """Changing all closes after a date changes no range of the crosses up to it."""
    closes, crosses = random_market(11, days=60)
    later = {ticker: [c if c is None or day <= 40 else c * 1.5 for day, c in enumerate(series)] for ticker, series in closes.items()}
    ranges = []
    for series in (closes, later):
        rows = cross_studies.cross_price_ranges(flagged(spark, series, crosses), DAY(10), horizon=5, history=8).collect()
        ranges.append({(r.ticker, r.cross_date): (r.low_change, r.high_change) for r in rows})
    known = {key for key in ranges[0] if key[1] <= DAY(40)}
    assert {k: ranges[0][k] for k in known} == {k: ranges[1][k] for k in known} and ranges[0] != ranges[1]
    assert all(low is not None and low <= high for low, high in ranges[0].values())


def test_ranges_of_unmoved_listings_and_before_any_outcome(spark):
    rows = flagged(spark, {"A": [10, 10, 11, 11, 11], "B": [5, 5, 5, 5, 5]}, {("A", 1): "golden", ("A", 2): "drop", ("B", 3): "golden"})
    got = {r.cross_date: r for r in cross_studies.cross_price_ranges(rows, START, horizon=1, history=3).collect()}
    assert got[DAY(1)].low_change is None and got[DAY(1)].outcome == pytest.approx(0.1)
    # By day 3 the outcomes 0.1 and 0 are known; B never moved, so these serve as they are.
    assert got[DAY(3)].past_deviation == 0 and (got[DAY(3)].low_change, got[DAY(3)].high_change) == pytest.approx((0.01, 0.09))


def bars(spark, column, values):
    kind = "long" if column == "volume" else "double"
    return spark.createDataFrame([("A", DAY(day), value) for day, value in enumerate(values)], f"ticker string, trade_date date, {column} {kind}")


def test_a_high_beats_every_close_before_it(spark):
    got = new_highs(bars(spark, "close", [3.0, 1.0, None, 2.0, 4.0, 4.0, 4.0000001, 5.0]), 3)
    assert sorted(r.trade_date for r in got.collect()) == [DAY(4), DAY(7)]


def test_heavy_trading_is_more_than_the_multiple_of_the_mean(spark):
    got = heavy_trading(bars(spark, "volume", [9, None, 1, 2, 6, 14, 0]), 3, 2)
    assert sorted(r.trade_date for r in got.collect()) == [DAY(4), DAY(5)]
