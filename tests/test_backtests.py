"""Share-count adjustment and backtests on small series with written answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crossline.operators import backtests, corporate_actions

from .series import START, aligned_frame

DAY = lambda n: START + dt.timedelta(days=n)
ACTIONS = "ticker string, ex_date date, shares_before long, shares_after long, announced_at timestamp"


def actions(spark, *rows):
    return spark.createDataFrame([(t, DAY(day), before, after, dt.datetime(2025, 1, announced)) for t, day, before, after, announced in rows], ACTIONS)


def test_closes_take_every_later_action_once(spark):
    given = actions(spark, ("T.XX", 2, 1, 5, 1), ("T.XX", 2, 1, 2, 3), ("T.XX", 2, 1, 2, 3),    # corrected to one for two
                    ("T.XX", 3, 2, 3, 1), ("T.XX", 4, 0, 3, 1), ("T.XX", 4, None, 3, 1), ("t.xx", 4, 1, 9, 1))
    closes = corporate_actions.adjusted_closes(aligned_frame(spark, [9, None, 10, 10.000001, 7]), corporate_actions.counted_actions(given))
    got = [row.close for row in closes.orderBy("trade_date").collect()]
    assert got == [Decimal("3"), None, Decimal("6.666667"), Decimal("10.000001"), Decimal("7")]


def test_halves_round_away_from_zero(spark):
    half = corporate_actions.counted_actions(actions(spark, ("T.XX", 9, 1, 2, 1)))
    closes = corporate_actions.adjusted_closes(aligned_frame(spark, ["0.000001", "0.000003", "999999999999.999999"]), half)
    assert [str(r.close) for r in closes.orderBy("trade_date").collect()] == ["0.000001", "0.000002", "500000000000.000000"]


def flagged(spark, ticker, closes, crosses):
    factor = F.lit(None).cast("string")
    for day, name in crosses.items():
        factor = F.when(F.col("trade_date") == DAY(day), name).otherwise(factor)
    return aligned_frame(spark, closes, ticker=ticker).withColumn("factor", factor)


def test_an_index_with_a_joiner_and_a_leaver(spark):
    rows = flagged(spark, "A", [10, 11, None, 22, 44.1, 22.05], {1: "golden", 4: "drop"}).unionByName(
        flagged(spark, "B", [10, 10, 12, 12, 12, 6], {}))
    periods = spark.createDataFrame([("I", "A", None, DAY(5)), ("I", "B", DAY(2), None), ("J", "C", None, None)],
                                    "index_code string, ticker string, member_from date, member_to date")
    got = backtests.index_strategy_backtest(rows, periods).orderBy("trade_date").collect()
    # A doubles over a missing session on day 3, which counts; its step on day 4 is beyond belief.
    assert [(r.trade_date, r.members, r.held) for r in got] == [(DAY(1), 1, 0), (DAY(2), 1, 0), (DAY(3), 2, 1), (DAY(4), 1, 0), (DAY(5), 1, 0)]
    assert [r.index_return for r in got] == pytest.approx([0.1, 0.2, 0.5, 0, -0.5])
    assert [r.strategy_return for r in got] == pytest.approx([0, 0, 1, 0, 0])
    assert [r.index_value for r in got] == pytest.approx([1.1, 1.32, 1.98, 1.98, 0.99])
    assert [r.strategy_value for r in got] == pytest.approx([1, 1, 2, 2, 2])


class Walk:
    """A stand-in history with one exchange."""

    def __init__(self, spark, closes):
        self.aligned = aligned_frame(spark, closes, start=dt.date(2024, 1, 1))
        self.bars = self.aligned
        self.homes = self.aligned.select("ticker", "exchange_code").distinct()


def test_no_trade_that_ends_later_affects_the_choice(spark):
    """Changing everything from a quarter's start on leaves its choice and training figures alone."""
    price = lambda day, turn: 100 + (day % 23) * (1 if day % 46 < 23 else -1) + turn * (day % 11)
    chosen = []
    for turn in (0, 3):
        closes = [price(day, turn if day >= 366 else 0) for day in range(460)]
        got = backtests.walk_forward_mean_lengths(Walk(spark, closes), ((2, 5), (3, 8))).collect()
        chosen.append({r.quarter_start: (r.fast, r.slow, r.training_trades, r.training_change) for r in got})
    new_year = dt.date(2025, 1, 1)
    assert chosen[0][new_year] == chosen[1][new_year] and chosen[0][new_year][2] > 3
    assert {q for q in chosen[0] if q <= new_year} == {dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1), new_year}
    assert chosen[0][dt.date(2025, 4, 1)] != chosen[1][dt.date(2025, 4, 1)]
