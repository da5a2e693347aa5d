"""Properties of mean and cross detection over many random series at once.

Each random series is its own ticker in one DataFrame, so one Spark job checks
hundreds of series.  A direct Python implementation of the rules serves as
the brute-force reference.
"""

import datetime as dt
import random
from decimal import Decimal

from crossline.operators.crosses import detect_crosses
from crossline.operators.indicators import moving_averages

START = dt.date(2024, 1, 1)
SCHEMA = "ticker string, exchange_code string, trade_date date, close decimal(18,6)"


def random_series(seed, n_series=150, length=60):
    rng = random.Random(seed)
    series = {}
    for i in range(n_series):
        price, closes = 100.0, []
        for _ in range(length):
            price = max(1.0, price + rng.choice([-2, -1, 0, 0, 1, 2]) * rng.random())
            closes.append(None if rng.random() < 0.04 else round(price, 2))
        if i % 10 == 0:  # flat stretches give ties between the means
            closes[10:40] = [100.0] * 30
        series[f"S{i:03d}.XX"] = closes
    return series


def frame(spark, series, transform=lambda c: c):
    rows = []
    for ticker, closes in series.items():
        for k, c in enumerate(closes):
            value = None if c is None else Decimal(str(transform(Decimal(str(c))))).quantize(Decimal("0.000001"))
            rows.append((ticker, "QAAA", START + dt.timedelta(days=k), value))
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(closes, factor, gaps, fast=7, slow=21):
    closes = [None if c is None else Decimal(str(c)) for c in closes]

    def mean_sum(i, n):
        window = closes[i - n + 1:i + 1] if i >= n - 1 else None
        return None if window is None or any(c is None for c in window) else sum(window)

    signs = []
    for i in range(len(closes)):
        sf, ss = mean_sum(i, fast), mean_sum(i, slow)
        signs.append(None if sf is None or ss is None else (sf * slow > ss * fast) - (sf * slow < ss * fast))
    fired, previous_valid = [], None
    for i, s in enumerate(signs):
        prev = (signs[i - 1] if i else None) if gaps == "strict" else previous_valid
        if s is not None and prev is not None:
            if (factor == "golden" and s == 1 and prev <= 0) or (factor == "drop" and s == -1 and prev >= 0):
                fired.append(i)
        if s is not None:
            previous_valid = s
    return fired


def crosses(spark, df, factor, gaps):
    rows = detect_crosses(moving_averages(df, 7, 21), factor, gaps).collect()
    out = {}
    for r in rows:
        out.setdefault(r["ticker"], []).append((r["cross_date"] - START).days)
    return {t: sorted(v) for t, v in out.items()}


def test_matches_brute_force(spark):
    series = random_series(7)
    df = frame(spark, series)
    for factor in ("golden", "drop"):
        for gaps in ("bridge", "strict"):
            got = crosses(spark, df, factor, gaps)
            for ticker, closes in series.items():
                assert got.get(ticker, []) == brute_force(closes, factor, gaps), (ticker, factor, gaps)


def test_scaling_closes_changes_no_signal(spark):
    series = random_series(11)
    base = frame(spark, series)
    scaled = frame(spark, series, lambda c: c * 3)
    for factor, gaps in (("golden", "bridge"), ("drop", "strict")):
        assert crosses(spark, base, factor, gaps) == crosses(spark, scaled, factor, gaps)


def test_reflection_swaps_factors(spark):
    series = random_series(13)
    base = frame(spark, series)
    mirrored = frame(spark, series, lambda c: Decimal(1000) - c)
    for gaps in ("bridge", "strict"):
        assert crosses(spark, base, "golden", gaps) == crosses(spark, mirrored, "drop", gaps)


def test_no_bar_is_both_golden_and_drop(spark):
    df = frame(spark, random_series(17))
    golden = crosses(spark, df, "golden", "bridge")
    drop = crosses(spark, df, "drop", "strict")
    for ticker in golden:
        assert not set(golden[ticker]) & set(drop.get(ticker, []))


def test_row_order_and_partitioning_change_nothing(spark):
    df = frame(spark, random_series(19))
    shuffled = df.repartition(13).sortWithinPartitions("close")
    assert crosses(spark, df, "golden", "bridge") == crosses(spark, shuffled, "golden", "bridge")
