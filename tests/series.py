"""Builders for small hand-made price series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

START = dt.date(2025, 1, 1)


def aligned_rows(closes, ticker="T.XX", exchange="QAAA", start=START):
    """One aligned row per close on consecutive days; ``None`` is a missing session."""
    return [(ticker, exchange, start + dt.timedelta(days=i),
             None if c is None else Decimal(str(c)).quantize(Decimal("0.000001")))
            for i, c in enumerate(closes)]


def aligned_frame(spark, closes, **kw):
    schema = "ticker string, exchange_code string, trade_date date, close decimal(18,6)"
    return spark.createDataFrame(aligned_rows(closes, **kw), schema)


def bar_numbers(rows, start=START):
    """1-based bar numbers of cross dates."""
    return sorted((r["cross_date"] - start).days + 1 for r in rows)
