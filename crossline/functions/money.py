"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One crore is ten million units of the listing currency.
UNITS_PER_CRORE = 10_000_000


def market_cap_crores(market_cap: Column) -> Column:
    """Capitalisation in crores as an unrounded double; null for null or zero.

    Zero counts as missing because the information service reports 0 when it
    has no figure.  Negative values are divided like any other.
    """
    return F.when(market_cap != 0, market_cap.cast("double") / F.lit(float(UNITS_PER_CRORE)))
