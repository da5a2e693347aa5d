"""Scan parameters and their defaults.

The defaults decide which crosses fire, so they follow the screener's
published settings: 7- and 21-bar means, a 10-day look-back and a market
capitalisation threshold of 1000 in listing currency units.  The golden scan
loads 40 calendar days of warm-up and bridges gaps in the means; the drop scan
loads only 21 days of warm-up and lets a missing mean block a cross.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

DEFAULT_AS_OF = dt.date(2025, 10, 25)
DEFAULT_LOOKBACK_DAYS = 10
DEFAULT_MIN_MARKET_CAP = 1000
DEFAULT_FAST = 7
DEFAULT_SLOW = 21
GOLDEN_WARMUP_DAYS = 40
DROP_WARMUP_DAYS = 21

BRIDGE = "bridge"
STRICT = "strict"


@dataclass(frozen=True)
class ScanParams:
    """Everything that decides one factor's scan."""

    factor: str
    warmup_days: int
    gaps: str
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    min_market_cap: int = DEFAULT_MIN_MARKET_CAP
    fast: int = DEFAULT_FAST
    slow: int = DEFAULT_SLOW
    index_code: str | None = None

    def __post_init__(self) -> None:
        if self.factor not in ("golden", "drop"):
            raise ValueError(f"unknown factor {self.factor!r}")
        if self.gaps not in (BRIDGE, STRICT):
            raise ValueError(f"unknown gap policy {self.gaps!r}")
        if not 0 < self.fast < self.slow:
            raise ValueError("need 0 < fast < slow")

    @property
    def window_days(self) -> int:
        """Calendar days of bars loaded before the run date."""
        return self.lookback_days + self.warmup_days

    def with_(self, **changes) -> "ScanParams":
        return replace(self, **changes)


GOLDEN = ScanParams(factor="golden", warmup_days=GOLDEN_WARMUP_DAYS, gaps=BRIDGE)
DROP = ScanParams(factor="drop", warmup_days=DROP_WARMUP_DAYS, gaps=STRICT)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
