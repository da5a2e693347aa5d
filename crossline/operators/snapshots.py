"""As-of company snapshots: the latest parsed fetch no later than a run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.timeutil import end_of_day_utc
from crossline.operators.ingest import parse_company_info
from crossline.params import as_date

AS_OF_COLUMNS = ("ticker", "fetched_at", "short_name", "market_cap", "current_price")


def latest_snapshot(parsed: DataFrame, columns=AS_OF_COLUMNS) -> DataFrame:
    """Per ticker, the parsed snapshot with the greatest ``fetched_at``.

    ``max_by`` is an aggregate with partial results, so each map task
    keeps one candidate per ticker before the shuffle.
    """
    rest = [c for c in columns if c != "ticker"]
    return (
        parsed.groupBy("ticker")
        .agg(F.max_by(F.struct(*rest), F.col("fetched_at")).alias("s"))
        .select("ticker", *[F.col(f"s.{c}").alias(c) for c in rest])
    )


def company_info_as_of(raw_info: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ticker's latest valid snapshot fetched before ``as_of + 1`` day, 00:00 UTC.

    The cut-off is applied to the raw table first, so it reaches the Parquet
    scan as a pushed filter and later fetches are never parsed.
    """
    cutoff = end_of_day_utc(as_date(as_of))
    visible = raw_info.where(F.col("fetched_at") < cutoff)
    return latest_snapshot(parse_company_info(visible))
