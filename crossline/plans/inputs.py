"""The raw inputs of a run, with helpers to derive and reuse current tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.functions.timeutil import end_of_day_utc
from crossline.operators.ingest import current_bars
from crossline.params import as_date
from crossline.sources.tables import Tables


@dataclass
class RawInputs:
    """Raw feeds: bar deliveries, company fetches, index members and subscribers."""

    daily_bars: DataFrame
    company_info: DataFrame
    index_members: DataFrame
    subscribers: DataFrame | None = None
    exchanges: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "RawInputs":
        t = Tables(spark, tables_dir)
        return cls(t.daily_bars, t.company_info, t.index_members, t.subscribers, t.exchanges)

    def current_bars(self) -> DataFrame:
        """Current bars in no particular partitioning: scans and histories store them first."""
        return current_bars(self.daily_bars, cluster_by_ticker=False)

    def bars_loaded_by(self, day: dt.date) -> DataFrame:
        """Raw bar deliveries that had arrived by the end of ``day`` (UTC)."""
        return self.daily_bars.where(F.col("loaded_at") < end_of_day_utc(as_date(day)))

    def bars_between(self, first: dt.date, end: dt.date) -> DataFrame:
        """Raw deliveries for sessions ``first <= trade_date < end``."""
        d = F.col("trade_date")
        return self.daily_bars.where((d >= F.lit(first)) & (d < F.lit(end)))
