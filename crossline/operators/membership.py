"""Index membership over time, from the present lists and the log of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("index_code", "ticker")


def membership_periods(universe: DataFrame, changes: DataFrame) -> DataFrame:
    """When each ticker belonged to each index: one row per unbroken period.

    The log is read backwards from the present lists: before a removal the
    ticker was a member, before an addition it was not, and after its last
    change the lists decide.  ``member_from`` is null for a period without a
    known beginning and ``member_to``, the first date after it, for one that
    goes on.  ``period`` numbers a ticker's periods in an index from 1.
    """
    log = changes.select(*KEYS, "effective_date", "added").distinct()
    by_date = Window.partitionBy(*KEYS).orderBy("effective_date")
    past = log.select(*KEYS, F.lag("effective_date").over(by_date).alias("start"), F.col("effective_date").alias("end"),
                      (~F.col("added")).alias("member"))
    latest = log.groupBy(*KEYS).agg(F.max("effective_date").alias("start"))
    present = universe.select(*KEYS).distinct().withColumn("member", F.lit(True)).join(latest, list(KEYS), "full_outer").select(
        *KEYS, "start", F.lit(None).cast("date").alias("end"), F.coalesce("member", F.lit(False)).alias("member"))
    in_order = Window.partitionBy(*KEYS).orderBy(F.col("end").asc_nulls_last())
    begins = F.col("member") & ~F.coalesce(F.lag("member").over(in_order), F.lit(False))
    numbered = past.unionByName(present).withColumn("begins", begins.cast("int")).withColumn(
        "period", F.sum("begins").over(in_order).cast("int"))
    return numbered.where("member").groupBy(*KEYS, "period").agg(
        F.min(F.when(F.col("begins") == 1, F.col("start"))).alias("member_from"),
        F.when(F.count("end") == F.count("*"), F.max("end")).alias("member_to"))
