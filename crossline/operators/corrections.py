"""What past reports told a subscriber wrongly or never told, given the days on which each got one.

A cross is reported on the few run dates after it, so the dates on which it was
told, was true, or on which a subscriber read a report each fit into the bits of
one number, counted from the day after the cross.  Subscribers who read the
reports on the same of these few days share one comparison, whatever else they
read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.operators.many_runs import RUN, ManyRuns
from crossline.params import DEFAULT_LOOKBACK_DAYS

CROSS = ("factor", "ticker", "cross_date")


def day_bit() -> Column:
    """The run date's bit among those of a cross."""
    return F.expr(f"shiftleft(1, datediff({RUN}, cross_date) - 1)")


def disputed_signals(known: ManyRuns, now: ManyRuns) -> DataFrame:
    """Crosses with the run dates on which they were ``told``, and on which they are ``held`` up by today's bars."""
    none = F.lit(0)
    both = known.recent_union().select(*CROSS, day_bit().alias("told"), none.alias("held")).unionByName(
        now.recent_union().select(*CROSS, none.alias("told"), day_bit().alias("held")))
    return both.groupBy(*CROSS).agg(F.bit_or("told").alias("told"), F.bit_or("held").alias("held"))


def report_readers(active: DataFrame, to_date: dt.date) -> DataFrame:
    """Those who get the report of ``to_date``, with all their report days and an id that equal sets share."""
    days = F.array_sort(F.collect_set(RUN))
    readers = active.groupBy("subscriber_id", "email").agg(days.alias("days")).where(F.array_contains("days", F.lit(to_date)))
    return readers.withColumn("days_id", F.sha2(F.array_join(F.col("days").cast("array<string>"), ","), 256))


def _readings(readers: DataFrame, lookback_days: int) -> DataFrame:
    """``days_id``, ``cross_date`` and ``read``, the report days of a set on which a cross of that date was due."""
    days = readers.select("days_id", "days").distinct().select("days_id", F.explode("days").alias(RUN))
    crossed = F.explode(F.sequence(F.date_sub(RUN, lookback_days - 1), F.date_sub(RUN, 1)))
    return days.select("days_id", RUN, crossed.alias("cross_date")).groupBy("days_id", "cross_date").agg(F.bit_or(day_bit()).alias("read"))


def crosses_to_correct(signals: DataFrame, readers: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Crosses that were ``withdrawn`` or ``missed`` for those who ``read`` the reports on the same days after them.

    A cross told on one report day and true on another needs no correction.
    ``signals`` may hold several rows of a cross, from different blocks of run dates.
    A cross is due on a few days only, so its rows are few however many sets of
    report days there are.
    """
    wrong = signals.groupBy(*CROSS).agg(F.bit_or("told").alias("told"), F.bit_or("held").alias("held")).where("told <> held")
    told, held = F.col("read").bitwiseAND(F.col("told")) != 0, F.col("read").bitwiseAND(F.col("held")) != 0
    status = F.when(told & ~held, "withdrawn").when(held & ~told, "missed")
    read = _readings(readers, lookback_days).select("cross_date", "read").distinct()
    return read.join(wrong, "cross_date").select("read", *CROSS, status.alias("status")).where("status is not null")


def corrections(signals: DataFrame, readers: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """For each set of report days and cross date, how many crosses to correct there are of each kind.

    ``cross_date`` and ``read`` lead to the crosses in :func:`crosses_to_correct`.
    """
    counts = crosses_to_correct(signals, readers, lookback_days).groupBy("cross_date", "read").agg(
        F.count_if(F.col("status") == "withdrawn").alias("withdrawn"), F.count_if(F.col("status") == "missed").alias("missed"))
    return _readings(readers, lookback_days).join(counts, ["cross_date", "read"]).select(
        "days_id", "cross_date", "read", "withdrawn", "missed")


def correction_messages(readers: DataFrame, found: DataFrame, sender: str) -> DataFrame:
    """One message per reader whose reports need a correction, with the number of crosses of each kind."""
    counts = found.groupBy("days_id").agg(F.sum("withdrawn").alias("withdrawn"), F.sum("missed").alias("missed"))
    body = F.format_string("Later price data changed what your past reports said. Crosses withdrawn: %d. Crosses not reported: %d.",
                           "withdrawn", "missed")
    return readers.join(counts, "days_id").select(
        "subscriber_id", F.lit(sender).alias("sender"), F.col("email").alias("recipient"), "withdrawn", "missed",
        F.lit("Corrections to your cross reports").alias("subject"), body.alias("body"), "days_id")
