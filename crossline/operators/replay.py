"""Past run dates computed from what was known on them.

A bar has two dates: that of its session and that of its arrival.  A run on day
``d`` sees a session's latest delivery among those that had arrived by the end
of ``d``.  Each delivery is thus the current bar of the run dates from its arrival
up to the day before the next one, which gives every run date its own bars in
one plan, like the company snapshots of :mod:`crossline.operators.many_runs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.functions.timeutil import end_of_day_utc, utc_date
from crossline.operators.ingest import bar_reject_reason
from crossline.operators.many_runs import RUN, ManyRuns
from crossline.operators.sign_changes import run_bits


def delivered_bars(raw_bars: DataFrame) -> DataFrame:
    """Each session's latest valid delivery of every day, with the days on which it is current.

    ``known_from`` is the day of arrival and ``known_to`` the day before the next
    delivery, null for the last one.
    """
    good = raw_bars.where(bar_reject_reason().isNull())
    daily = good.groupBy("ticker", "trade_date", utc_date(F.col("loaded_at")).alias("known_from")).agg(
        F.max_by(F.struct("close", "exchange_code"), "loaded_at").alias("bar"))
    following = F.lead("known_from").over(Window.partitionBy("ticker", "trade_date").orderBy("known_from"))
    return daily.select("ticker", "trade_date", F.when(~F.isnan("bar.close"), F.col("bar.close")).alias("close"), "bar.exchange_code",
                        "known_from", F.date_sub(following, 1).alias("known_to"))


class KnownRuns(ManyRuns):
    """The runs of a block of dates, each on the bars that had arrived by then.

    ``bars`` are :func:`delivered_bars`.  With membership ``periods`` a run's
    universe are the tickers that belonged to an index on its date instead of
    the present members.
    """

    def __init__(self, bars: DataFrame, parsed_info: DataFrame, index_members: DataFrame, days: list[dt.date],
                 periods: DataFrame | None = None, **settings):
        super().__init__(bars, parsed_info, index_members, days, **settings)
        self.periods = periods

    def known(self) -> tuple[Column, ...]:
        return F.col("known_from"), F.col("known_to")

    def member_bits(self, first: dt.date, last: dt.date) -> DataFrame:
        if self.periods is None:
            return super().member_bits(first, last)
        start, end = F.greatest("member_from", F.lit(first)), F.least(F.date_sub("member_to", 1), F.lit(last))
        return self.periods.where(start <= end).groupBy("ticker").agg(F.bit_or(run_bits(start, end, F.lit(first))).alias("members"))


def revised_signals(known: ManyRuns, now: ManyRuns) -> DataFrame:
    """Crosses that only one of two computations of the same run dates has.

    ``withdrawn`` ones were found on the bars known at the time alone, ``missed``
    ones on today's bars alone.
    """
    keys = (RUN, "factor", "ticker", "cross_date")
    both = known.recent_union().withColumn("status", F.lit("withdrawn")).unionByName(
        now.recent_union().withColumn("status", F.lit("missed")))
    return both.groupBy(*keys).agg(F.min("status").alias("status"), F.max("status").alias("other")).where(
        "status = other").drop("other")


def subscribed_stretches(subscribers: DataFrame, changes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``subscriber_id``, ``email`` and the stretches of days, ``since`` to ``until``, by whose ends each was subscribed.

    A subscriber without a known sign-up time has always been one.  Of several
    changes by the end of a day the latest decides; changes of unknown
    subscribers have no effect.
    """
    daily = changes.where(F.col("changed_at") < end_of_day_utc(last)).groupBy(
        "subscriber_id", utc_date(F.col("changed_at")).alias("since")).agg(F.max_by("active", "changed_at").alias("active"))
    known = subscribers.where("email is not null").select("subscriber_id", "email", F.coalesce(
        F.greatest(utc_date(F.col("subscribed_at")), F.lit(first)), F.lit(first)).alias("joined"))
    # Before the first change everyone is active.
    states = daily.unionByName(known.select("subscriber_id", F.lit(None).cast("date").alias("since"), F.lit(True).alias("active")))
    following = F.lead("since").over(Window.partitionBy("subscriber_id").orderBy("since"))
    spans = states.withColumn("until", F.least(F.date_sub(following, 1), F.lit(last))).where("active").drop("active")
    rows = known.join(spans, "subscriber_id").withColumn("since", F.greatest("since", "joined")).where("since <= until")
    return rows.select("subscriber_id", "email", "since", "until")


def active_subscribers(subscribers: DataFrame, changes: DataFrame, days: list[dt.date]) -> DataFrame:
    """``report_date``, ``subscriber_id`` and ``email`` of everyone subscribed by the end of each day."""
    rows = subscribed_stretches(subscribers, changes, min(days), max(days))
    return rows.select(F.explode(F.sequence("since", "until")).alias(RUN), "subscriber_id", "email").where(F.col(RUN).isin(*days))


def dealt_days(stretches: DataFrame, rows_per_task: int) -> DataFrame:
    """``report_date``, ``subscriber_id`` and ``email`` for every day of stored :func:`subscribed_stretches`.

    Stretches are dealt out week by week before they become days, so the many
    daily rows aren't shuffled.  A task gets about ``rows_per_task`` of them, from
    few different days.
    """
    total = stretches.agg(F.sum(F.datediff("until", "since") + 1)).first()[0] or 0
    weeks = stretches.select("*", F.explode(F.expr("sequence(trunc(since, 'week'), until, interval 7 days)")).alias("week"))
    dealt = weeks.repartitionByRange(total // rows_per_task + 1, "week", F.xxhash64("subscriber_id"))
    days = F.sequence(F.greatest("since", "week"), F.least("until", F.date_add("week", 6)))
    return dealt.select(F.explode(days).alias(RUN), "subscriber_id", "email")
