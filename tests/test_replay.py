"""Replays of past run dates: equal to single-day runs on what was known, and written answers."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from crossline.operators.ingest import clean_universe
from crossline.operators.many_runs import RUN
from crossline.operators.membership import membership_periods
from crossline.operators.replay import active_subscribers, dealt_days, delivered_bars, subscribed_stretches
from crossline.operators.scan import Screener
from crossline.plans import daily, replay
from crossline.plans.inputs import RawInputs
from crossline.sources.tables import Tables

FROM, TO = dt.date(2025, 9, 26), dt.date(2025, 10, 24)
SAMPLED = [dt.date(2025, 9, 26), dt.date(2025, 10, 8), dt.date(2025, 10, 24)]


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return RawInputs.from_dir(spark, sf001)


@pytest.fixture(scope="module")
def changes(spark, sf001):
    return Tables(spark, sf001).index_changes


@pytest.fixture(scope="module")
def reports(spark, inputs, changes, tmp_path_factory):
    root = tmp_path_factory.mktemp("replay")
    return root, replay.historical_report_replay(spark, inputs, changes, FROM, TO, str(root))


def test_reports_equal_single_day_runs(spark, inputs, changes, reports):
    _, stored = reports
    periods = membership_periods(clean_universe(inputs.index_members), changes)
    total = 0
    for day in SAMPLED:
        on = F.lit(day)
        members = periods.where((F.col("member_from").isNull() | (F.col("member_from") <= on))
                                & (F.col("member_to").isNull() | (F.col("member_to") > on)))
        then = members.select(F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("string").alias("suffix"), "ticker", "index_code")
        wanted = daily.vintage_daily_report(dataclasses.replace(inputs, index_members=then), day).collect()
        got = stored.where(F.col(RUN) == on).drop(RUN).collect()
        assert sorted(map(repr, got)) == sorted(map(repr, wanted))
        total += len(got)
    assert total > 20


def test_each_day_has_its_own_folder(reports):
    root, stored = reports
    assert {p.name for p in (root / "reports").glob("report_date=*")} == {f"report_date={r[0]}" for r in stored.select(RUN).distinct().collect()}


def test_revised_signals_equal_single_day_runs(inputs):
    found = replay.revised_signal_audit(inputs, FROM, TO).collect()
    for day in SAMPLED:
        known = set(map(tuple, daily.vintage_screener(inputs, day).recent_union().collect()))
        now = set(map(tuple, Screener(inputs.current_bars(), inputs.company_info, inputs.index_members, day).recent_union().collect()))
        wanted = {(*row, "withdrawn") for row in known - now} | {(*row, "missed") for row in now - known}
        assert {tuple(row)[1:] for row in found if row[RUN] == day} == wanted
    assert {row.status for row in found} == {"withdrawn", "missed"}


def test_each_delivery_is_current_until_the_next_day_of_arrival(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    bar = lambda close, loaded: ("T", dt.date(2025, 3, 3), 1.0, 1.0, 1.0, close, 5, "Q", loaded)
    rows = [bar(2.0, at(3, 20)), bar(3.0, at(3, 22)), bar(-1.0, at(5, 1)), bar(4.0, at(7, 9)), bar(4.0, at(7, 9)), bar(float("nan"), at(9, 9))]
    schema = "ticker string, trade_date date, open double, high double, low double, close double, volume long, exchange_code string, loaded_at timestamp"
    got = delivered_bars(spark.createDataFrame(rows, schema)).orderBy("known_from").collect()
    assert [(r.close, r.known_from.day, r.known_to and r.known_to.day) for r in got] == [(3.0, 3, 6), (4.0, 7, 8), (None, 9, None)]


def test_subscriptions_on_each_day(spark):
    """Leaving and coming back change only later days."""
    at = lambda day, hour=12: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    people = [(1, "a@x.test", None), (2, "b@x.test", at(4)), (3, "a@x.test", at(1)), (4, None, None), (5, "e@x.test", at(9))]
    changes = [(1, at(3), False), (1, at(5), True), (1, at(5), True), (2, at(5, 1), False), (2, at(5, 2), True), (3, at(2, 23), False), (9, at(2), True)]
    days = [dt.date(2025, 3, day) for day in range(2, 7)]
    got = active_subscribers(spark.createDataFrame(people, "subscriber_id long, email string, subscribed_at timestamp"),
                             spark.createDataFrame(changes, "subscriber_id long, changed_at timestamp, active boolean"), days)
    assert sorted((r.subscriber_id, r[RUN].day) for r in got.collect()) == [(1, 2), (1, 5), (1, 6), (2, 4), (2, 5), (2, 6)]


def test_daily_rows_of_one_stored_file_are_dealt_to_many_tasks(spark):
    """Stretches are few rows, but each becomes a row a day."""
    people = spark.range(400).selectExpr("id as subscriber_id", "concat(id, '@x.test') as email", "cast(null as timestamp) as subscribed_at").coalesce(1)
    left = people.where("subscriber_id % 7 = 0").selectExpr("subscriber_id", "timestamp '2025-03-20 12:00:00' as changed_at", "false as active")
    days = [dt.date(2025, 3, 5) + dt.timedelta(days=n) for n in range(40)]
    got = dealt_days(subscribed_stretches(people, left, days[0], days[-1]), 1000)
    wanted = active_subscribers(people, left, days)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect()))
    sizes = [row["count"] for row in got.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 10 and max(sizes) < 3000


def test_messages_follow_the_replayed_report(spark, sf001, inputs, changes, tmp_path):
    subscriptions = Tables(spark, sf001).subscription_changes
    day = dt.date(2025, 10, 24)
    sent = replay.historical_outbox_replay(spark, inputs, changes, subscriptions, day, day, str(tmp_path))
    people = active_subscribers(inputs.subscribers, subscriptions, [day])
    assert sent.count() == people.count() > 300
    assert {r[0] for r in sent.select("attachment_name").distinct().collect()} == {"MA Cross results on 2025_10_24.csv"}
