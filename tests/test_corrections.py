"""Corrections to past reports, against a plain comparison of sets."""

import datetime as dt
import random

from crossline.operators.corrections import (correction_messages, corrections, crosses_to_correct, disputed_signals,
                                              report_readers)
from crossline.operators.many_runs import RUN

FIRST = dt.date(2025, 3, 1)
DAY = lambda n: FIRST + dt.timedelta(days=n)
SIGNALS = f"{RUN} date, factor string, ticker string, cross_date date"


class Runs:
    """Run dates with given crosses."""

    def __init__(self, spark, rows):
        self.rows = spark.createDataFrame(sorted(rows), SIGNALS)

    def recent_union(self):
        return self.rows


def test_corrections_equal_a_comparison_of_sets(spark):
    dice = random.Random(5)
    possible = [(DAY(day), factor, ticker, DAY(day - back)) for day in range(14) for back in (1, 2, 5, 9)
                for factor in ("golden", "drop") for ticker in "AB"]
    told, true = ({row for row in possible if dice.random() < 0.5} for _ in range(2))
    reading = {1: range(14), 2: range(14), 3: [0, 5, 13], 4: range(9), 5: [13], 6: [2, 3, 4, 12, 13]}
    active = spark.createDataFrame([(DAY(day), who, f"{who}@x.test") for who, days in reading.items() for day in days],
                                   f"{RUN} date, subscriber_id long, email string")
    readers = report_readers(active, DAY(13))
    # Two blocks of run dates, as a long range is computed.
    blocks = [disputed_signals(*[Runs(spark, {r for r in rows if (r[0] < DAY(6)) == early}) for rows in (told, true)]) for early in (True, False)]
    found = corrections(blocks[0].unionByName(blocks[1]), readers)
    expected = {}
    for who, days in reading.items():
        seen, held = ({row[1:] for row in rows if row[0] in {DAY(day) for day in days}} for rows in (told, true))
        if 13 in days and seen != held:
            expected[who] = (len(seen - held), len(held - seen))
    messages = correction_messages(readers, found, "s@x.test").collect()
    assert {r.subscriber_id: (r.withdrawn, r.missed) for r in messages} == expected and 4 not in expected and len(expected) > 3
    assert len(messages) == len(expected) and all(f": {r.withdrawn}." in r.body and f": {r.missed}." in r.body for r in messages)
    assert found.select("days_id").distinct().count() == len({tuple(reading[who]) for who in expected})


def test_right_reports_need_no_correction(spark):
    rows = [(DAY(1), "golden", "A", DAY(0))]
    readers = report_readers(spark.createDataFrame([(DAY(1), 1, "a@x.test")], f"{RUN} date, subscriber_id long, email string"), DAY(1))
    found = corrections(disputed_signals(Runs(spark, rows), Runs(spark, rows)), readers)
    assert correction_messages(readers, found, "s@x.test").count() == 0


def test_crosses_are_stored_once_for_many_sets_of_report_days(spark):
    """Sets that differ elsewhere share the crosses, and lead to the right ones."""
    signals = spark.createDataFrame([("golden", ticker, DAY(20), 0b11, 0) for ticker in "ABC"],
                                    "factor string, ticker string, cross_date date, told int, held int")
    active = [(DAY(day), who, f"{who}@x.test") for who in range(1, 16) for day in range(15) if who >> day % 4 & 1] + [
        (DAY(day), who, f"{who}@x.test") for who in range(1, 16) for day in (21, 30)]
    readers = report_readers(spark.createDataFrame(active, f"{RUN} date, subscriber_id long, email string"), DAY(30))
    assert readers.select("days_id").distinct().count() == 15
    crosses, found = crosses_to_correct(signals, readers), corrections(signals, readers)
    assert sorted((r.ticker, r.status) for r in crosses.collect()) == [(ticker, "withdrawn") for ticker in "ABC"]
    assert found.join(crosses, ["cross_date", "read"]).groupBy("days_id").count().where("count = 3").count() == 15
    assert {r.withdrawn for r in correction_messages(readers, found, "s@x.test").collect()} == {3}
