"""The stored adjusted bars after new bars, revisions and corporate actions."""

import datetime as dt

import pytest

from crossline.plans.adjusted_bars import action_rejects, adjusted_table, update_adjusted_bars
from crossline.plans.ingest import ingest_bars
from crossline.sources.tables import CORPORATE_ACTIONS, DAILY_BARS
from crossline.streaming.store import VersionedTable

JANUARY, FEBRUARY, MARCH = dt.date(2025, 1, 6), dt.date(2025, 2, 3), dt.date(2025, 3, 3)


def load(spark, root, *bars):
    """Bars as ticker, day, price and hour of arrival."""
    rows = [(t, day, price, price, price, price, 10, "QA", dt.datetime(2025, 6, 1, hour)) for t, day, price, hour in bars]
    ingest_bars(spark, spark.createDataFrame(rows, DAILY_BARS), root)


def announce(spark, *actions):
    """Actions as ticker, first day on the new count, both counts and hour of announcement."""
    rows = [(t, day, before, after, dt.datetime(2025, 6, 1, hour)) for t, day, before, after, hour in actions]
    return spark.createDataFrame(rows, CORPORATE_ACTIONS)


def prices(table):
    return {(r.ticker, r.trade_date): (r.close, r.volume, r.actions) for r in table.collect()}


def test_updates_in_steps_equal_one_load(spark, tmp_path):
    steps, once = str(tmp_path / "steps"), str(tmp_path / "once")
    bars = [("A", JANUARY, 8.0, 1), ("A", FEBRUARY, 4.0, 1), ("B", JANUARY, 6.0, 1), ("A", MARCH, 5.0, 2), ("B", JANUARY, 7.0, 3)]
    actions = [("A", FEBRUARY, 1, 4, 1), ("A", FEBRUARY, 1, 2, 2), ("A", MARCH, 2, 1, 3), ("B", MARCH, 0, 3, 1), ("B", MARCH, None, 3, 1)]
    load(spark, steps, *bars[:3])
    first = prices(update_adjusted_bars(spark, announce(spark, *actions[:1]), steps))
    assert first == {("A", JANUARY): (2.0, 40.0, 1), ("A", FEBRUARY): (4.0, 10.0, 0), ("B", JANUARY): (6.0, 10.0, 0)}
    load(spark, steps, bars[3])                                                   # a new bar alone
    assert prices(update_adjusted_bars(spark, announce(spark), steps)) == first | {("A", MARCH): (5.0, 10.0, 0)}
    corrected = prices(update_adjusted_bars(spark, announce(spark, *actions[1:]), steps))
    assert corrected[("A", JANUARY)] == (8.0, 10.0, 2) and corrected[("A", FEBRUARY)] == (8.0, 5.0, 1)
    load(spark, steps, bars[4])                                                   # a revision
    late = prices(update_adjusted_bars(spark, announce(spark, actions[0]), steps))     # and an old announcement again
    load(spark, once, *reversed(bars))
    assert late == prices(update_adjusted_bars(spark, announce(spark, *reversed(actions)), once)) == corrected | {("B", JANUARY): (7.0, 10.0, 0)}
    assert action_rejects(spark, steps).count() == action_rejects(spark, once).count() == 2


def test_an_action_rewrites_only_its_part_of_the_months_before_it(spark, tmp_path):
    root = str(tmp_path)
    load(spark, root, *[(ticker, day, 8.0, 1) for ticker in "ABCDEFGH" for day in (JANUARY, FEBRUARY, MARCH)])
    update_adjusted_bars(spark, announce(spark), root)
    store = VersionedTable(spark, f"{root}/adjusted")
    before = store.content()["units"]
    update_adjusted_bars(spark, announce(spark, ("A", FEBRUARY, 1, 2, 1)), root)
    changed = {unit for unit, folder in store.content()["units"].items() if before[unit] != folder}
    assert {unit.split("_")[0] for unit in changed} == {"2025-01-01", "2025-02-01"} and len({unit.split("_")[1] for unit in changed}) == 1


def test_an_update_that_stops_is_made_up_for(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    load(spark, root, ("A", JANUARY, 8.0, 1))
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "commit", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_adjusted_bars(spark, announce(spark, ("A", FEBRUARY, 1, 2, 1)), root)
    assert adjusted_table(spark, root).count() == 0
    load(spark, root, ("A", FEBRUARY, 4.0, 1))
    assert len(prices(update_adjusted_bars(spark, announce(spark, ("A", FEBRUARY, 1, 2, 1)), root))) == 2
