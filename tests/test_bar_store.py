"""The stored bar table, streams over folder tables and alerts after a bar changes venue."""

import datetime as dt
import os

import pytest

from crossline import jobs
from crossline.operators.history import History
from crossline.operators.ingest import current_bars
from crossline.plans.ingest import ingest_bars
from crossline.sources.tables import DAILY_BARS
from crossline.streaming import bars as streamed
from crossline.streaming.store import VersionedTable


def bar(ticker, day, close, loaded, venue="QA"):
    return (ticker, day, close, close, close, close, 10, venue, dt.datetime(2025, 6, 1) + dt.timedelta(hours=loaded))


@pytest.fixture(params=["static", "dynamic"])
def overwrite_mode(spark, request):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_loads_in_any_mode_keep_the_newest_of_every_month(spark, tmp_path, overwrite_mode):
    january, february = dt.date(2025, 1, 6), dt.date(2025, 2, 3)
    loads = [[bar("A", january, 2.0, 1)], [bar("A", january, 3.0, 5), bar("B", january, -1.0, 5)],
             [bar("A", february, 4.0, 6)], [bar("A", january, 2.0, 1)]]
    for rows in loads:
        stored = ingest_bars(spark, spark.createDataFrame(rows, DAILY_BARS), str(tmp_path))
    assert sorted((r.trade_date, r.close) for r in stored.collect()) == [(january, 3.0), (february, 4.0)]
    assert [r.ticker for r in streamed.rejects_table(spark, str(tmp_path)).collect()] == ["B"]


def test_a_load_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    day = dt.date(2025, 1, 6)
    ingest_bars(spark, spark.createDataFrame([bar("A", day, 2.0, 1)], DAILY_BARS), str(tmp_path))
    later = spark.createDataFrame([bar("A", day, 3.0, 2)], DAILY_BARS)
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "commit", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest_bars(spark, later, str(tmp_path))
    assert [r.close for r in streamed.current_table(spark, str(tmp_path)).collect()] == [2.0]
    assert [r.close for r in ingest_bars(spark, later, str(tmp_path)).collect()] == [3.0]


def test_two_runs_can_not_both_follow_one_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit({"a": 1}, after=0)
    with pytest.raises(RuntimeError):
        table.commit({"a": 2}, after=0)
    assert table.content() == {"a": 1}


def test_alerts_after_an_old_bar_moves_to_another_venue(spark, tmp_path):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    # One listing falls, then rises; the other one gives the venue a session that the first lacks.
    first = [bar("A", d, 100.0 - i if i < 40 else 20.0 + 3 * i, 1) for i, d in enumerate(days) if i != 44]
    only = [bar("B", days[44], 5.0, 1), bar("B", days[59], 5.0, 1, "QB")]
    moved = [bar("B", days[44], 5.0, 2, "QB")]
    root = str(tmp_path)
    for rows in (first + only, moved):
        streamed.refresh_alerts(spark, spark.createDataFrame(rows, DAILY_BARS), root, "golden")
    everything = current_bars(spark.createDataFrame(first + only + moved, DAILY_BARS))
    expected = History(everything).crosses.where("factor = 'golden'").select("ticker", "cross_date").collect()
    assert expected and sorted(streamed.current_alerts(spark, root).collect()) == sorted(expected)


def test_streams_read_folder_tables(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("daily_bars", "company_info"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.streaming_bar_upsert, jobs.streaming_company_info_latest, jobs.streaming_golden_alerts):
        one_file, parts = job(spark, folder).collect(), job(spark, str(tmp_path)).collect()
        assert one_file and sorted(map(str, one_file)) == sorted(map(str, parts))
