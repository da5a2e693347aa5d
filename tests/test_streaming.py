"""Streaming jobs: any arrival order and batch boundaries, a restart midway, same final state."""

import os
import random

import pyarrow.parquet as pq
import pytest

from crossline import jobs
from crossline.sources.tables import DAILY_BARS, Tables
from crossline.streaming import bars as streamed_bars
from crossline.streaming import company_info as streamed_info


def split_into_files(source: str, target: str, parts: int, seed: int) -> list[str]:
    """Shuffle a table's rows and write them as ``parts`` files, returning their paths."""
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(target, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(target, f"part-{i:02d}.parquet")
        paths.append(path)
        pq.write_table(chunk, path)
    return paths


def stage(files, feed, upto):
    os.makedirs(feed, exist_ok=True)
    for path in files[:upto]:
        dest = os.path.join(feed, os.path.basename(path))
        if not os.path.exists(dest):
            os.link(path, dest)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def run_in_two_stops(start, files, feed):
    stage(files, feed, 2)
    start().awaitTermination()
    stage(files, feed, len(files))
    start().awaitTermination()


def test_bar_upsert_survives_a_restart(spark, small, tmp_path):
    files = split_into_files(f"{small}/daily_bars.parquet", str(tmp_path / "parts"), 4, seed=3)
    feed, root, checkpoint = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_in_two_stops(lambda: streamed_bars.start_bar_upsert(spark, feed, root, checkpoint,
                                                            max_files_per_trigger=1), files, feed)
    got = streamed_bars.current_table(spark, root)
    expected = jobs.bar_ingest_upsert(spark, small)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rejects = streamed_bars.rejects_table(spark, root)
    expected_rejects = jobs.bar_quarantine(spark, small)
    assert sorted(rejects.collect()) == sorted(expected_rejects.collect())


@pytest.mark.parametrize("factor", ["golden", "drop"])
def test_alerts_equal_the_batch_history(spark, small, tmp_path, factor):
    files = split_into_files(f"{small}/daily_bars.parquet", str(tmp_path / "parts"), 3, seed=5)
    feed, root, checkpoint = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_in_two_stops(lambda: streamed_bars.start_alerts(spark, feed, root, checkpoint, factor,
                                                        max_files_per_trigger=1), files, feed)
    got = sorted(tuple(r) for r in streamed_bars.current_alerts(spark, root).collect())
    history = jobs.cross_history(spark, small).where(f"factor = '{factor}'").select("ticker", "cross_date")
    assert got == sorted(tuple(r) for r in history.collect())


def counted(spark, bars, reads):
    """``bars`` as deliveries that add 1 to ``reads`` each time they are read."""
    def seen(rows):
        reads.add(1)
        return rows
    return spark.createDataFrame(bars.rdd.coalesce(1).mapPartitions(seen), DAILY_BARS)


def test_alerts_start_on_a_table_that_already_has_bars(spark, small, tmp_path):
    """The first alerts cover all stored bars, also of exchanges and tickers that the batch leaves alone."""
    bars, root, reads = Tables(spark, small).daily_bars, str(tmp_path / "out"), spark.sparkContext.accumulator(0)
    venue = bars.agg({"exchange_code": "min"}).first()[0]
    streamed_bars.upsert_batch(spark, bars, root)
    streamed_bars.refresh_alerts(spark, counted(spark, bars.where(f"exchange_code = '{venue}'"), reads), root, "golden")
    history = jobs.cross_history(spark, small).where("factor = 'golden'").select("ticker", "cross_date")
    assert sorted(streamed_bars.current_alerts(spark, root).collect()) == sorted(history.collect())
    assert reads.value <= 3


def test_each_batch_is_read_a_few_times_only(spark, small, tmp_path):
    """Bars, rejects and, once there are earlier ones, the months and keys that they meet."""
    bars, root, reads = Tables(spark, small).daily_bars, str(tmp_path / "out"), []
    for condition in ("day(trade_date) % 2 = 0", "day(trade_date) % 2 = 1"):
        reads.append(spark.sparkContext.accumulator(0))
        streamed_bars.refresh_alerts(spark, counted(spark, bars.where(condition), reads[-1]), root, "drop")
    history = jobs.cross_history(spark, small).where("factor = 'drop'").select("ticker", "cross_date")
    assert sorted(streamed_bars.current_alerts(spark, root).collect()) == sorted(history.collect())
    assert [n.value for n in reads] == [2, 4]


def test_latest_company_info_survives_a_restart(spark, small, tmp_path):
    files = split_into_files(f"{small}/company_info.parquet", str(tmp_path / "parts"), 3, seed=7)
    feed, root, checkpoint = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_in_two_stops(lambda: streamed_info.start_latest_company_info(spark, feed, root, checkpoint,
                                                                     max_files_per_trigger=1), files, feed)
    got = sorted(tuple(r) for r in streamed_info.latest_company_info(spark, root).collect())
    from crossline.operators.snapshots import latest_snapshot
    from crossline.operators.ingest import parse_company_info
    from crossline.sources.tables import Tables
    expected = latest_snapshot(parse_company_info(Tables(spark, small).company_info)).select(
        "ticker", "fetched_at", "short_name", "market_cap", "current_price")
    assert got == sorted(tuple(r) for r in expected.collect())
