"""Written outputs of single steps, ingest reruns, the calendar join fallback,
the per-index report and how long crosses persist."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crossline.operators.alignment import align_calendar
from crossline.operators.history import History, cross_signal_persistence
from crossline.operators.ingest import bar_rejects, clean_universe, current_bars
from crossline.operators.report import index_report
from crossline.operators.scan import Screener
from crossline.params import DROP, GOLDEN
from crossline.plans import daily as plans
from crossline.plans.ingest import bar_rejects_of, ingest_bars
from crossline.sources.files import read_signal_file, read_ticker_list
from crossline.sources.tables import Tables

from .compare import same_rows
from .series import START

AS_OF = dt.date(2025, 10, 25)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


@pytest.fixture(scope="module")
def screener(tables):
    return Screener(current_bars(tables.daily_bars), tables.company_info, tables.index_members, AS_OF)


def test_bar_ingest_rerun_changes_nothing_and_split_loads_agree(spark, tables, tmp_path):
    raw = tables.daily_bars
    expected = current_bars(raw).collect()
    root = str(tmp_path / "bars")
    first = ingest_bars(spark, raw, root).collect()
    again = ingest_bars(spark, raw, root).collect()
    assert same_rows(first, expected)[0]
    assert same_rows(again, expected)[0]

    cut = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    split_root = str(tmp_path / "split")
    ingest_bars(spark, raw.where(F.col("loaded_at") < F.lit(cut)), split_root)
    split = ingest_bars(spark, raw.where(F.col("loaded_at") >= F.lit(cut)), split_root).collect()
    assert same_rows(split, expected)[0]
    assert same_rows(bar_rejects_of(spark, split_root).collect(), bar_rejects(raw).collect())[0]


def test_calendar_join_without_broadcast_gives_the_same_rows(screener):
    bars = screener.screened_bars(GOLDEN.window_days)
    broadcast = align_calendar(bars)
    merged = align_calendar(bars, max_broadcast_rows=0)
    assert "SortMergeJoin" in merged._jdf.queryExecution().executedPlan().toString()
    assert same_rows(broadcast.collect(), merged.collect())[0]


def test_scan_and_screening_write_their_files(spark, screener, tmp_path):
    path = str(tmp_path / "golden_cross_results")
    signals = plans.publish_scan(screener, GOLDEN, path)
    back = read_signal_file(spark, path, "golden")
    assert same_rows(back.collect(), signals.drop("ticker").collect())[0]

    out = str(tmp_path / "screening")
    screened = plans.publish_screening(screener, out)
    assert same_rows(read_ticker_list(spark, f"{out}/screened_tickers").collect(), screened.collect())[0]
    rejects = spark.read.parquet(f"{out}/ticker_rejects")
    assert {r["reason"] for r in rejects.collect()} <= {"no_company_info"}
    assert rejects.join(screened, "ticker").count() == 0


def _text(x):
    return None if x is None else repr(float(x))


def _side(rows, date_column, indices):
    groups = {}
    for r in sorted(rows, key=lambda r: (r["ticker"], r["cross_date"])):
        name = r["company_name"] if r["company_name"] is not None else r["ticker"]
        values = {"ticker": r["ticker"], "market_cap_crores": _text(r["market_cap_crores"]),
                  "share_price": _text(r["share_price"]), date_column: r["cross_date"].isoformat()}
        for code in indices[r["ticker"]]:
            cells = groups.setdefault((code, name), defaultdict(list))
            for column, value in values.items():
                if value is not None and value not in cells[column]:
                    cells[column].append(value)
    return {key: {c: ", ".join(v) for c, v in cells.items() if v} for key, cells in groups.items()}


def test_index_report_matches_a_plain_python_grouping(spark, tables, screener):
    golden, drop = screener.golden_scan(), screener.drop_scan()
    members = clean_universe(tables.index_members)
    got = index_report(golden, drop, members).collect()

    indices = defaultdict(set)
    for m in members.collect():
        indices[m["ticker"]].add(m["index_code"])
    g = _side(golden.collect(), "golden_cross_date", indices)
    d = _side(drop.collect(), "drop_cross_date", indices)
    expected = []
    for key in set(g) | set(d):
        a, b = g.get(key, {}), d.get(key, {})
        expected.append((*key, *[a.get(c, b.get(c)) for c in ("ticker", "market_cap_crores", "share_price")],
                         a.get("golden_cross_date"), b.get("drop_cross_date")))
    assert len(got) > 0
    ok, message = same_rows(got, expected)
    assert ok, message
    assert [(r["index_code"], r["company_name"]) for r in got] == sorted(
        (r["index_code"], r["company_name"]) for r in got)


def _bars(spark, closes):
    rows = [("T.XX", START + dt.timedelta(days=i), None if c is None else float(c), "QAAA")
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double, exchange_code string")


PERSISTENCE_CASES = {
    # name: (closes, [(factor, cross bar, sessions, bar that ends the run or None)])
    "rise that holds": ([100] * 21 + [121, 121, 121], [("golden", 22, 3, None)]),
    "whipsaw": ([100] * 21 + [121, 58, 163], [("golden", 22, 1, 23), ("drop", 23, 1, 24), ("golden", 24, 1, None)]),
    "gap ends the run": ([100] * 21 + [121, 121, None, 121], [("golden", 22, 2, 24)]),
    "fall then flat": ([100] * 21 + [79] * 3, [("drop", 22, 3, None)]),
}


@pytest.mark.parametrize("name", list(PERSISTENCE_CASES))
def test_cross_persistence_on_hand_made_series(spark, name):
    closes, expected = PERSISTENCE_CASES[name]
    rows = cross_signal_persistence(History(_bars(spark, closes), materialize_shared=False)).collect()
    got = sorted((r["factor"], (r["cross_date"] - START).days + 1, r["sessions"],
                  None if r["ended_on"] is None else (r["ended_on"] - START).days + 1) for r in rows)
    assert got == sorted(expected)


def test_drop_scan_file_of_an_empty_scan_reads_back_empty(spark, screener, tmp_path):
    later = Screener(screener.bars.where(F.col("trade_date") < F.lit(dt.date(2024, 1, 1))),
                     screener.company_info, screener.index_members, AS_OF)
    path = str(tmp_path / "drop_cross_results")
    assert plans.publish_scan(later, DROP, path).count() == 0
    assert read_signal_file(spark, path, "drop").count() == 0


def test_key_column_and_duplicate_columns(spark, tmp_path):
    from crossline.operators.report import coalesce_duplicate_columns, normalize_key_column

    df = spark.createDataFrame([("Acme", 1)], "Name string, n int")
    assert normalize_key_column(df).columns == ["company_name", "n"]
    assert normalize_key_column(df.withColumnRenamed("n", "company_name")).columns == ["Name", "company_name"]

    pairs = spark.createDataFrame([("a", None, "2"), ("b", "1", "2"), ("c", None, None)],
                                  "k string, v_x string, v_y string")
    folded = coalesce_duplicate_columns(pairs, ["v"])
    assert folded.columns == ["k", "v"]
    assert sorted(tuple(r) for r in folded.collect()) == [("a", "2"), ("b", "1"), ("c", None)]

    # A made-up signal file whose key header is spelled differently.
    path = tmp_path / "signals.csv"
    path.write_text("Company,Market Cap (crores),Share Price (rupees),Golden Cross Date\n"
                    "Acme Ltd,12.5,N/A,2025-10-20\n")
    rows = read_signal_file(spark, str(path), "golden").collect()
    assert [tuple(r) for r in rows] == [("Acme Ltd", 12.5, None, dt.date(2025, 10, 20))]


def test_bar_ingest_recovers_from_an_interrupted_first_commit(spark, tables, tmp_path):
    # A table folder holding data and a draft version of a load that never finished.
    root = tmp_path / "bars"
    (root / "current" / "data" / "unfinished" / "_temporary").mkdir(parents=True)
    (root / "current" / "versions").mkdir()
    (root / "current" / "versions" / "unfinished.draft").write_text("{")
    raw = tables.daily_bars
    got = ingest_bars(spark, raw, str(root)).collect()
    assert same_rows(got, current_bars(raw).collect())[0]
