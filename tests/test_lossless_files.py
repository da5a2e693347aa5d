"""Names survive the CSV files, payload rules, the attachment and change digests, with written answers."""

import datetime as dt

from crossline.operators.ingest import company_info_rejects, parse_company_info
from crossline.operators.membership import membership_periods
from crossline.operators.notify import changes_digest
from crossline.plans.daily import publish_attachment
from crossline.sinks.files import write_dated_report, write_signal_file
from crossline.sources.files import REPORT_FILE_SCHEMA, read_dated_report, read_signal_file
from crossline.sources.tables import COMPANY_INFO

DAY = dt.date(2025, 10, 25)
NAMES = [" Padded Ltd ", "Two\nLines", 'The "Quoted", Inc', "N/A", "Plain", "Back\\slash", "tab\t", ""]


def test_report_names_survive(spark, tmp_path):
    schema = ", ".join(f"{name} {kind}" for name, kind in REPORT_FILE_SCHEMA.items())
    rows = [(name, "T", "1.5", None, "2025-10-20", None) for name in NAMES]
    write_dated_report(spark.createDataFrame(rows, schema), str(tmp_path), DAY)
    assert sorted(map(tuple, read_dated_report(spark, str(tmp_path), DAY).collect())) == sorted(rows)


def test_signal_file_names_survive_but_for_the_placeholder(spark, tmp_path):
    rows = [(name, 1.5, None, DAY) for name in NAMES]
    signals = spark.createDataFrame(rows, "company_name string, market_cap_crores double, share_price double, cross_date date")
    write_signal_file(signals, str(tmp_path / "signals"), "golden")
    found = [r.company_name for r in read_signal_file(spark, str(tmp_path / "signals"), "golden").collect()]
    assert sorted(x for x in found if x is not None) == sorted(n for n in NAMES if n != "N/A") and found.count(None) == 1


def test_attachment_is_one_file_of_the_stated_name(spark, tmp_path):
    schema = ", ".join(f"{name} {kind}" for name, kind in REPORT_FILE_SCHEMA.items())
    rows = [('B "x", y', "T1", "1.0", None, "2025-10-20", None), (" A", "T2", "", "2.5", None, "2025-10-21")]
    for _ in range(2):      # a rerun replaces the file
        records = publish_attachment(spark.createDataFrame(rows, schema), DAY, str(tmp_path))
    lines = ["Company Name,Ticker,Market Cap (crores),Share Price (rupees),Golden Cross Date,Drop Cross Date",
             " A,T2,,2.5,,2025-10-21", '"B ""x"", y",T1,1.0,,2025-10-20,']
    assert [tuple(r) for r in records.orderBy("record_number").collect()] == [
        ("MA Cross results on 2025_10_25.csv", n, line) for n, line in enumerate(lines)]
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["MA Cross results on 2025_10_25.csv"]
    assert (tmp_path / "MA Cross results on 2025_10_25.csv").read_text() == "\n".join(lines) + "\n"


def test_payload_rules(spark):
    # Made-up payloads.
    payloads = {"newline": '{"marketCap": 5}\n', "repeated": '{"marketCap": 1, "marketCap": 2}', "two": '{"a":1} {"b":2}',
                "numbers": "1 2", "fraction": '{"marketCap": 5000.0000001}', "array": "[1]", "comma": '{"a":1},"end"', "empty": ""}
    raw = spark.createDataFrame([(k, dt.datetime(2025, 1, 1), v) for k, v in payloads.items()], COMPANY_INFO)
    assert {r.ticker: r.market_cap for r in parse_company_info(raw).collect()} == {"newline": 5, "repeated": 2, "fraction": None}
    assert {r.ticker: r.reason for r in company_info_rejects(raw).collect()} == {
        "two": "invalid_json", "numbers": "invalid_json", "comma": "invalid_json", "empty": "invalid_json", "array": "not_an_object"}


def test_payload_is_parsed_once(spark):
    raw = spark.createDataFrame([("A", dt.datetime(2025, 1, 1), "{}")], COMPANY_INFO)
    plan = parse_company_info(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1


def test_change_digest(spark):
    days = [DAY - dt.timedelta(days=1), DAY]
    changes = [(DAY, "b ", "entered"), (DAY, "B", "entered"), (DAY, "Gone", "left")]
    found = changes_digest(spark.createDataFrame(changes, "report_date date, company_name string, change string"),
                           spark.createDataFrame([(d,) for d in days], "report_date date")).orderBy("report_date").collect()
    assert [tuple(r) for r in found] == [
        (days[0], 0, 0, "Cross report changes on 2025-10-24: 0 entered, 0 left", "No changes since the previous report."),
        (DAY, 2, 1, "Cross report changes on 2025-10-25: 2 entered, 1 left", "Entered: 2\n+ B\n+ b \nLeft: 1\n- Gone")]


def test_membership_periods(spark):
    day = lambda n: dt.date(2025, 1, n)
    universe = [("I", "stays"), ("I", "returned"), ("I", "joined"), ("I", "twice")]
    changes = [("returned", "I", day(5), False), ("returned", "I", day(9), True), ("joined", "I", day(3), True),
               ("joined", "I", day(3), True), ("left", "I", day(7), False), ("twice", "I", day(4), True), ("twice", "I", day(6), True),
               ("guest", "I", day(2), True), ("guest", "I", day(8), False)]
    found = membership_periods(spark.createDataFrame(universe, "index_code string, ticker string"), spark.createDataFrame(
        changes, "ticker string, index_code string, effective_date date, added boolean")).collect()
    assert {(r.ticker, r.period, r.member_from, r.member_to) for r in found} == {
        ("stays", 1, None, None), ("returned", 1, None, day(5)), ("returned", 2, day(9), None), ("joined", 1, day(3), None),
        ("left", 1, None, day(7)), ("twice", 1, day(6), None), ("guest", 1, day(2), day(8))}
