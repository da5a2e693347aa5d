"""Column expressions: number rendering, trimming, JSON fields, crores."""

from decimal import Decimal

from pyspark.sql import functions as F

from crossline.functions import json_fields as J
from crossline.functions.money import market_cap_crores
from crossline.functions.text import plain_double_text, trim_white_space


def significant_digits(text: str) -> int:
    return len(Decimal(text).normalize().as_tuple().digits)


def test_plain_double_text_is_shortest_and_exponent_free(spark):
    values = [2.5, 12345678.0, 0.0001, 1e22, -1e-05, 100.1, 0.0, 1105074.5234458,
              0.30000000000000004, -0.0, 123.0, 3.0e-7, None]
    rows = spark.createDataFrame([(v,) for v in values], "d double").select(
        "d", plain_double_text(F.col("d")).alias("t")).collect()
    for r in rows:
        if r.d is None:
            assert r.t is None
            continue
        assert "E" not in r.t and "e" not in r.t
        assert float(r.t) == r.d
        assert significant_digits(r.t) == significant_digits(repr(r.d))
    texts = {r.d: r.t for r in rows if r.d is not None}
    assert texts[2.5] == "2.5"
    assert texts[12345678.0] == "12345678.0"
    assert texts[0.0001] == "0.0001"
    assert texts[1e22] == "10000000000000000000000.0"
    assert texts[-1e-05] == "-0.00001"
    assert texts[0.30000000000000004] == "0.30000000000000004"


def test_trim_white_space(spark):
    # Made-up tickers padded the way raw member files arrive.
    raw = ["ABC.NS\r", "  A&B.NS ", "\tC-D.NS ", "　3E.NS", "\r", None]
    rows = spark.createDataFrame([(v,) for v in raw], "t string").select(
        trim_white_space(F.col("t")).alias("t")).collect()
    assert [r.t for r in rows] == ["ABC.NS", "A&B.NS", "C-D.NS", "3E.NS", "", None]


def test_market_cap_crores(spark):
    rows = spark.createDataFrame([(25_000_000,), (0,), (None,), (-10_000_000,)], "m long").select(
        market_cap_crores(F.col("m")).alias("c")).collect()
    assert [r.c for r in rows] == [2.5, None, None, -1.0]


def test_json_fields_keep_types(spark):
    # Made-up payloads covering each JSON shape the feed can send.
    payloads = [
        '{"shortName": "Acme ", "marketCap": 123, "currentPrice": 4}',
        '{"shortName": 5, "marketCap": 2.0, "currentPrice": "7"}',
        '{"shortName": null, "marketCap": 2.5, "currentPrice": 1.25}',
        '{"marketCap": 99999999999999999999}',
        '{"shortName": "x"',
        '[1, 2]',
        '{"shortName": "y"} trailing',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string").select(
        J.single_value(J.parse_closed(F.col("payload"))).alias("v"))
    rows = df.select(
        F.col("v").isNull().alias("invalid"),
        J.is_object(F.col("v")).alias("obj"),
        J.string_field(F.col("v"), "shortName").alias("name"),
        J.long_field(F.col("v"), "marketCap").alias("cap"),
        J.double_field(F.col("v"), "currentPrice").alias("price"),
    ).collect()
    assert (rows[0].name, rows[0].cap, rows[0].price) == ("Acme ", 123, 4.0)
    assert (rows[1].name, rows[1].cap, rows[1].price) == (None, 2, None)
    assert (rows[2].name, rows[2].cap, rows[2].price) == (None, None, 1.25)
    assert rows[3].cap is None
    assert rows[4].invalid and rows[6].invalid
    assert not rows[5].invalid and not rows[5].obj
