"""The report, the suffixed merge, the by-ticker report and the name grouping
against plain-Python versions, on the sf0.01 and odd tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from crossline.operators.ingest import current_bars
from crossline.operators.report import (combine_values, daily_report, merge_signals_outer,
                                        report_by_ticker, signal_texts)
from crossline.operators.scan import Screener
from crossline.sources.tables import Tables

from .compare import same_rows

AS_OF = dt.date(2025, 10, 25)


def text(x):
    """Shortest text that reads back as the same double, without exponent."""
    if x is None:
        return None
    plain = format(Decimal(repr(float(x))), "f")
    return plain if "." in plain else plain + ".0"


def grouped(rows, key, columns):
    """Per key, each column's distinct non-null values in (ticker, cross_date) order, joined."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r["ticker"], r["cross_date"])):
        k = key(r)
        if k is None:
            continue
        cells = groups.setdefault(k, defaultdict(list))
        for column, value in columns(r).items():
            if value is not None and value not in cells[column]:
                cells[column].append(value)
    return {k: {c: ", ".join(v) for c, v in cells.items() if v} for k, cells in groups.items()}


def company_name(r):
    return r["company_name"]


def name_or_ticker(r):
    return r["company_name"] if r["company_name"] is not None else r["ticker"]


def dates(entry):
    return None if entry is None else ", ".join(x.isoformat() for x in sorted(entry["dates"]))


def values(date_column, with_ticker=True):
    def pick(r):
        out = {"ticker": r["ticker"]} if with_ticker else {}
        out.update({"market_cap_crores": text(r["market_cap_crores"]), "share_price": text(r["share_price"]),
                    date_column: r["cross_date"].isoformat()})
        return out
    return pick


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scans(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    t = Tables(spark, folder)
    s = Screener(current_bars(t.daily_bars), t.company_info, t.index_members, AS_OF)
    golden, drop = s.golden_scan().cache(), s.drop_scan().cache()
    return golden, drop, golden.collect(), drop.collect()


def test_daily_report(scans):
    golden, drop, g_rows, d_rows = scans
    g = grouped(g_rows, name_or_ticker, values("golden_cross_date"))
    d = grouped(d_rows, name_or_ticker, values("drop_cross_date"))
    expected = [(k, *[g.get(k, {}).get(c, d.get(k, {}).get(c)) for c in ("ticker", "market_cap_crores", "share_price")],
                 g.get(k, {}).get("golden_cross_date"), d.get(k, {}).get("drop_cross_date"))
                for k in set(g) | set(d)]
    got = daily_report(golden, drop).collect()
    ok, message = same_rows(got, expected)
    assert ok, message
    assert [r["company_name"] for r in got] == sorted(r["company_name"] for r in got)


def test_merge_signals_outer(scans):
    golden, drop, g_rows, d_rows = scans
    g = grouped(g_rows, company_name, values("golden_cross_date", with_ticker=False))
    d = grouped(d_rows, company_name, values("drop_cross_date", with_ticker=False))
    expected = []
    for k in set(g) | set(d):
        a, b = g.get(k, {}), d.get(k, {})
        expected.append((k, a.get("market_cap_crores"), a.get("share_price"), a.get("golden_cross_date"),
                         b.get("market_cap_crores"), b.get("share_price"), b.get("drop_cross_date")))
    ok, message = same_rows(merge_signals_outer(golden, drop).collect(), expected)
    assert ok, message


def test_combine_values_by_name(scans):
    golden, _, g_rows, _ = scans
    g = grouped(g_rows, company_name, values("golden_cross_date"))
    expected = [(k, *[cells.get(c) for c in ("ticker", "market_cap_crores", "share_price", "golden_cross_date")])
                for k, cells in g.items()]
    got = combine_values(golden, "company_name", signal_texts(golden, "golden_cross_date")).collect()
    ok, message = same_rows(got, expected)
    assert ok, message


def test_report_by_ticker(scans):
    golden, drop, g_rows, d_rows = scans

    def per_ticker(rows):
        out = {}
        for r in rows:
            e = out.setdefault(r["ticker"], {"name": None, "cap": None, "price": None, "dates": set()})
            for field, value in (("name", r["company_name"]), ("cap", r["market_cap_crores"]),
                                 ("price", r["share_price"])):
                if value is not None and (e[field] is None or value > e[field]):
                    e[field] = value
            e["dates"].add(r["cross_date"])
        return out

    g, d = per_ticker(g_rows), per_ticker(d_rows)
    expected = []
    for t in set(g) | set(d):
        a, b = g.get(t), d.get(t)

        def pick(field):
            return a[field] if a is not None and a[field] is not None else (b[field] if b is not None else None)

        expected.append((t, pick("name"), text(pick("cap")), text(pick("price")), dates(a), dates(b)))
    ok, message = same_rows(report_by_ticker(golden, drop).collect(), expected)
    assert ok, message
