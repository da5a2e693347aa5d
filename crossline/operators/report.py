"""The dated per-company report built from the two signal tables.

Each side (golden, drop) is grouped by company name; every other column
becomes the text of its distinct non-null values in first-seen order, where
"first seen" means ordered by ``(ticker, cross_date)``, joined by ``", "``.
The two sides are then fully outer-joined on the name.

Grouping is done in two aggregation steps so that no group ever holds more
than its distinct output values: rows are first reduced to one row per
``(name, column, value)`` with the earliest order key (a hash aggregate with
map-side combining), and only those survivors are collected per name.  A name
shared by very many listings therefore costs no more than its report cell.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.text import date_text, plain_double_text

REPORT_COLUMNS = ("company_name", "ticker", "market_cap_crores", "share_price",
                  "golden_cross_date", "drop_cross_date")
SEPARATOR = ", "


def signal_texts(signals: DataFrame, date_column: str, keep_ticker: bool = True) -> dict[str, Column]:
    """Text renderings of a signal table's value columns, in report order."""
    texts = {}
    if keep_ticker:
        texts["ticker"] = F.col("ticker")
    texts["market_cap_crores"] = plain_double_text(F.col("market_cap_crores"))
    texts["share_price"] = plain_double_text(F.col("share_price"))
    texts[date_column] = date_text(F.col("cross_date"))
    return texts


def combine_values(rows: DataFrame, key: str | Sequence[str], values: Mapping[str, Column],
                   order_by: tuple[str, ...] = ("ticker", "cross_date")) -> DataFrame:
    """Group by ``key``; each value column becomes its distinct non-null texts in first-seen order.

    ``key`` is one column name or several.  One value gives itself, several are
    joined by ``", "`` and none gives null.  Rows with a null key are dropped,
    as grouping drops missing keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    names = list(values)
    cells = F.array(*[F.struct(F.lit(n).alias("col"), values[n].cast("string").alias("val"))
                      for n in names])
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    long = (
        rows.where(present)
        .select(*keys, F.struct(*order_by).alias("ord"), F.explode(cells).alias("cell"))
        .select(*keys, "ord", "cell.col", "cell.val")
    )
    firsts = long.groupBy(*keys, "col", "val").agg(F.min("ord").alias("ord"))
    grouped = firsts.groupBy(*keys).agg(
        F.collect_list(F.struct("col", "ord", "val")).alias("items"))

    def cell_text(n: str) -> Column:
        mine = F.filter("items", lambda x: (x["col"] == F.lit(n)) & x["val"].isNotNull())
        ordered = F.transform(F.array_sort(mine), lambda x: x["val"])
        return F.when(F.size(ordered) > 0, F.array_join(ordered, SEPARATOR))

    return grouped.select(*keys, *[cell_text(n).alias(n) for n in names])


def name_or_ticker(signals: DataFrame) -> DataFrame:
    """Replace a null company name by the ticker, so nameless crosses stay reported."""
    return signals.withColumn("company_name", F.coalesce(F.col("company_name"), F.col("ticker")))


def normalize_key_column(df: DataFrame, key: str = "company_name") -> DataFrame:
    """Name the first column ``key`` when no column has that name yet.

    A signal file whose key header is spelled differently still groups by its
    first column, which is the company name in every layout the screener writes.
    """
    if key in df.columns or not df.columns:
        return df
    return df.withColumnRenamed(df.columns[0], key)


def coalesce_duplicate_columns(df: DataFrame, columns: Sequence[str],
                               variants: Sequence[str] = ("_x", "_y")) -> DataFrame:
    """Fold the variants of each column into one: the first non-null, in ``variants`` order.

    ``c_x`` and ``c_y`` become ``c`` at the place of the first variant; other
    columns are kept as they are.
    """
    out, done = [], set()
    for name in df.columns:
        base = next((c for c in columns if name in {c + v for v in variants}), None)
        if base is None:
            out.append(F.col(name))
        elif base not in done:
            present = [F.col(base + v) for v in variants if base + v in df.columns]
            out.append(F.coalesce(*present).alias(base))
            done.add(base)
    return df.select(*out)


def daily_report(golden: DataFrame, drop: DataFrame,
                 keys: Sequence[str] = ("company_name",)) -> DataFrame:
    """One row per company with its recent golden and drop dates, sorted by name.

    Shared columns take the golden side's value, else the drop side's.  The
    result always has the six report columns, also when both sides are empty.
    ``keys`` may put columns before the name (such as an index code), which
    then lead the key and the sort order.
    """
    keys = list(keys)
    g = combine_values(name_or_ticker(golden), keys, signal_texts(golden, "golden_cross_date"))
    d = combine_values(name_or_ticker(drop), keys, signal_texts(drop, "drop_cross_date"))
    shared = ("ticker", "market_cap_crores", "share_price")
    g = g.select(*keys, *[F.col(c).alias(f"{c}_golden") for c in shared], "golden_cross_date")
    d = d.select(*keys, *[F.col(c).alias(f"{c}_drop") for c in shared], "drop_cross_date")
    merged = coalesce_duplicate_columns(g.join(d, keys, "full_outer"), shared, ("_golden", "_drop"))
    return merged.select(*keys, *shared, "golden_cross_date", "drop_cross_date").orderBy(*keys)


def index_report(golden: DataFrame, drop: DataFrame, members: DataFrame) -> DataFrame:
    """The daily report of every index at once: one row per index and company.

    ``members`` holds ``(index_code, ticker)``.  Each index's rows are the
    crosses of its member tickers in the run's scans, grouped by company name
    as in :func:`daily_report`; a ticker listed by several indices reports in
    each of them.  The scans are computed once for the whole universe, so the
    calendar, means and crosses are those of the daily report.
    """
    pairs = members.select("index_code", "ticker").distinct()
    keys = ("index_code", "company_name")
    return daily_report(golden.join(pairs, "ticker"), drop.join(pairs, "ticker"), keys)


def merge_signals_outer(golden: DataFrame, drop: DataFrame) -> DataFrame:
    """Suffixed seven-column merge: ``_x`` columns from golden, ``_y`` from drop.

    Each side is grouped by company name without the ticker; null names are
    dropped.  Rows are sorted by company name.
    """
    g = combine_values(golden, "company_name", signal_texts(golden, "golden_cross_date", False))
    d = combine_values(drop, "company_name", signal_texts(drop, "drop_cross_date", False))
    g = g.select("company_name", F.col("market_cap_crores").alias("market_cap_crores_x"),
                 F.col("share_price").alias("share_price_x"), "golden_cross_date")
    d = d.select("company_name", F.col("market_cap_crores").alias("market_cap_crores_y"),
                 F.col("share_price").alias("share_price_y"), "drop_cross_date")
    return g.join(d, "company_name", "full_outer").select(
        "company_name", "market_cap_crores_x", "share_price_x", "golden_cross_date",
        "market_cap_crores_y", "share_price_y", "drop_cross_date",
    ).orderBy("company_name")


def _per_ticker(signals: DataFrame, date_column: str, prefix: str) -> DataFrame:
    dates = F.array_sort(F.collect_set(F.col("cross_date")))
    return signals.groupBy("ticker").agg(
        F.max("company_name").alias(f"{prefix}company_name"),
        F.max("market_cap_crores").alias(f"{prefix}market_cap_crores"),
        F.max("share_price").alias(f"{prefix}share_price"),
        F.array_join(F.transform(dates, date_text), SEPARATOR).alias(date_column),
    )


def report_by_ticker(golden: DataFrame, drop: DataFrame) -> DataFrame:
    """The daily report keyed by ticker, so listings that share a name stay apart.

    A ticker's crosses within the look-back are few (at most one per session),
    so its date list is collected directly.
    """
    g = _per_ticker(golden, "golden_cross_date", "g_")
    d = _per_ticker(drop, "drop_cross_date", "d_")
    merged = g.join(d, "ticker", "full_outer")

    def pick(c: str) -> Column:
        return F.coalesce(F.col(f"g_{c}"), F.col(f"d_{c}"))

    return merged.select(
        "ticker",
        pick("company_name").alias("company_name"),
        plain_double_text(pick("market_cap_crores")).alias("market_cap_crores"),
        plain_double_text(pick("share_price")).alias("share_price"),
        "golden_cross_date", "drop_cross_date",
    ).orderBy("ticker")
