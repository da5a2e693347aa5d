"""Writers for ticker lists, signal files, dated reports, outboxes and tables.

Every writer replaces its target folder as a whole (``mode("overwrite")``), and
dated outputs are written to their own ``report_date=...`` folder directly.
Replacing the day's folder -- rather than relying on dynamic partition
overwrite -- also clears a day whose rerun finds no rows, while other days are
never touched.  Display files (signal files, the report attachment) are small
and written as one file, by one task behind a shuffle so that the work before it
stays parallel; tables are written in parallel.  CSV files keep every character
of a text: nothing is trimmed, and quotes and line breaks are quoted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.functions.text import date_text, plain_double_text
from crossline.params import as_date
from crossline.sinks.paths import day_dir, fs_path, rename_over
from crossline.sources.files import NULL_TEXT

#: Display headers of the report that is mailed.
REPORT_HEADERS = {
    "company_name": "Company Name",
    "ticker": "Ticker",
    "market_cap_crores": "Market Cap (crores)",
    "share_price": "Share Price (rupees)",
    "golden_cross_date": "Golden Cross Date",
    "drop_cross_date": "Drop Cross Date",
}


def _csv(rows: DataFrame):
    return (rows.write.mode("overwrite").option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_ticker_list(tickers: DataFrame, path: str) -> None:
    """Screened tickers with a ``ticker`` header, replacing the previous list."""
    _csv(tickers.select("ticker")).csv(path)


def render_signal_file(signals: DataFrame, factor: str) -> DataFrame:
    """The display layout of a signal table: four text columns, ticker removed.

    Missing values show as ``N/A``; numbers use their shortest exact decimal
    text, so the file reads back to the same doubles.
    """
    date_header = f"{factor.capitalize()} Cross Date"
    return signals.select(
        F.coalesce(F.col("company_name"), F.lit(NULL_TEXT)).alias("Company Name"),
        F.coalesce(plain_double_text(F.col("market_cap_crores")), F.lit(NULL_TEXT)).alias("Market Cap (crores)"),
        F.coalesce(plain_double_text(F.col("share_price")), F.lit(NULL_TEXT)).alias("Share Price (rupees)"),
        F.coalesce(date_text(F.col("cross_date")), F.lit(NULL_TEXT)).alias(date_header),
    )


def write_signal_file(signals: DataFrame, path: str, factor: str) -> None:
    """Replace one factor's signal file; an empty scan still writes the header."""
    _csv(render_signal_file(signals, factor).repartition(1)).csv(path)


def write_dated_report(report: DataFrame, root: str, as_of: dt.date) -> str:
    """Replace the report of ``as_of`` only, as one headed CSV sorted by company name."""
    target = day_dir(root, as_date(as_of))
    _csv(report.repartition(1).sortWithinPartitions("company_name")).csv(target)
    return target


def _field(value: Column) -> Column:
    """A CSV field: null is empty, and quotes stand only where the text needs them."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\n\\r]'), quoted).otherwise(text)


def report_records(report: DataFrame) -> DataFrame:
    """The display records of a report, in the report's order: ``record_number`` and ``record``.

    Record 0 is the header, and the others follow by company name and ticker.
    The report holds the few companies that crossed lately, so one task can
    number them.
    """
    keys = list(REPORT_HEADERS)
    order = Window.orderBy("company_name", *(key for key in keys if key != "company_name"))
    rows = report.select(F.row_number().over(order).cast("long").alias("record_number"),
                         F.concat_ws(",", *(_field(F.col(key)) for key in keys)).alias("record"))
    header = report.sparkSession.createDataFrame([(0, ",".join(REPORT_HEADERS.values()))], rows.schema)
    return header.unionByName(rows)


def write_attachment(records: DataFrame, folder: str, name: str) -> str:
    """Write report records as the one file ``folder/name``, replacing only that file."""
    spark = records.sparkSession
    draft = f"{folder.rstrip('/')}/.draft-{uuid.uuid4().hex}"
    lines = records.repartition(1).sortWithinPartitions("record_number").select("record")
    lines.write.option("lineSep", "\n").text(draft)
    fs, written = fs_path(spark, draft)
    part = next(s.getPath() for s in fs.listStatus(written) if s.getPath().getName().startswith("part-"))
    target = f"{folder.rstrip('/')}/{name}"
    rename_over(spark, part.toString(), target)
    fs.delete(written, True)
    return target


def write_day_table(df: DataFrame, root: str, day: dt.date) -> str:
    """Replace one day's folder of a dated Parquet table."""
    target = day_dir(root, as_date(day))
    df.write.mode("overwrite").parquet(target)
    return target


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
