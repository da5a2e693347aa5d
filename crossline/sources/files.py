"""CSV files exchanged between the screener's steps.

CSV files are read *by header name*, as strings, and then cast by name with
``try_cast``.  A positional schema would silently misread a file whose columns
are in another order or count, and a plain cast would fail on the display
placeholder ``N/A``, which signal files use for null.  A missing path or a blank file
(zero bytes, one newline) is an empty table with the declared columns; any
other failure propagates, so an unreadable report is never mistaken for a day
without crosses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossline.functions.text import trim_white_space
from crossline.operators.report import normalize_key_column
from crossline.params import as_date
from crossline.sinks.paths import day_dir

NULL_TEXT = "N/A"
# Stands for a quoted empty field while a file is read, which would otherwise be taken for a missing one.
EMPTY_FIELD = "\x00empty\x00"

UNIVERSE_FILE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("suffix", T.StringType()),
    T.StructField("ticker", T.StringType()),
])

# Display headers of a signal file and the typed column each one binds to.
SIGNAL_FILE_COLUMNS = {
    "Company Name": ("company_name", "string"),
    "Market Cap (crores)": ("market_cap_crores", "double"),
    "Share Price (rupees)": ("share_price", "double"),
}

REPORT_FILE_SCHEMA = {
    "company_name": "string", "ticker": "string", "market_cap_crores": "string",
    "share_price": "string", "golden_cross_date": "string", "drop_cross_date": "string",
}


def _is_missing(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", lambda: None)() or ""
    return "PATH_NOT_FOUND" in condition or "Path does not exist" in str(error)


def empty_frame(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
    return spark.createDataFrame([], schema)


def read_csv_or_empty(spark: SparkSession, path: str, columns: dict[str, str],
                      rename: dict[str, str] | None = None, key_header: str | None = None,
                      null_text: str = "") -> DataFrame:
    """Read a headed CSV file or folder, binding ``columns`` (name to type) by header.

    ``rename`` maps header names in the file to column names (for display
    headers).  With ``key_header``, a file without that header has its first
    column taken as it.  Fields equal to ``null_text`` are null, as are columns
    absent from the file.  A missing or
    blank file gives an empty table with ``columns``.
    """
    try:
        raw = (spark.read.option("header", True).option("nullValue", null_text).option("multiLine", True)
               .option("escape", '"').option("emptyValue", EMPTY_FIELD).csv(path))
    except AnalysisException as error:
        if _is_missing(error):
            return empty_frame(spark, columns)
        raise
    if not raw.columns:
        return empty_frame(spark, columns)
    if key_header is not None:
        raw = normalize_key_column(raw, key_header)
    rename = rename or {}
    present = {rename.get(c, c): c for c in raw.columns}
    if not any(name in present for name in columns):
        raise ValueError(f"{path} has none of the columns {list(columns)}")
    return raw.select(*[
        (F.replace(F.col(f"`{present[name]}`"), F.lit(EMPTY_FIELD), F.lit("")).try_cast(kind) if name in present
         else F.lit(None).cast(kind))
        .alias(name)
        for name, kind in columns.items()
    ])


def read_universe_file(spark: SparkSession, path: str) -> DataFrame:
    """Headerless member file (symbol, suffix, ticker) to clean tickers.

    The file has no header, so no row is lost as one; carriage returns of CRLF
    endings and padding are trimmed.
    """
    members = spark.read.schema(UNIVERSE_FILE).option("header", False).csv(path)
    ticker = trim_white_space(F.col("ticker"))
    return members.select(ticker.alias("ticker")).where(
        F.col("ticker").isNotNull() & (F.col("ticker") != ""))


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """Screened ticker list, bound by its ``ticker`` header."""
    return read_csv_or_empty(spark, path, {"ticker": "string"})


def read_recipients_file(spark: SparkSession, path: str) -> DataFrame:
    """Recipient addresses from a file with an ``email`` header; nulls dropped, repeats kept."""
    return read_csv_or_empty(spark, path, {"email": "string"}).where(F.col("email").isNotNull())


def read_signal_file(spark: SparkSession, path: str, factor: str) -> DataFrame:
    """A four-column display signal file read back by header name, with typed columns."""
    date_header = f"{factor.capitalize()} Cross Date"
    rename = {header: name for header, (name, _) in SIGNAL_FILE_COLUMNS.items()}
    rename[date_header] = "cross_date"
    columns = {name: kind for name, kind in SIGNAL_FILE_COLUMNS.values()}
    columns["cross_date"] = "date"
    return read_csv_or_empty(spark, path, columns, rename, key_header="Company Name", null_text=NULL_TEXT)


def read_dated_report(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """One day's report; a missing or blank file is a report without rows."""
    return read_csv_or_empty(spark, day_dir(root, as_date(as_of)), REPORT_FILE_SCHEMA)
