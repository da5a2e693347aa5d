"""Report status, digest text and the subscriber outbox.

Mail is not sent here: the outbox is a table with one message per recipient,
ready for any delivery system.  The digest is a one-row table derived from the
report's row count, and it reaches the recipients through a broadcast hash join
on the report date, so the recipient list is never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.text import report_date_stamp
from crossline.params import DEFAULT_LOOKBACK_DAYS, as_date

SUBJECT = "Moving-average cross screener: daily report"
DEFAULT_SENDER = "screener@example.com"
OUTBOX_COLUMNS = ("report_date", "sender", "recipient", "subject", "body", "attachment_name")


def report_status(report: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: ``report_date``, ``has_rows`` and ``row_count`` of a day's report."""
    return report.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(as_date(as_of)).alias("report_date"),
        (F.col("row_count") > 0).alias("has_rows"),
        F.col("row_count"),
    )


def attachment_name(report_date: Column) -> Column:
    return F.concat(F.lit("MA Cross results on "), report_date_stamp(report_date), F.lit(".csv"))


def lookback_phrase(lookback_days: int | None) -> str:
    if lookback_days is None:
        return "the recent lookback window"
    return f"the last {int(lookback_days)} days"


def digest_text(status: DataFrame, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Subject, body and attachment name chosen by whether the report has rows."""
    phrase = lookback_phrase(lookback_days)
    name = attachment_name(F.col("report_date"))
    found = F.format_string(
        f"Moving-average crosses were found within {phrase}. "
        "The details are in the attached file %s.", name)
    none = F.lit(f"No moving-average crosses were found within {phrase}. "
                 "No attachment is included.")
    return status.select(
        "report_date", "has_rows",
        F.lit(SUBJECT).alias("subject"),
        F.when(F.col("has_rows"), found).otherwise(none).alias("body"),
        F.when(F.col("has_rows"), name).alias("attachment_name"),
    )


def changes_digest(changes: DataFrame, days: DataFrame) -> DataFrame:
    """Subject and body that tell which companies entered or left the report of each day.

    ``changes`` has ``report_date``, ``company_name`` and ``change`` (``entered``
    or ``left``), ``days`` the dates to write for.  Names stand one on a line, in
    binary order and unchanged.
    """
    names = lambda change: F.array_sort(F.collect_list(F.when(F.col("change") == change, F.col("company_name"))))
    by_day = changes.groupBy("report_date").agg(names("entered").alias("entered"), names("left").alias("left"))
    none = F.array().cast("array<string>")
    rows = days.join(by_day, "report_date", "left").select(
        "report_date", F.coalesce("entered", none).alias("entered"), F.coalesce("left", none).alias("left"))
    entered, left = F.size("entered"), F.size("left")
    lines = F.concat(F.array(F.concat(F.lit("Entered: "), entered.cast("string"))),
                     F.transform("entered", lambda name: F.concat(F.lit("+ "), name)),
                     F.array(F.concat(F.lit("Left: "), left.cast("string"))),
                     F.transform("left", lambda name: F.concat(F.lit("- "), name)))
    return rows.select(
        "report_date", entered.cast("long").alias("entered_count"), left.cast("long").alias("left_count"),
        F.format_string("Cross report changes on %s: %d entered, %d left", F.col("report_date").cast("string"), entered, left)
        .alias("subject"),
        F.when(entered + left == 0, F.lit("No changes since the previous report.")).otherwise(F.array_join(lines, "\n"))
        .alias("body"))


def recipients(subscribers: DataFrame) -> DataFrame:
    """Every subscriber with a non-null email, exactly as stored; repeats kept."""
    return subscribers.where(F.col("email").isNotNull()).select("subscriber_id", "email")


def outbox(recipient_rows: DataFrame, digest: DataFrame, sender: str = DEFAULT_SENDER, keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per recipient row for each digest row, matched on ``report_date``.

    ``keep`` names further columns of the recipients that the messages carry.

    ``recipient_rows`` must carry ``report_date``; the digest holds one row per
    date, so it is broadcast (its size is the number of report dates).
    """
    return recipient_rows.join(F.broadcast(digest), "report_date").select(
        "report_date", *keep,
        F.lit(sender).alias("sender"),
        F.col("email").alias("recipient"),
        "subject", "body", "attachment_name",
    )


def daily_outbox(subscribers: DataFrame, digest: DataFrame, as_of: dt.date,
                 sender: str = DEFAULT_SENDER) -> DataFrame:
    rows = recipients(subscribers).withColumn("report_date", F.lit(as_date(as_of)))
    return outbox(rows, digest, sender)
