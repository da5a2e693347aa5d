"""Trailing simple moving averages over rows, and the exact sign of their gap.

Means count *rows* of the aligned calendar, not days.  A mean exists only when
its whole frame is present: the count of closes over the frame must equal its
length, which also rules out frames that run past a ticker's first row.  Spark's
``avg`` alone would accept a short or gappy frame.

The sign of fast minus slow is computed from the exact decimal sums,
``slow * sum_fast - fast * sum_slow``, which has the sign of the difference of
means without any rounding; double means over a flat series can differ in the
last bit and would invent crosses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.params import DEFAULT_FAST, DEFAULT_SLOW


def ticker_window(by: tuple[str, ...] = ()):
    """Rows of one series in date order: a ticker, or a ticker within each value of ``by``."""
    return Window.partitionBy(*by, "ticker").orderBy("trade_date")


def trailing_sums(aligned: DataFrame, lengths, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_sum{n}``: the exact sum of the last ``n`` closes, null unless all ``n`` exist.

    Spark evaluates a sliding row frame by re-aggregating the whole frame on
    every row, which costs rows x n.  Running (prefix) totals are incremental,
    so each trailing sum is a running total minus the running total ``n``
    rows earlier: one pass whatever the lengths.  Totals are decimal, so the
    subtraction is exact.
    """
    w = ticker_window(by)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(aligned.schema["close"].dataType)
    out = aligned.withColumn("_run_sum", F.sum(F.coalesce(F.col("close"), zero)).over(running)) \
        .withColumn("_run_count", F.count("close").over(running))
    for n in sorted(set(lengths)):
        count_n = F.col("_run_count") - F.lag("_run_count", n, 0).over(w)
        sum_n = F.col("_run_sum") - F.coalesce(F.lag("_run_sum", n).over(w), zero)
        out = out.withColumn(f"_sum{n}", F.when(count_n == F.lit(n), sum_n))
    return out.drop("_run_sum", "_run_count")


def moving_averages(aligned: DataFrame, fast: int = DEFAULT_FAST, slow: int = DEFAULT_SLOW,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``ma_fast``, ``ma_slow`` (doubles) and ``spread_sign`` (-1, 0, 1 or null).

    A series is one ticker's rows, or one ticker's rows within each value of
    the ``by`` columns (such as a run date, when many runs are computed at once).
    """
    if not 0 < fast < slow:
        raise ValueError("need 0 < fast < slow")
    with_sums = trailing_sums(aligned, (fast, slow), by)
    sum_fast, sum_slow = F.col(f"_sum{fast}"), F.col(f"_sum{slow}")
    spread = sum_fast * F.lit(slow) - sum_slow * F.lit(fast)
    return with_sums.select(
        *aligned.columns,
        (sum_fast.cast("double") / F.lit(float(fast))).alias("ma_fast"),
        (sum_slow.cast("double") / F.lit(float(slow))).alias("ma_slow"),
        F.signum(spread).cast("int").alias("spread_sign"),
    )


def valid_average_bars(averages: DataFrame) -> DataFrame:
    """Rows on which both means exist: the rows the bridging gap policy compares."""
    return averages.where(F.col("ma_fast").isNotNull() & F.col("ma_slow").isNotNull())
