"""Where the sign of the gap between two means changes, for many run dates at once.

A bar belongs to the scan windows of up to 50 run dates.  Instead of a copy for
each of them, a bar carries the run dates that see it as the bits of one number.
Tasks read the bars ticker by ticker and look at thousands of tickers at a time:
for each run date they align the closes on the sessions of the tickers'
exchanges, as :func:`crossline.operators.alignment.align_calendar` does, and add
up both means' closes exactly.  Only rows with a new sign leave a task.  A series
without the rows that repeat a sign has the same crosses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.operators.crosses import GOLDEN
from crossline.params import ScanParams

#: Run dates that fit into the bits of one number.
MOST_RUNS = 62
#: Bars that a task looks at together.
BATCH_BARS = 200_000
#: Stands for the sign of a row without both means.
NO_SIGN = 2
#: Bits of the lower part of a close, so that sums of neither part overflow.
LOW_BITS = 30


def run_bits(start: Column, end: Column, first: Column) -> Column:
    """Bits of the run dates from ``start`` to ``end``, counted from ``first``; only for ``start <= end``."""
    ones = F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(end, start) + 1) - 1
    return F.call_function("shiftleft", ones, F.datediff(start, first))


def _trailing(values: np.ndarray, length: int) -> np.ndarray:
    """Sums of ``length`` columns up to each one, from the first that has so many."""
    totals = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
    return totals[:, length:] - totals[:, :-length]


def gap_signs(closes: np.ndarray, priced: np.ndarray, fast: int, slow: int) -> np.ndarray:
    """Sign of fast minus slow mean on each session, from closes in millionths."""
    signs = np.full(closes.shape, NO_SIGN, np.int8)
    if closes.shape[1] >= slow:
        low = (1 << LOW_BITS) - 1
        gap = lambda part: slow * _trailing(part, fast)[:, slow - fast:] - fast * _trailing(part, slow)
        below = gap(closes & low)
        above = gap(closes >> LOW_BITS) + (below >> LOW_BITS)
        sign = np.where(above != 0, np.sign(above), np.sign(below & low))
        signs[:, slow - 1:] = np.where(_trailing(priced, slow) == slow, sign, NO_SIGN)
    return signs


def _changes(bars: pa.Table, venues: pa.Array, sessions: np.ndarray, runs: int, widest: int,
             params: ScanParams) -> Iterator[pa.RecordBatch]:
    """Rows with a new sign, for tickers that may have a recent cross, run date by run date."""
    tickers = bars["ticker"].combine_chunks().dictionary_encode()
    owner, names = tickers.indices.to_numpy(), tickers.dictionary
    day, seen_on = bars["day"].to_numpy(), bars["runs"].to_numpy()
    priced, close = bars["close"].is_valid().to_numpy(), pc.fill_null(bars["close"], 0).to_numpy()
    venue = pc.index_in(bars["exchange_code"], venues).to_numpy()
    for run in range(runs):
        today = run + widest
        start = today - params.window_days
        seen = np.flatnonzero((seen_on >> run & 1 > 0) & (day >= start))
        if not len(seen):
            continue
        last = np.append(owner[seen][1:] != owner[seen][:-1], True)
        row, column = np.cumsum(last) - last, day[seen] - start
        shape = (int(last.sum()), params.window_days)
        closes, known = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        closes[row, column], known[row, column] = close[seen], priced[seen]
        # Sessions of each ticker's exchange, that of its latest bar, moved to the left.
        is_open = sessions[venue[seen[last]], start:today] >> run & 1
        order = np.argsort(1 - is_open, axis=1, kind="stable")[:, :is_open.sum(axis=1).max()]
        moved = lambda values: np.take_along_axis(values, order, axis=1)
        signs = gap_signs(moved(closes), moved(known * is_open), params.fast, params.slow)
        changed = moved(is_open) > 0
        changed[:, 1:] &= signs[:, 1:] != signs[:, :-1]
        recent = changed & (order + start > today - params.lookback_days) & (signs == (1 if params.factor == GOLDEN else -1))
        at, column = np.nonzero(changed & recent.any(axis=1)[:, None])
        sign = signs[at, column].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(at), run, np.int32)), names.take(pa.array(owner[seen[last]][at])),
             pa.array((order[at, column] + start).astype(np.int32)), pa.array(sign, mask=sign == NO_SIGN)],
            ["run", "ticker", "day", "spread_sign"])


def sign_changes(bars: DataFrame, calendar: pa.Table, runs: int, widest: int, params: ScanParams) -> DataFrame:
    """``run``, ``ticker``, ``day`` and ``spread_sign`` where the sign changes, for tickers with a recent change to the cross's side.

    ``bars`` hold a ticker's ``day``, ``close`` in millionths, ``exchange_code``
    and ``runs``, the bits of the run dates that see the bar; ``calendar`` holds
    the same bits for each exchange and day.  Days count from ``widest`` days
    before the first run date.
    """
    venues = pc.unique(calendar["exchange_code"])
    sessions = np.zeros((len(venues), widest + runs), np.int64)
    sessions[pc.index_in(calendar["exchange_code"], venues).to_numpy(), calendar["day"].to_numpy()] = calendar["runs"].to_numpy()
    sent = bars.sparkSession.sparkContext.broadcast((venues, sessions))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A ticker's bars may go on in the next batch, so the last ticker waits for it."""
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= BATCH_BARS:
                rows = pa.Table.from_batches(waiting)
                whole = pc.index(rows["ticker"], rows["ticker"][-1]).as_py()
                yield from _changes(rows.slice(0, whole), *sent.value, runs, widest, params)
                waiting = rows.slice(whole).to_batches()
                size = len(rows) - whole
        if size:
            yield from _changes(pa.Table.from_batches(waiting), *sent.value, runs, widest, params)

    by_ticker = bars.repartition("ticker").sortWithinPartitions("ticker", "day")
    return by_ticker.mapInArrow(walk, "run int, ticker string, day int, spread_sign int")
