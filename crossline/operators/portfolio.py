"""Following the crosses with limited money: one small portfolio per exchange.

Which tickers a portfolio trades depends on the crosses alone, and what it
earns on the returns of the few tickers it holds.  So the trades are chosen
first, from at most twice as many golden crosses a day as there are places, and
only the rows of holdings are then followed day by day.  Both passes run per
exchange in date order over a number of rows that depends on the number of
sessions and places, not on that of listings.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.operators.backtests import session_change
from crossline.operators.crosses import DROP, GOLDEN
from crossline.session import materialize

TRADES = "exchange_code string, ticker string, entry date, exit date"
VALUES = "exchange_code string, trade_date date, bought int, sold int, held int, value double"


def purchase_candidates(crosses: DataFrame, positions: int) -> DataFrame:
    """Each exchange's first golden crosses of a day with the ticker's next drop cross as ``exit``.

    At most ``positions`` of them can be held already, so twice as many always
    include every ticker that could be bought.
    """
    later = Window.partitionBy("ticker").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    sale = F.last(F.when(F.col("factor") == DROP, F.col("trade_date")), ignorenulls=True).over(later)
    golden = crosses.withColumn("exit", sale).where(F.col("factor") == GOLDEN)
    place = F.row_number().over(Window.partitionBy("exchange_code", "trade_date").orderBy("ticker"))
    return golden.withColumn("place", place).where(F.col("place") <= 2 * positions).select(
        "exchange_code", "ticker", F.col("trade_date").alias("entry"), "exit", "place")


def chosen_trades(candidates: DataFrame, positions: int) -> DataFrame:
    """The purchases for which a place was free, with the date of sale if there is one."""

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        held, chosen = {}, []
        for row in rows.sort_values(["entry", "place"]).itertuples():
            held = {ticker: exit for ticker, exit in held.items() if pd.isna(exit) or exit > row.entry}
            if row.ticker not in held and len(held) < positions:
                held[row.ticker] = row.exit
                chosen.append((row.exchange_code, row.ticker, row.entry, row.exit))
        return pd.DataFrame(chosen, columns=["exchange_code", "ticker", "entry", "exit"])

    return candidates.groupBy("exchange_code").applyInPandas(choose, TRADES)


def portfolio_values(sessions: DataFrame, positions: int) -> DataFrame:
    """Worth of each exchange's portfolio on every session.

    ``sessions`` holds a row without ticker for every session, and one per
    holding and session from its purchase to its sale.
    """

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        cash, worth, values = 1.0, {}, []
        columns = ["trade_date", "ticker", "change", "bought", "sold"]
        in_order = rows.sort_values(["trade_date", "ticker"])[columns].itertuples(index=False)
        for day, today in groupby(in_order, key=lambda row: row.trade_date):
            holdings = [row for row in today if isinstance(row.ticker, str)]
            for row in holdings:
                if not row.bought:
                    worth[row.ticker] *= 1 + row.change
            sold = [row.ticker for row in holdings if row.sold]
            cash += sum(worth.pop(ticker) for ticker in sold)
            bought = [row.ticker for row in holdings if row.bought]
            if bought:
                price = cash / (positions - len(worth))
                worth |= dict.fromkeys(bought, price)
                cash -= price * len(bought)
            values.append((day, len(bought), len(sold), len(worth), cash + sum(worth.values())))
        result = pd.DataFrame(values, columns=["trade_date", "bought", "sold", "held", "value"])
        return result.assign(exchange_code=rows["exchange_code"].iloc[0])

    return sessions.groupBy("exchange_code").applyInPandas(follow, VALUES)


def limited_capital_backtest(flagged: DataFrame, positions: int = 5) -> DataFrame:
    """Daily worth of a portfolio per exchange that buys on golden and sells on drop crosses.

    A portfolio starts as cash of 1 and has ``positions`` places.  On a session
    its holdings first earn their return, then those with a drop cross are sold,
    then tickers with a golden cross are bought in order of their name while
    places are free, each for an equal part of the cash per free place.
    """
    rows = materialize(flagged.select("exchange_code", "ticker", "trade_date", "factor", session_change().alias("change")))
    trades = chosen_trades(purchase_candidates(rows.where("factor is not null"), positions), positions)
    during = (F.col("trade_date") >= F.col("entry")) & (F.col("exit").isNull() | (F.col("trade_date") <= F.col("exit")))
    holdings = rows.join(trades.drop("exchange_code"), "ticker").where(during).select(
        "exchange_code", "trade_date", "ticker", F.coalesce("change", F.lit(0.0)).alias("change"),
        (F.col("trade_date") == F.col("entry")).alias("bought"), F.coalesce(F.col("trade_date") == F.col("exit"), F.lit(False)).alias("sold"))
    calendar = rows.select("exchange_code", "trade_date").distinct()
    return portfolio_values(holdings.unionByName(calendar, allowMissingColumns=True), positions)
