"""Monthly portfolio weights of least variance over all symbols.

Each month's weights come from the trading days before it alone. They minimise the variance of the portfolio's daily
return plus a penalty on large single weights; they are at least 0 and add up to 1.

Every symbol's closes are laid on the market's calendar, the last close standing until the next one, and cut into one
window of returns per month. The months are then solved in parallel. A symbol takes 2 KB in its month's task, so a
million listed symbols would need 2 GB there; neither a longer history nor repeated deliveries add to that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.asof import bounded_by_calendar

#: Trading days in a window, and how many of the last ones must have seen a bar of the symbol.
WINDOW, RECENT = 250, 5
#: Weight of the penalty: this times the mean variance of a symbol times the sum of squared weights.
PENALTY = 0.1
#: A month is solved when its value is proven to be this close to the minimum, relative to it.
GAP = 1e-11


def onto_simplex(v: np.ndarray) -> np.ndarray:
    """The weights (at least 0, adding up to 1) nearest to ``v``."""
    falling = np.sort(v)[::-1]
    excess = (np.cumsum(falling) - 1) / np.arange(1, len(v) + 1)
    return np.maximum(v - excess[np.flatnonzero(falling > excess)[-1]], 0)


def least_variance(returns: np.ndarray, penalty: float = PENALTY, gap: float = GAP) -> np.ndarray:
    """Weights of the rows of ``returns`` (symbols x days).

    Newton's method on the dual problem, which has one unknown per day, however many symbols there are. Every step
    gives valid weights and a lower bound of the minimum, and the search ends when both meet.
    """
    x = (returns - returns.mean(1, keepdims=True)) / np.sqrt(returns.shape[1])
    mean_variance = (x**2).sum(1).mean()
    if not mean_variance > 0:
        return np.full(len(x), 1 / len(x))
    x /= np.sqrt(mean_variance)

    def at(y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """The weights that belong to ``y``, their portfolio's return per day, and the lower bound."""
        weights = onto_simplex(-(x @ y) / penalty)
        total = weights @ x
        return weights, total, 2 * y @ total + penalty * weights @ weights - y @ y

    y = x.mean(0)
    weights, total, bound = at(y)
    while total @ total + penalty * weights @ weights - bound > gap * bound:
        held = x[weights > 0]
        held = held - held.mean(0)
        step = np.linalg.solve(np.eye(len(y)) + held.T @ held / penalty, total - y)
        size, rise = 1.0, step @ (total - y)
        while (new := at(y + size * step))[2] < bound + 1e-4 * size * rise and size > 1e-9:
            size /= 2
        if new[2] <= bound:  # as near as rounding allows
            break
        y = y + size * step
        weights, total, bound = new
    return weights


def month_windows(days: DataFrame, window: int = WINDOW) -> pd.DataFrame:
    """Per month of ``days`` (date, day: its number from 0) with enough days before it: the number of its first day."""
    first = days.groupBy(F.trunc("date", "month").alias("month")).agg(F.min("day").alias("first"))
    return first.where(F.col("first") > window).orderBy("month").toPandas()


def monthly_weights(bars: DataFrame, market: str, window: int = WINDOW, recent: int = RECENT, penalty: float = PENALTY) -> DataFrame:
    """(month, symbol, weight) from daily ``bars`` (symbol, date, close); the days are those of the symbol ``market``.

    A month counts if ``window`` + 1 days lie before it. A symbol takes part if it has a bar by the day before the window, and one
    within the window's last ``recent`` days.
    """
    bars = bars.where("date is not null")
    order = Window.orderBy("date")  # the market's days alone, one row per date
    days = bars.where(F.col("symbol") == market).select("date").distinct()
    days = days.select("date", (F.row_number().over(order) - 1).alias("day"), F.lag("date").over(order).alias("before"))
    days = bounded_by_calendar(days)
    months = month_windows(days, window)
    dates = days.orderBy("date").select(F.unix_date("date").alias("d")).toPandas()["d"].to_numpy()

    # a close is known from the first market day on or after its date
    since = F.explode(F.sequence(F.coalesce(F.date_add("before", 1), "date"), "date")).alias("_known")
    calendar = bounded_by_calendar(days.select("day", since))
    start = days.select(F.min("date")).scalar()
    known = bars.withColumn("_known", F.greatest("date", start)).join(calendar, "_known")
    closes = known.groupBy("symbol", "day").agg(F.max(F.struct("date", "close")).alias("last"))
    series = closes.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("day", F.unix_date("last.date").alias("date"), "last.close"))).alias("bars"))
    series = series.select("symbol", F.col("bars.day").alias("day"), F.col("bars.date").alias("date"), F.col("bars.close").alias("close"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, day, date, close in batch.itertuples(index=False):
                last = np.searchsorted(day, np.arange(len(dates)), "right") - 1
                found = []
                for month, first in months.itertuples(index=False):
                    if last[first - window - 1] >= 0 and date[last[first - 1]] >= dates[first - recent]:
                        price = close[last[first - window - 1 : first]]
                        found.append((month, symbol, price[1:] / price[:-1] - 1))
                if found:
                    yield pd.DataFrame(found, columns=["month", "symbol", "returns"])

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        return rows[["month", "symbol"]].assign(weight=least_variance(np.stack(rows["returns"].to_list()), penalty))

    windows = series.mapInPandas(cut, "month date, symbol string, returns array<double>")
    return windows.groupBy("month").applyInPandas(solve, "month date, symbol string, weight double")
