"""Split series into periods in which one variable keeps the same linear relation to another."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest rows of a period.
LEAST = 60
#: What a period costs, in multiples of ln(rows) times the mean squared residual of one fit over all rows.
PENALTY = 3.0


#: Places whose best cuts are looked for together; their arrays fit a processor's cache.
TOGETHER = 12


class _Residuals:
    """Squared residuals of the regression over any stretch of rows, from running sums."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        x, y = x - x.mean(), y - y.mean()
        self.sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)
        self.spread = self.sums[2, -1] / len(x)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sum of squares from each of ``starts`` (a row) up to each of ``ends`` (a column); what rounding leaves of a perfect fit is 0."""
        n = (ends - starts[:, None]).astype(float)
        sx, sy, sxx, sxy, syy = (each[ends] - each[starts, None] for each in self.sums)
        share = sx / n
        sxx -= share * sx
        sxy -= share * sy
        syy -= sy * sy / n
        n *= 1e-12 * self.spread
        varies = sxx > n
        if varies.all():
            left = syy - sxy * sxy / sxx
        else:
            left = syy - np.where(varies, sxy * sxy / np.where(varies, sxx, 1), 0)
        left[left <= 1e-12 * np.maximum(syy, self.sums[4, -1] * 1e-3)] = 0
        return left


def cut(x: np.ndarray, y: np.ndarray, least: int = LEAST, penalty: float = PENALTY) -> list[int]:
    """Row numbers at which the best cut's periods start.

    The best cut of the rows from any place on consists of a first period and the best cut of
    what follows, so it is found from the end of the series backwards. An end that loses
    against a cut at this place even without paying for it can't win for earlier places either, and is dropped.
    A period has ``least`` rows at least, so neighbouring places don't depend on each other and are solved together.
    """
    n = len(x)
    residuals = _Residuals(x, y)
    price = penalty * np.log(n) * residuals.between(np.array([0]), np.array([n]))[0, 0] / n
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    usable_until = np.full(n + 1, -1)  # the first row from which on a place may still end a period
    together = min(least, TOGETHER)
    for last in range(n - least, -1, -together):
        places = np.arange(last, max(last - together, -1), -1)
        ends = np.arange(places[-1] + least, n + 1)
        ends = ends[np.isfinite(cost[ends]) & (usable_until[ends] <= last)]
        without = residuals.between(places, ends) + cost[ends]
        near_ends = np.searchsorted(ends, last + least)  # only these may be too near to some of the places
        without[:, :near_ends][ends[:near_ends] - places[:, None] < least] = np.inf
        total = without + price
        # of equal cuts the one with fewer periods counts, then the one whose second period starts earlier
        near = total <= total.min(axis=1, keepdims=True) * (1 + 1e-12)
        best = np.where(near, periods[ends], n + 1).argmin(axis=1)
        cost[places], periods[places], following[places] = total[np.arange(len(places)), best], periods[ends[best]] + 1, ends[best]
        lost = (without > cost[places, None] * (1 + 1e-9)) & np.isfinite(without) & (ends < n)
        first = places[lost.argmax(axis=0)] - least + 1
        usable_until[ends] = np.maximum(usable_until[ends], np.where(lost.any(axis=0), first, -1))
    starts = [0]
    while n >= least and following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def relationship_periods(rows: DataFrame, x: str, y: str, least: int = LEAST, penalty: float = PENALTY) -> DataFrame:
    """Periods of each symbol with their fits of ``y`` on ``x``: (symbol, period, start_date, end_date, n_days, alpha, beta, rmse).

    The cut chosen has the least squared residuals plus a price per period. A symbol has at most one row a day, so a
    group is bounded by the calendar.
    """

    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        xs, ys, dates = series[x].to_numpy(float), series[y].to_numpy(float), series["date"].to_numpy()
        starts, out = cut(xs, ys, least, penalty), []
        for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(xs)]), 1):
            px, py = xs[a:b], ys[a:b]
            beta = alpha = np.nan
            left = py - py.mean()
            if px.min() < px.max():
                around = px - px.mean()
                beta = around @ py / (around @ around)
                alpha = py.mean() - beta * px.mean()
                left = py - alpha - beta * px
            out.append((series["symbol"].iloc[0], number, dates[a], dates[b - 1], b - a, alpha, beta, np.sqrt(np.mean(left**2))))
        return pd.DataFrame(out, columns=["symbol", "period", "start_date", "end_date", "n_days", "alpha", "beta", "rmse"])

    known = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select("symbol", "date", x, y)
    return known.groupBy("symbol").applyInPandas(
        split, "symbol string, period int, start_date date, end_date date, n_days bigint, alpha double, beta double, rmse double"
    )
