"""Long-term trends whose slope changes at few of the possible dates, apart from weekday and holiday effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a change of the slope by one a year costs, beside the mean squared residual.
PENALTY = 0.003
YEAR = 365.25


def sparse_least_squares(gram: np.ndarray, target: np.ndarray, price: float) -> np.ndarray:
    """The ``d`` with the least ``d'Gd / 2 - c'd + price * sum(abs(d))``.

    Coefficients join one by one where the sum falls most steeply. With their signs held, the best values solve a small linear
    system; on the way there, the best point at which a sign changes is taken instead.
    """
    d = np.zeros(len(target))
    gram = gram + np.eye(len(target)) * 1e-13 * max(np.trace(gram), 1e-300)
    value = lambda v: v @ gram @ v / 2 - target @ v + price * np.abs(v).sum()
    for _ in range(50 * len(target) + 50):
        slope = gram @ d - target
        idle = np.where(d == 0, np.abs(slope), 0)
        signs = np.sign(d)
        on = d != 0
        if np.all(np.abs(slope[on] + price * signs[on]) <= 1e-9 * price):
            if not len(d) or idle.max() <= price * (1 + 1e-9):
                break
            joins = int(idle.argmax())
            signs[joins], on[joins] = -np.sign(slope[joins]), True
        best = np.zeros_like(d)
        best[on] = np.linalg.solve(gram[np.ix_(on, on)], target[on] - price * signs[on])
        crossing = np.flatnonzero(on & (d != 0) & (np.sign(best) != np.sign(d)))
        tries = [best]
        for i in crossing:
            stop = d + (best - d) * (d[i] / (d[i] - best[i]))
            stop[i] = 0
            tries.append(stop)
        new = min(tries, key=value)
        if value(new) >= value(d):
            break
        d = new
    return d


def fit_trend(days: np.ndarray, y: np.ndarray, weekday: np.ndarray, after_holiday: np.ndarray, changes: np.ndarray, price: float = PENALTY):
    """Fit one series: (level, slope per stretch, effect per weekday that occurs, holiday effect or None).

    ``days`` counts from the first row, ``changes`` are the days at which the slope may change.
    """
    weekdays = np.unique(weekday)
    # effects of all weekdays but the last, which balances them
    effects = (weekday[:, None] == weekdays[:-1]).astype(float) - (weekday == weekdays[-1])[:, None]
    free = np.column_stack([np.ones(len(y)), days / YEAR, effects, after_holiday[:, None][:, : int(after_holiday.any())]])
    bends = np.maximum(days[:, None] - changes, 0) / YEAR
    basis, values, _ = np.linalg.svd(free, full_matrices=False)
    basis = basis[:, values > 1e-10 * values[0]]
    apart = lambda v: v - basis @ (basis.T @ v)
    bent, left = apart(bends), apart(y)
    d = sparse_least_squares(bent.T @ bent / len(y), bent.T @ left / len(y), price / 2)
    b = np.linalg.lstsq(free, y - bends @ d, rcond=1e-10)[0]
    effect = b[2 : 1 + len(weekdays)]
    slopes = b[1] + np.concatenate([[0], np.cumsum(d)])
    return b[0], slopes, dict(zip(weekdays.tolist(), [*effect, -effect.sum()])), b[-1] if after_holiday.any() else None


def quarter_starts(first: pd.Timestamp, last: pd.Timestamp) -> pd.DatetimeIndex:
    """The first days of quarters between two dates, both excluded."""
    days = pd.date_range(first, last, freq="QS-JAN")
    return days[(days > first) & (days < last)]


def trend_bends(bars: DataFrame, instruments: DataFrame, holidays: DataFrame, col: str = "close", price: float = PENALTY) -> DataFrame:
    """Trend, weekday and holiday effects of ``ln(col)`` per symbol: (symbol, term, from_date, value).

    Terms are ``level`` (the trend on the first bar), ``slope`` of each stretch, ``weekday_0`` (Monday) to ``weekday_6``, and
    ``holiday`` for bars that follow a holiday of the symbol's exchange. A symbol has at most one bar a day, so a group is bounded by the calendar.
    """
    closed = holidays.groupBy("exchange").agg(F.collect_set("holiday_date").alias("_closed"))
    exchange = instruments.select("symbol", "exchange").join(closed, "exchange")
    before = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    rows = bars.where(F.col(col) > 0).select("symbol", "date", F.ln(col).alias("y"), before.alias("_before")).join(exchange, "symbol", "left")
    passed = F.exists("_closed", lambda h: (h > F.col("_before")) & (h < F.col("date")))
    rows = rows.select("symbol", "date", "y", F.coalesce(passed, F.lit(False)).alias("after_holiday"))

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        date = pd.to_datetime(series["date"])
        first = date.iloc[0]
        changes = quarter_starts(first, date.iloc[-1])
        level, slopes, weekdays, holiday = fit_trend(
            (date - first).dt.days.to_numpy(float), series["y"].to_numpy(float), date.dt.weekday.to_numpy(),
            series["after_holiday"].to_numpy(bool), (changes - first).days.to_numpy(float), price,
        )
        out = [("level", first, level), *[("slope", at, s) for at, s in zip([first, *changes], slopes)]]
        out += [(f"weekday_{n}", first, v) for n, v in weekdays.items()]
        out += [("holiday", first, holiday)] if holiday is not None else []
        found = pd.DataFrame(out, columns=["term", "from_date", "value"])
        return found.assign(symbol=series["symbol"].iloc[0], from_date=found["from_date"].dt.date)[["symbol", "term", "from_date", "value"]]

    return rows.groupBy("symbol").applyInPandas(fit, "symbol string, term string, from_date date, value double")
