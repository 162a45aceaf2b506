"""Portfolio weights: optimal by their own conditions, and blind to later bars."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators.portfolio import PENALTY, least_variance, monthly_weights, onto_simplex
from marketframe.plans.bars import MARKET, clean_bars
from marketframe.sources.tables import LandedTables
from tests.conftest import data_root


def value_and_slopes(returns: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    cov = np.atleast_2d(np.cov(returns, bias=True))
    mean = np.trace(cov) / len(cov)
    return weights @ cov @ weights + PENALTY * mean * weights @ weights, 2 * cov @ weights + 2 * PENALTY * mean * weights


def distance_to_minimum(returns: np.ndarray, weights: np.ndarray) -> float:
    """A bound, relative to the value: no weights can gain more than moving all money to the symbol with the least slope."""
    value, slopes = value_and_slopes(returns, weights)
    return (weights @ slopes - slopes.min()) / value if value else 0.0


@pytest.mark.parametrize("symbols, days", [(1, 250), (2, 30), (40, 250), (700, 250)])
def test_weights_meet_the_conditions_of_a_minimum(symbols, days):
    rng = np.random.default_rng(symbols)
    returns = rng.normal(0, 0.01, (symbols, days)) * rng.uniform(0.1, 5, (symbols, 1)) + rng.normal(0, 0.01, days)
    weights = least_variance(returns)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert distance_to_minimum(returns, weights) < 1e-4


def test_symbols_without_movement_and_repeated_ones():
    assert least_variance(np.zeros((4, 10))) == pytest.approx([0.25] * 4)
    moving = np.random.default_rng(1).normal(0, 0.01, 250)
    assert least_variance(np.stack([moving, moving])) == pytest.approx([0.5, 0.5])
    # unlike variances a and b without correlation: weights in the ratio (b + p) : (a + p), p the penalty's share
    a, b = np.tile([0.01, -0.01, 0.01, -0.01], 25), np.tile([0.02, 0.02, -0.02, -0.02], 25)
    p = PENALTY * (1e-4 + 4e-4) / 2
    assert least_variance(np.stack([a, b]))[0] == pytest.approx((4e-4 + p) / (5e-4 + 2 * p), rel=1e-3)
    assert onto_simplex(np.array([0.4, 2.0, -1.0])) == pytest.approx([0, 1, 0])


def test_who_takes_part_and_from_which_days(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(i) for i in range(60) if (start + dt.timedelta(i)).weekday() < 5]  # to the end of February
    rng = np.random.default_rng(3)
    rows = [(s, d, float(c)) for s in ("M", "A") for d, c in zip(days, rng.uniform(9, 11, len(days)))]
    before = [d for d in days if d.month == 1]
    rows += [("late", d, 10.0 + d.day) for d in before[-10:]]  # no bar before the window
    rows += [("gone", d, 10.0 + d.day) for d in before[:-3]]  # no bar in its last days
    rows += [("early", before[0] - dt.timedelta(30), 5.0), ("early", before[-3], 6.0)]  # older than the market's first day
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    got = monthly_weights(bars, "M", window=10, recent=3).toPandas()
    assert set(got["month"]) == {dt.date(2024, 2, 1)}
    assert sorted(got["symbol"]) == ["A", "M", "early"]

    closes = bars.toPandas().pivot(index="date", columns="symbol", values="close").ffill().loc[before[-11:], ["A", "M", "early"]]
    returns = closes.pct_change().iloc[1:].to_numpy().T
    assert distance_to_minimum(returns, got.sort_values("symbol")["weight"].to_numpy()) < 1e-4


def test_later_bars_never_change_a_month(spark):
    t = LandedTables(spark, os.path.join(data_root(), "sf0.01"))
    bars = clean_bars(t).select("symbol", "date", "close")
    days = bars.where(F.col("symbol") == MARKET).select("date")
    cut = days.select(F.median(F.unix_date("date"))).head()[0]
    cut = (dt.date(1970, 1, 1) + dt.timedelta(int(cut))).replace(day=1)
    whole = monthly_weights(bars, MARKET).where(F.col("month") < cut).toPandas()
    part = monthly_weights(bars.where(F.col("date") < cut), MARKET).toPandas()
    assert len(part)
    key = ["month", "symbol"]
    pd.testing.assert_frame_equal(whole.sort_values(key, ignore_index=True), part.sort_values(key, ignore_index=True))
