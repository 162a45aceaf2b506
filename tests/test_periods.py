"""Periods and trends: planted changes are found, and no other cut or trend does better."""

import datetime as dt
import itertools

import numpy as np
import pytest

from marketframe.operators import periods, trend


def cost(x, y, starts, price):
    total = 0
    for a, b in zip(starts, [*starts[1:], len(x)]):
        design = np.column_stack([np.ones(b - a), x[a:b]])
        total += ((y[a:b] - design @ np.linalg.lstsq(design, y[a:b], rcond=None)[0]) ** 2).sum() + price
    return total


def test_no_cut_is_better():
    rng = np.random.default_rng(0)
    for trial in range(60):
        n = int(rng.integers(3, 15))
        x, slope = rng.normal(size=n), np.where(np.arange(n) < n * rng.random(), 1, rng.normal() * 3)
        y = slope * x + rng.normal(size=n) / 5
        found = periods.cut(x, y, least=3, penalty=0.2)
        price = 0.2 * np.log(n) * cost(x, y, [0], 0) / n
        every = [[0, *inner] for k in range(n // 3) for inner in itertools.combinations(range(3, n - 2), k) if np.all(np.diff([0, *inner, n]) >= 3)]
        assert found in every
        assert cost(x, y, found, price) == pytest.approx(min(cost(x, y, e, price) for e in every), rel=1e-9)


def test_planted_breaks_are_found(spark):
    rng = np.random.default_rng(1)
    market = rng.normal(size=700) / 100
    beta = np.repeat([1.0, -0.5, 2.0], [200, 260, 240])
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i)
    rows = [("BREAKS", day(i), float(beta[i] * market[i] + rng.normal() / 2000), float(market[i])) for i in range(700)]
    rows += [("SAME", day(i), float(market[i]), float(market[i])) for i in range(300)] + [("FLAT", day(i), 0.25 * (i % 2), 0.5) for i in range(130)]
    rows += [("FEW", day(i), 0.5 * i, 1.0 * i) for i in range(5)] + [("FEW", day(9), None, 1.0), ("NONE", day(9), 1.0, None)]
    out = periods.relationship_periods(spark.createDataFrame(rows, "symbol string, date date, returns double, market double"), "market", "returns").collect()
    breaks = sorted((r for r in out if r.symbol == "BREAKS"), key=lambda r: r.period)
    assert [abs((r.start_date - day(d)).days) <= 2 for r, d in zip(breaks, (0, 200, 460))] == [True] * 3 and len(breaks) == 3
    assert [r.beta for r in breaks] == pytest.approx([1.0, -0.5, 2.0], abs=0.05) and sum(r.n_days for r in breaks) == 700
    others = {r.symbol: r for r in out if r.symbol != "BREAKS"}
    assert len(out) == 6 and others["SAME"].beta == pytest.approx(1) and others["FEW"].n_days == 5
    assert (others["FLAT"].alpha, others["FLAT"].beta, others["FLAT"].rmse) == (None, None, pytest.approx(0.125))


def test_sparse_fit_meets_the_conditions_of_a_minimum():
    rng = np.random.default_rng(2)
    for _ in range(100):
        m = int(rng.integers(1, 40))
        at = np.sort(rng.random(m))
        x = np.maximum(np.linspace(0, 1, 300)[:, None] - at, 0)  # neighbouring bends are almost alike
        gram, target = x.T @ x / 300, x.T @ np.cumsum(rng.normal(size=300)) / 3000
        price = np.abs(target).max() * rng.random() / 2
        d = trend.sparse_least_squares(gram, target, price)
        slope = gram @ d - target
        # no idle bend would lower the sum, and at every other one the sum is level
        assert np.abs(slope).max() <= price * (1 + 1e-6) and slope[d != 0] == pytest.approx(-price * np.sign(d[d != 0]), rel=1e-6)


def test_planted_bends_and_effects_are_recovered(spark):
    rng = np.random.default_rng(3)
    first = dt.date(2020, 1, 6)
    dates = [d for d in (first + dt.timedelta(days=i) for i in range(1100)) if d.weekday() < 5]
    holidays = dates[40::90]
    dates = [d for d in dates if d not in holidays]
    bend = dt.date(2021, 7, 1)
    rows = []
    for previous, d in zip([first, *dates], dates):
        level = 4 + 0.2 * (d - first).days / 365.25 - 0.6 * max((d - bend).days, 0) / 365.25
        extra = 0.05 * (d.weekday() == 0) + 0.03 * any(previous < h < d for h in holidays)
        rows.append(("X", d, float(np.exp(level + extra + rng.normal() / 1000))))
    rows += [("ONE", first, 2.0), ("TWO", first, 2.0), ("TWO", first + dt.timedelta(days=1), 3.0), ("GAP", first, None)]
    out = trend.trend_bends(
        spark.createDataFrame(rows, "symbol string, date date, close double"), spark.createDataFrame([("X", "NYX")], "symbol string, exchange string"),
        spark.createDataFrame([("NYX", h) for h in holidays], "exchange string, holiday_date date"), price=0.0001,
    ).collect()
    x = {(r.term, r.from_date): r.value for r in out if r.symbol == "X"}
    slopes = {d: v for (term, d), v in x.items() if term == "slope"}
    assert len(slopes) == 13 and all(v == pytest.approx(0.2 if d < bend else -0.4, abs=0.03) for d, v in slopes.items())
    weekdays = [x[f"weekday_{n}", first] for n in range(5)]
    assert weekdays == pytest.approx([0.04, *[-0.01] * 4], abs=0.002) and sum(weekdays) == pytest.approx(0, abs=1e-12)
    assert x["holiday", first] == pytest.approx(0.03, abs=0.002) and x["level", first] == pytest.approx(4.01, abs=0.02)
    one = {r.term: r.value for r in out if r.symbol == "ONE"}
    assert one["level"] + one["weekday_0"] == pytest.approx(np.log(2)) and {r.symbol for r in out} == {"X", "ONE", "TWO"}


def test_neighbouring_places_are_solved_together(monkeypatch):
    calls = []
    between = periods._Residuals.between
    monkeypatch.setattr(periods._Residuals, "between", lambda self, *args: calls.append(1) or between(self, *args))
    x = np.random.default_rng(4).normal(size=600)
    assert periods.cut(x, np.where(np.arange(600) < 250, x, -x)) == [0, 250] and len(calls) < 600 / 5
