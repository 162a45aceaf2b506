"""Statistics without a SQL statement, checked against direct NumPy/pandas versions."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators import forecast
from marketframe.plans import analysis, bars, forecasting
from marketframe.sources.tables import LandedTables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def closes(spark, data_dir):
    pdf = bars.clean_bars(LandedTables(spark, data_dir)).select("symbol", "date", "close").toPandas()
    return {s: g.sort_values("date").reset_index(drop=True) for s, g in pdf.groupby("symbol")}


def test_exp_smooth_matches_recursion(spark, data_dir, closes):
    out = analysis.exp_smooth(spark, data_dir).toPandas()
    for sym, g in list(closes.items())[:6]:
        x = g["close"].to_numpy()
        s, l, b = x[0], x[0], 0.0
        ses, lvl, tr = [s], [l], [b]
        for v in x[1:]:
            s = 0.3 * v + 0.7 * s
            l_new = 0.3 * v + 0.7 * (l + b)
            b = 0.1 * (l_new - l) + 0.9 * b
            l = l_new
            ses.append(s), lvl.append(l), tr.append(b)
        got = out[out.symbol == sym].sort_values("date")
        np.testing.assert_allclose(got["ses"], ses, rtol=1e-10)
        np.testing.assert_allclose(got["holt_next"], np.array(lvl) + np.array(tr), rtol=1e-10)


def test_holt_winters_matches_recursion(spark, data_dir, closes):
    out = analysis.holt_winters(spark, data_dir).toPandas()
    for sym, g in list(closes.items())[:6]:
        x = g["close"].to_numpy()
        level = x[:5].mean()
        trend = (x[5:10].mean() - x[:5].mean()) / 5
        season = list(x[:5] - level)
        fitted = []
        for t in range(5, len(x)):
            fitted.append(level + trend + season[t - 5])
            new_level = 0.3 * (x[t] - season[t - 5]) + 0.7 * (level + trend)
            trend = 0.1 * (new_level - level) + 0.9 * trend
            season.append(0.2 * (x[t] - new_level) + 0.8 * season[t - 5])
            level = new_level
        got = out[out.symbol == sym].sort_values("date")
        assert len(got) == len(x) - 5
        np.testing.assert_allclose(got["fitted"], fitted, rtol=1e-10)
        np.testing.assert_allclose(got["season"], season[5:], rtol=1e-9, atol=1e-12)


def test_pacf_matches_yule_walker(spark, data_dir):
    acf = analysis.acf(spark, data_dir).toPandas()
    pacf = analysis.pacf(spark, data_dir).toPandas()
    for sym, g in list(acf.groupby("symbol"))[:8]:
        r = g.sort_values("lag")["acf"].to_numpy()[:10]
        for k in range(1, len(r) + 1):
            full = np.concatenate([[1.0], r])
            toeplitz = np.array([[full[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(toeplitz, r[:k])
            got = pacf[(pacf.symbol == sym) & (pacf.lag == k)]["pacf"].iloc[0]
            assert np.isclose(got, phi[-1], rtol=1e-8, atol=1e-12)


def test_ar_forecast_matches_lstsq(spark, data_dir):
    t = LandedTables(spark, data_dir)
    from marketframe.operators import splits

    train = splits.chronological_split(bars.clean_bars(t)).where(F.col("split") == "train").select("symbol", "date", "close").toPandas()
    out = forecasting.ar_forecast(spark, data_dir).toPandas()
    for sym, g in list(train.groupby("symbol"))[:6]:
        c = g.sort_values("date")["close"].to_numpy()
        d = np.diff(c)
        y, X = d[2:], np.column_stack([np.ones(len(d) - 2), d[1:-1], d[:-2]])
        coef = np.linalg.lstsq(X, y, rcond=None)[0]
        prev, prev2, total, path = d[-1], d[-2], c[-1], []
        for _ in range(10):
            nxt = coef[0] + coef[1] * prev + coef[2] * prev2
            total += nxt
            path.append(total)
            prev2, prev = prev, nxt
        got = out[out.symbol == sym].sort_values("step")
        np.testing.assert_allclose(got[["c", "phi1", "phi2"]].iloc[0].to_numpy(), coef, rtol=1e-6, atol=1e-10)
        np.testing.assert_allclose(got["close_forecast"], path, rtol=1e-9)


def _rank_ok(values: np.ndarray, v: float, p: float) -> bool:
    s = np.sort(values)
    n = len(s)
    ranks = np.where(np.isclose(s, v, rtol=0, atol=0))[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_approximate_quantiles_within_rank_tolerance(spark, data_dir):
    rets = bars.simple_returns(spark, data_dir).toPandas().dropna(subset=["returns"])
    out = analysis.approx_return_quantiles(spark, data_dir).toPandas()
    for _, r in out.iterrows():
        vals = rets[rets.symbol == r["symbol"]]["returns"].to_numpy()
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["value"], r["p"])


def test_describe_approx_agrees_with_exact(spark, data_dir):
    exact = analysis.describe_bars(spark, data_dir).toPandas().set_index(["symbol", "column"]).sort_index()
    approx = analysis.describe_bars_approx(spark, data_dir).toPandas().set_index(["symbol", "column"]).sort_index()
    for c in ["count", "mean", "std", "min", "max"]:
        pd.testing.assert_series_equal(exact[c], approx[c], check_exact=False, rtol=1e-12)
    for c in ["q25", "median", "q75"]:
        assert (exact[c].isna() == approx[c].isna()).all()


def test_seasonal_forecast_shape(spark, data_dir):
    out = forecasting.seasonal_forecast(spark, data_dir).toPandas()
    per = out.groupby("symbol").size()
    assert (per == 100).all()
    assert (out["returns_lower"] <= out["returns"] + 1e-15).all() and (out["returns"] <= out["returns_upper"] + 1e-15).all()


def test_pca_regimes_invariants(spark, data_dir):
    out = forecasting.pca_regimes(spark, data_dir).toPandas()
    assert len(out) > 0 and out["date"].is_unique
    assert set(out["regime"]) <= {0, 1, 2, 3}
    assert (out["regime_start"] <= out["date"]).all()


def test_regime_summary_accounts_for_every_day(spark, data_dir):
    regimes = forecasting.pca_regimes(spark, data_dir).toPandas()
    summary = forecasting.regime_summary(spark, data_dir).toPandas()
    assert summary["n_days"].sum() == len(regimes)
    for _, r in summary.iterrows():
        days = regimes[regimes.regime == r["regime"]]
        assert r["n_days"] == len(days) and r["n_runs"] == days["regime_start"].nunique()
        assert r["first_date"] == days["date"].min() and r["last_date"] == days["date"].max()


def test_ar_forecast_of_many_steps(spark):
    day = pd.Timestamp("2024-01-01")
    closes = [100.0, 101.0, 99.5]
    for n in range(60):
        closes.append(closes[-1] + 0.1 + 0.5 * (closes[-1] - closes[-2]) - 0.2 * (closes[-2] - closes[-3]))
    rows = [("A", (day + pd.Timedelta(days=n)).date(), c) for n, c in enumerate(closes[:20])]
    found = forecast.ar2_forecast(spark.createDataFrame(rows, "symbol string, date date, close double"), steps=100).toPandas()
    assert list(found.step) == list(range(1, 101))
    np.testing.assert_allclose(found.close_forecast[:40], closes[20:60], rtol=1e-6)
