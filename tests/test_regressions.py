"""Regressions fitted from running sums against separate fits, and the next-day forecast by hand."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators import calendar, refitting
from marketframe.operators.least_squares import Moments, fits, moment_columns
from marketframe.plans import regressions
from marketframe.sources.models import load_model, save_model
from marketframe.sources.tables import LandedTables
from tests.conftest import data_root

FEATURES = ["a", "b", "c"]
SCHEMA = "symbol string, date date, split string, y double, a double, b double, c double"


def separate_fit(rows: pd.DataFrame, features=FEATURES, target="y"):
    """Least squares over ``rows`` by itself: a function of one row, or None if the fit isn't unique."""
    rows = rows.dropna(subset=[target, *features])
    used = [f for f in features if rows[f].nunique() > 1]
    x = np.column_stack([np.ones(len(rows)), rows[used]]) if len(rows) else np.zeros((0, 1))
    scaled = x / np.maximum(np.abs(x).max(0), 1e-300) if len(rows) else x
    if len(rows) == 0 or np.linalg.matrix_rank(scaled, tol=1e-7) < x.shape[1]:
        return None
    coef = np.linalg.lstsq(x, rows[target].to_numpy(float), rcond=None)[0]
    return lambda row: coef[0] + sum(c * row[f] for c, f in zip(coef[1:], used))


def smape(p, y):
    return np.mean([0 if not abs(a) + abs(b) else 2 * abs(a - b) / (abs(a) + abs(b)) for a, b in zip(p, y)])


def invented(seed=0):
    """Four symbols over three years: b is constant at first, c follows a for one symbol, some values are missing, one series is short."""
    rng = np.random.default_rng(seed)
    rows = []
    for symbol, n in [("A", 60), ("B", 60), ("SAME", 40), ("SHORT", 6)]:
        for i in range(n):
            a = rng.normal()
            b, c = 5.0 if i < 20 else 5.0 + i % 3, 2 * a + 1 if symbol == "SAME" else rng.normal()
            y = a - b / 9 + rng.normal() / 10
            split = "train" if i < 0.7 * n else "val" if i < 0.85 * n else "test"
            rows.append([symbol, dt.date(2020, 11, 1) + dt.timedelta(days=13 * i), split, y, a, b, c])
    rows[7][4] = rows[50][5] = rows[55][3] = rows[130][6] = None
    return rows


def test_every_day_gets_the_fit_of_all_days_before_it(spark):
    rows = invented()
    df = pd.DataFrame(rows, columns=["symbol", "date", "split", "y", *FEATURES])
    out = refitting.walk_forward_regression(spark.createDataFrame(rows, SCHEMA).repartition(3), "y", FEATURES).toPandas()
    held_out = df[df.split != "train"]
    assert len(out) == len(held_out)
    found = out.set_index(["symbol", "date"])
    for _, row in held_out.iterrows():
        got = found.loc[(row.symbol, row.date)]
        earlier = df[df.date < row.date]
        for kind, past in (("own", earlier[earlier.symbol == row.symbol]), ("pooled", earlier)):
            assert got[f"n_{kind}"] == len(past.dropna())
            fit = separate_fit(past)
            want = np.nan if fit is None else fit(row)
            assert got[f"prediction_{kind}"] == pytest.approx(want, rel=1e-8, nan_ok=True), (row.symbol, row.date, kind)
    assert found.prediction_own.loc["SAME"].isna().all() and found.prediction_own.loc["A"].notna().any()


def test_later_rows_change_no_earlier_prediction(spark):
    rows = invented()
    changed = [[*r[:3], *[9.0 + i % 7 for i in range(4)]] if r[1] >= dt.date(2022, 6, 1) else r for r in rows]
    a, b = (refitting.walk_forward_regression(spark.createDataFrame(r, SCHEMA), "y", FEATURES).where("date < '2022-06-01'").toPandas() for r in (rows, changed))
    pd.testing.assert_frame_equal(*(x.drop(columns="actual").sort_values(["symbol", "date"], ignore_index=True) for x in (a, b)))


def test_error_by_age_equals_separate_fits(spark):
    rows = invented() + [["OLD", dt.date(2018, 3, 1) + dt.timedelta(days=i), "train", i / 7, i % 5, i % 3, i % 2] for i in range(30)]
    df = pd.DataFrame(rows, columns=["symbol", "date", "split", "y", *FEATURES]).dropna()
    out = refitting.error_by_age(spark.createDataFrame([(*r[:3], *[None if v is None else float(v) for v in r[3:]]) for r in rows], SCHEMA), "y", FEATURES)
    found = {(r.cutoff, r.months_after): (r.n, r.smape, r.mae, r.mae_baseline) for r in out.collect()}
    want = {}
    for year in range(2019, 2023):  # no row is dated 2019
        cutoff = dt.date(year, 1, 1)
        past, later = df[df.date < cutoff], df[df.date >= cutoff]
        age = later.date.map(lambda d: (d.year - year) * 12 + d.month)
        for months, part in later.groupby(age):
            p = [separate_fit(past)(row) for _, row in part.iterrows()]
            want[cutoff, months] = (len(part), smape(p, part.y), np.mean(abs(p - part.y)), np.mean(abs(past.y.mean() - part.y)))
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], rel=1e-8) for k in want)
    assert refitting.error_by_age(spark.createDataFrame([], SCHEMA), "y", FEATURES).count() == 0


def test_pooling_benefit_equals_separate_fits(spark):
    rows = invented() + [["LATE", dt.date(2022, 1, 1), "val", 1.0, 1.0, 1.0, 1.0], ["EARLY", dt.date(2022, 1, 1), "train", 1.0, 1.0, 1.0, 1.0]]
    df = pd.DataFrame(rows, columns=["symbol", "date", "split", "y", *FEATURES]).dropna()
    out = refitting.pooling_benefit(spark.createDataFrame(rows, SCHEMA), "y", FEATURES).toPandas().set_index(["symbol", "model"])
    assert set(out.index.get_level_values(0)) == {"A", "B", "SAME", "SHORT", "EARLY"}
    pooled = separate_fit(df[df.split == "train"])
    for symbol, own in df[df.symbol != "LATE"].groupby("symbol"):
        train = own[own.split == "train"]
        models = {"mean": lambda row: train.y.mean(), "own": separate_fit(train), "pooled": pooled}
        error = {}
        for name, model in models.items():
            for split in ("val", "test"):
                part = own[own.split == split]
                p = [model(row) for _, row in part.iterrows()] if model else []
                want = (smape(p, part.y), np.mean(abs(p - part.y))) if len(p) else (np.nan, np.nan)
                assert tuple(out.loc[(symbol, name), [f"{split}_smape", f"{split}_mae"]]) == pytest.approx(want, rel=1e-8, nan_ok=True)
                error[name, split] = want[0]
        known = {m: error[m, "val"] for m in models if not np.isnan(error[m, "val"])}
        assert list(out.loc[symbol].index[out.loc[symbol].chosen]) == ([min(known, key=lambda m: (known[m], m))] if known else [])
    assert np.isnan(out.loc[("SAME", "own"), "val_smape"]) and out.loc["EARLY"].chosen.sum() == 0


def test_setup_search_equals_separate_fits(spark):
    rows = [[r[0], r[1], None if r[3] is None else 10 + abs(r[3]), *r[4:]] for r in invented() if r[0] != "SHORT"]
    df = pd.DataFrame(rows, columns=["symbol", "date", "close", *FEATURES])
    data = spark.createDataFrame(rows, "symbol string, date date, close double, a double, b double, c double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in refitting.setup_search(data, FEATURES, (1, 5), (1, 2, 0)).collect()}
    want = {}
    for horizon, years, year in itertools.product((1, 5), (1, 2, 0), (2020, 2021, 2022)):
        later = df.groupby("symbol").shift(-horizon)
        whole = df.assign(y=later.close / df.close - 1, until=later.date).dropna()
        cutoff = dt.date(year, 1, 1)
        start = dt.date(year - years, 1, 1) if years else dt.date.min
        past = whole[(whole.until < cutoff) & (whole.date >= start)]
        now = whole[[d.year == year for d in whole.date]]
        fit = separate_fit(past)
        if fit and len(now) and (not years or df.date.min() <= start):
            p = [fit(row) for _, row in now.iterrows()]
            want[cutoff, horizon, years] = (len(past), len(now), np.mean(abs(p - now.y)), np.mean(abs(past.y.mean() - now.y)))
    assert len(want) >= 5 and found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k], rel=1e-8) for k in want)


def test_running_moments_keep_their_precision():
    rng = np.random.default_rng(0)
    values = np.column_stack([rng.normal(size=3000), 1e5 + rng.normal(size=3000) / 100, rng.normal(size=3000)])
    last = Moments.of_rows(values).before().fit()[-1]
    x = np.column_stack([np.ones(2999), values[:-1, 1:] - values[:-1, 1:].mean(0)])
    assert last[1:] == pytest.approx(np.linalg.lstsq(x, values[:-1, 0], rcond=None)[0][1:], rel=1e-6)


def test_next_trading_day(spark):
    days = {"A": ("2024-12-24", "2024-12-27"), "B": ("2024-12-24", "2024-12-25"), "C": ("2024-12-27", "2024-12-28"), "D": ("2024-12-27", "2024-12-30"), "E": ("2024-01-05", "2024-02-12")}
    exchanges = {"A": "LDN", "B": "NYX", "C": "CRY", "E": "SHUT"}
    holidays = [("LDN", dt.date(2024, 12, d)) for d in (25, 26)] + [("CRY", dt.date(2024, 12, 28))] + [("SHUT", dt.date(2024, 1, 6) + dt.timedelta(days=i)) for i in range(35)]
    latest = spark.createDataFrame([(s, dt.date.fromisoformat(d)) for s, (d, _) in days.items()], "symbol string, date date")
    out = calendar.next_trading_day(
        latest, spark.createDataFrame(list(exchanges.items()), "symbol string, exchange string"), spark.createDataFrame(holidays, "exchange string, holiday_date date"), "date", "next"
    )
    assert {r.symbol: r.next.isoformat() for r in out.collect()} == {s: d for s, (_, d) in days.items()}


def test_next_day_forecast_by_hand(spark, tmp_path):
    """Two symbols over six days; the market's return and one macro value explain tomorrow's return exactly."""
    market = {1: 100.0, 2: 110.0, 3: 99.0, 4: 99.0, 5: 118.8}
    bars = [("^QMX", dt.date(2024, 1, n), c) for n, c in market.items()] + [("X", dt.date(2024, 1, n), 10.0) for n in (2, 3, 4, 6)]
    releases = [("XJOBLESS", dt.date(2023, 12, 1), dt.date(2024, 1, n), v) for n, v in ((1, 4.0), (4, 5.0))]
    releases += [(s, dt.date(2023, 12, 1), dt.date(2024, 1, 1), 2.0) for s in ("XINFL10", "XPOLRATE")]
    rows = regressions.known_features(
        spark.createDataFrame(bars, "symbol string, date date, close double"),
        spark.createDataFrame(releases, "series_id string, obs_date date, release_date date, value double"),
    )
    got = {(r.symbol, r.date.day): (r.returns_qmx, r.value_xjobless) for r in rows.collect()}
    assert got["^QMX", 1] == (None, 4.0) and got["X", 3] == (pytest.approx(-0.1), 4.0) and got["X", 6] == (pytest.approx(0.2), 5.0)
    save_model(spark, "by_hand", {"intercept": 0.01, "returns_qmx": 0.5, "value_xjobless": -0.01})
    instruments = spark.createDataFrame([("X", "NYX")], "symbol string, exchange string")
    holidays = spark.createDataFrame([("NYX", dt.date(2024, 1, 8))], "exchange string, holiday_date date")
    out = {r.symbol: r for r in regressions.score_next_day(rows, instruments, holidays, "by_hand").collect()}
    assert (out["X"].forecast_date, out["^QMX"].forecast_date) == (dt.date(2024, 1, 9), dt.date(2024, 1, 8))
    assert out["X"].predicted_return == pytest.approx(0.06) and out["X"].predicted_close == pytest.approx(10.6)
    save_model(spark, "by_hand", {})
    assert {r.predicted_close for r in regressions.score_next_day(rows, instruments, holidays, "by_hand").collect()} == {None}


def test_stored_model_scores_again_in_a_new_session(spark):
    folder = f"{data_root()}/sf0.001"
    out = regressions.next_day_forecast(spark, folder).toPandas().set_index("symbol")
    assert len(out) == LandedTables(spark, folder).raw_bars().select("symbol").distinct().count() and out.predicted_return.notna().any()
    later = spark.newSession()
    later.sql("drop table marketframe.model_next_day")  # as in a session whose catalog knows nothing; the files stay
    terms = load_model(later, regressions.NEXT_DAY_MODEL)
    t = LandedTables(later, folder)
    rows = regressions.known_features(regressions.clean_bars(t), regressions.reduced_releases(t, regressions.SERIES))
    again = regressions.score_next_day(rows, t.instruments(), t.exchange_holidays()).toPandas().set_index("symbol")
    pd.testing.assert_frame_equal(out.sort_index(), again.sort_index())
    data = regressions.W.add_next_return_target(rows).toPandas()
    fit = separate_fit(data, regressions.POOLED_FEATURES, "target")
    last = data[data.date == data.groupby("symbol").date.transform("max")].dropna(subset=regressions.POOLED_FEATURES)
    assert "intercept" in terms and all(out.predicted_return[r.symbol] == pytest.approx(fit(r), rel=1e-7) for _, r in last.iterrows())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fits_on_landed_tables_equal_separate_ones(spark, folder):
    rows = regressions.model_rows(LandedTables(spark, f"{data_root()}/{folder}")).where(F.abs(F.hash("symbol")) % 3 == 0)
    df = rows.toPandas()
    found = refitting.walk_forward_regression(rows, "returns", regressions.POOLED_FEATURES).toPandas()
    for _, row in found.sample(40, random_state=1).iterrows():
        features = df[(df.symbol == row.symbol) & (df.date == row.date)].iloc[0]
        fit = separate_fit(df[(df.symbol == row.symbol) & (df.date < row.date)], regressions.POOLED_FEATURES, "returns")
        want = np.nan if fit is None else fit(features)
        assert row.prediction_own == pytest.approx(want, rel=1e-6, abs=1e-12, nan_ok=True)
    one = fits(rows, [], "returns", regressions.POOLED_FEATURES).head()
    whole = separate_fit(df, regressions.POOLED_FEATURES, "returns")
    assert one.coef[0] == pytest.approx(whole(dict.fromkeys(regressions.POOLED_FEATURES, 0.0)), rel=1e-6)


def test_covariances_are_the_same_on_both_sides_of_the_diagonal(spark):
    rows = spark.range(5000).selectExpr("sin(id) as y", "cos(id * 3) + 7 as a", "sqrt(id) as b", "ln(id + 1) as c")
    cov = np.reshape(rows.agg(*moment_columns("y", ["a", "b", "c"])).head()["cov"], (4, 4))
    assert (cov == cov.T).all()
    assert np.allclose(cov, np.cov(rows.toPandas().to_numpy().T, bias=True))
