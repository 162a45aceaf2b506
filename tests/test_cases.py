"""Hand-worked cases with rows made up for the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketframe.functions.dates import local_date
from marketframe.functions.names import NameCollision, normalize_columns, normalized_names, series_suffix, ticker_suffix
from marketframe.operators import evaluate, profile, splits
from marketframe.operators import windows as W
from marketframe.operators.asof import attach_macro
from marketframe.operators.peers import attach_peers

D = dt.date
DAYS = [D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 4), D(2024, 3, 5)]


def _spine(spark, closes=(100.0, 110.0, 99.0, 99.0, 198.0), symbol="S"):
    return spark.createDataFrame([(symbol, d, c) for d, c in zip(DAYS, closes)], "symbol string, date date, close double")


def _by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def _close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=1e-12)) for x, y in zip(a, b))


def test_returns_target_lag_and_weekday(spark):
    df = _spine(spark)
    out = W.lag_columns(W.add_next_return_target(W.add_simple_returns(df)), ["close"]).withColumn("dow", F.weekday("date"))
    assert _close(_by_date(out, "returns"), [None, 0.10, -0.10, 0.0, 1.0])
    assert _close(_by_date(out, "target"), [0.10, -0.10, 0.0, 1.0, None])
    assert _by_date(out, "close") == [None, 100.0, 110.0, 99.0, 99.0]
    assert _by_date(out, "dow") == [2, 3, 4, 0, 1]


def test_zero_close_gives_null_returns(spark):
    df = _spine(spark, closes=(5.0, 0.0, 4.0, 4.0, 4.0))
    assert _close(_by_date(W.add_simple_returns(df), "returns")[:3], [None, -1.0, None])
    assert _by_date(W.add_log_returns(df), "log_return")[:3] == [None, None, None]


def test_forward_fill_treats_nan_as_missing(spark):
    vals = [None, 1.0, float("nan"), None, 2.0]
    df = spark.createDataFrame([("S", d, v) for d, v in zip(DAYS, vals)], "symbol string, date date, v double")
    assert _by_date(W.forward_fill(df, ["v"]), "v") == [None, 1.0, 1.0, 1.0, 2.0]


RELEASES = [
    ("X", D(2024, 2, 29), D(2023, 12, 1), 1.0),
    ("X", D(2024, 2, 29), D(2024, 1, 1), 2.0),
    ("X", D(2024, 3, 2), D(2024, 2, 1), 3.0),
    ("X", D(2024, 3, 5), D(2024, 1, 1), 2.5),
]


@pytest.mark.parametrize(
    "mode,strict,expected",
    [
        ("exact", False, [None, 2.0, 2.0, 2.0, 2.5]),
        ("asof", False, [None, 2.0, 2.0, 3.0, 2.5]),
        ("asof", True, [None, None, 2.0, 3.0, 3.0]),
    ],
)
def test_macro_modes(spark, mode, strict, expected):
    from marketframe.sources.releases import latest_per_release

    rel = spark.createDataFrame(RELEASES, "series_id string, release_date date, obs_date date, value double")
    out = attach_macro(_spine(spark).select("symbol", "date"), latest_per_release(rel), ["X"], mode=mode, strict=strict)
    assert _by_date(out, "value_x") == expected
    assert out.count() == 5


def test_peer_returns_use_the_peer_calendar(spark):
    spine = _spine(spark).select("symbol", "date")
    peer_days = [(D(2024, 2, 28), 50.0), (D(2024, 3, 1), 55.0), (D(2024, 3, 2), 44.0), (D(2024, 3, 4), 66.0)]
    cols = "symbol string, date date, open double, high double, low double, close double, volume bigint, dividends double, stock_splits double"
    peer = spark.createDataFrame([("^P", d, c, c, c, c, 1, 0.0, 0.0) for d, c in peer_days], cols)
    out = attach_peers(spine, peer, ["^P"])
    assert _close(_by_date(out, "returns_p"), [None, None, 0.10, 0.50, None])
    assert out.orderBy("date").collect() == attach_peers(spine, peer, ["^P"], by_day=True).orderBy("date").collect()


@pytest.mark.parametrize("n,sizes", [(1, (0, 0, 1)), (10, (7, 1, 2)), (90, (62, 13, 15)), (100, (70, 15, 15))])
def test_split_sizes(spark, n, sizes):
    rows = [("S", D(2020, 1, 1) + dt.timedelta(days=i)) for i in range(n)]
    out = splits.chronological_split(spark.createDataFrame(rows, "symbol string, date date"))
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert tuple(counts.get(s, 0) for s in ("train", "val", "test")) == sizes
    labels = _by_date(out, "split")
    assert labels == sorted(labels, key=["train", "val", "test"].index)


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([("S", float(v)) for v in (1, 2, 3, 10)], "symbol string, v double")
    r = profile.describe(df, ["v"]).first()
    assert (r["mean"], r["q25"], r["median"], r["q75"]) == (4.0, 1.75, 2.5, 4.75)


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_trading_date_ignores_session_zone(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 3, 0), "America/New_York")], "ts timestamp, zone string")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        assert df.select(local_date("ts", "zone").alias("d")).first()["d"] == D(2024, 3, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_name_rules(spark):
    assert normalized_names(["Stock Splits", "Close"])[0][2] == "stock_splits"
    with pytest.raises(NameCollision):
        normalized_names(["Close", "close"])
    with pytest.raises(NameCollision):
        normalize_columns(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))
    assert series_suffix("XINC PC") == "xinc_pc" and series_suffix("XRATE.10Y") == "xrate_10y"
    assert ticker_suffix("^QMX") == "qmx"


def test_smape_counts_zero_over_zero_as_zero(spark):
    rep = spark.createDataFrame([("m", 1.0, 3.0), ("m", 0.0, 0.0)], "model_name string, returns double, actual double")
    r = evaluate.error_metrics(rep, ["model_name"], coverage=False).first()
    assert r["smape"] == 0.5 and r["mae"] == 1.0


class _HalfSum:
    """A stand-in model object with a predict method, made up for the test."""

    def predict(self, frame):
        return (frame["a"] + frame["b"]) / 2.0


def test_foreign_models_score_on_executors(spark, scratch_dir):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = spark.createDataFrame([(float(i), float(2 * i), float(3 * i + 1)) for i in range(20)], "a double, b double, y double")
    got = evaluate.score_with_predictor(rows, _HalfSum(), ["a", "b"]).orderBy("a").collect()
    assert [r["predictions"] for r in got] == [(r["a"] + r["b"]) / 2 for r in got]
    model = Pipeline(stages=[VectorAssembler(inputCols=["a"], outputCol="x"), LinearRegression(featuresCol="x", labelCol="y")]).fit(rows)
    path = scratch_dir + "/pipeline"
    model.write().overwrite().save(path)
    scored = evaluate.score_with_pipeline(rows, path).orderBy("a").collect()
    assert all(abs(r["prediction"] - r["y"]) < 1e-6 for r in scored)
