"""Hand-worked cases of the return studies, model selection and conforming of text tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators import conditions, selection
from marketframe.plans import studies
from marketframe.sources import conform
from tests.conftest import data_root


def day(n):
    return dt.date(2024, 1, n)


def test_event_days_of_competitors(spark):
    returns = spark.createDataFrame(
        [(s, day(n), float(n)) for s in ("A", "B", "C", "D") for n in (1, 2, 3)] + [("A", day(4), None)], "symbol string, date date, returns double"
    )
    events = spark.createDataFrame([("A", day(1)), ("A", day(1)), ("B", day(1)), ("B", day(2)), ("D", day(3)), ("A", day(9))], "symbol string, event_date date")
    sectors = spark.createDataFrame([("A", "x"), ("B", "x"), ("C", "y"), ("D", None)], "symbol string, sector string")
    out = {(r.symbol, r.day_type): (r.n, r.mean_return, r.var_return) for r in conditions.event_day_profile(returns, events, sectors).collect()}
    assert out == {
        ("A", "own"): (1, 1.0, None), ("A", "competitor"): (1, 2.0, None), ("A", "other"): (1, 3.0, None),
        ("B", "own"): (2, 1.5, 0.5), ("B", "other"): (1, 3.0, None),
        ("C", "other"): (3, 2.0, 1.0), ("D", "own"): (1, 3.0, None), ("D", "other"): (2, 1.5, 0.5),
    }


def test_buckets_keep_equal_values_together(spark):
    rows = [("X", v, s, 0.1) for v, s in [(1.0, "A"), (1.0, "B"), (1.0, "A"), (2.0, "A"), (3.0, "B")]] + [("X", None, "A", 0.1), ("X", 9.0, "A", None)]
    out = conditions.bucket_profile(spark.createDataFrame(rows, "series_id string, value double, symbol string, returns double")).collect()
    # three of five rows share the lowest value: 4 * 3 / 5 rounds up to 3; the next two both reach 4
    assert {(r.bucket, r.symbol, r.lower, r.upper, r.n) for r in out} == {(3, "A", 1.0, 1.0, 2), (3, "B", 1.0, 1.0, 1), (4, "A", 2.0, 3.0, 1), (4, "B", 2.0, 3.0, 1)}


def test_drift(spark):
    rows = [("A", "train", v, 5.0, None) for v in (1.0, 2.0, 3.0)] + [("A", "test", v, 6.0, 1.0) for v in (2.0, 4.0)] + [("A", "val", 99.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "symbol string, split string, moved double, flat double, late double")
    out = {r.column: tuple(r)[2:] for r in conditions.drift(df, ["moved", "flat", "late"]).collect()}
    assert out["moved"] == (3, 2, pytest.approx(0.5), pytest.approx(1.0))
    assert out["flat"] == (3, 2, 1.0, None) and out["late"] == (0, 2, None, None)


def test_smoothing_weights_ranked_by_validation_error(spark):
    split = ["train"] * 4 + ["val"] * 2 + ["test"]
    rows = [("A", day(n + 1), float(x), split[n]) for n, x in enumerate([10, 12, 11, 15, 14, 18, 17])] + [("ONE", day(1), 3.0, "test")]
    out = selection.tune_smoothing(spark.createDataFrame(rows, "symbol string, date date, close double, split string")).toPandas()

    def error(alpha, beta, label):
        level, trend, found = 10.0, 0.0, []
        for _, _, x, s in rows[1:7]:
            forecast = level + trend
            if s == label:
                found.append(2 * abs(forecast - x) / (abs(forecast) + abs(x)))
            new = alpha * x + (1 - alpha) * forecast
            level, trend = new, beta * (new - level) + (1 - beta) * trend
        return np.mean(found)

    a = out[out.symbol == "A"].sort_values("rank")
    assert len(a) == 15 and a.val_smape.is_monotonic_increasing
    assert np.allclose(a.val_smape, [error(x, y, "val") for x, y in zip(a.alpha, a.beta)])
    assert np.allclose(a.test_smape, [error(x, y, "test") for x, y in zip(a.alpha, a.beta)])
    one = out[out.symbol == "ONE"].sort_values("rank")
    assert one.val_smape.isna().all() and one.test_smape.isna().all() and (one.alpha.iloc[0], one.beta.iloc[0]) == (0.1, 0.1)


def test_backtest(spark):
    rows = [("m", day(1), 0.1, 1.0), ("m", day(1), -0.3, -1.0), ("m", day(2), -0.5, 1.0), ("m", day(3), 0.2, 0.0), ("m", day(3), None, 1.0)]
    out = selection.backtest(spark.createDataFrame(rows, "model_id string, date date, actual double, predictions double")).orderBy("date").collect()
    assert [(r.n_symbols, r.n_held) for r in out] == [(2, 1), (1, 1), (1, 0)]
    assert [r.portfolio_return for r in out] == [0.1, -0.5, 0.0]
    assert [r.wealth for r in out] == pytest.approx([1.1, 0.55, 0.55])
    assert [r.market_wealth for r in out] == pytest.approx([0.9, 0.45, 0.54])
    assert [r.drawdown for r in out] == pytest.approx([0.0, 0.5, 0.5])


def test_text_table_conforms(spark):
    # made-up vendor records; the last two do not fit
    rows = [(" A", "1.50", "7", "2024-03-08 05:00:00+00:00"), ("NaN", "NaN", "", ""), ("B", "#ERR", "1.5", ""), ("C", "1", "9", "soon")]
    declared = T.StructType.fromDDL("symbol string, last_price double, volume bigint, date timestamp")
    export = spark.createDataFrame(rows, ["Symbol", "Last Price", "Volume", "Date"])
    fit = conform.conform(export, declared, "misfits_of_test").collect()
    at = dt.datetime(2024, 3, 8, 5, tzinfo=dt.timezone.utc)
    assert [(r.symbol, r.last_price, r.volume) for r in fit] == [(" A", 1.5, 7), ("NaN", None, None)]
    assert fit[0].date.timestamp() == at.timestamp() and fit[1].date is None
    apart = {r.symbol: [tuple(m) for m in r.misfits] for r in spark.table("marketframe.misfits_of_test").collect()}
    assert apart == {"B": [("last_price", "#ERR"), ("volume", "1.5")], "C": [("date", "soon")]}


def test_each_text_is_cast_once(spark):
    export = spark.range(3).selectExpr("'A' as Symbol", "concat(id, '.5') as Price")
    fit = conform.conform(export, T.StructType.fromDDL("symbol string, price double"), "misfits_of_casts")
    plan = fit._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("try_cast("), plan.count("concat(")) == (1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job",
    [studies.earnings_day_profile, studies.macro_bucket_profile, studies.train_test_drift, studies.tune_smoothing, studies.backtest_models, studies.attach_traded_peers],
)
def test_studies_run_on_landed_tables(spark, job, folder):
    assert job(spark, f"{data_root()}/{folder}").count() > 0


def test_traded_peers_come_day_by_day(spark):
    """A file then holds the peers' many values once per day, not once per row."""
    out = studies.attach_traded_peers(spark, f"{data_root()}/sf0.001")
    rows = out.select("date", F.spark_partition_id().alias("task"), F.hash(*out.columns)).collect()
    days = [(r.task, r.date) for r in rows]
    assert len(set(days)) > 100 and days == sorted(days)
