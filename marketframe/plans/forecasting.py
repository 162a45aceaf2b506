"""Forecast, scoring and evaluation jobs.

The training tables' same-day ``returns`` and ``split`` depend only on the
bars (enrichment never adds or drops rows), so jobs that need no macro or
peer feature derive them from the bars directly and skip those joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import evaluate as EV
from marketframe.operators import forecast as FC
from marketframe.operators import models as M
from marketframe.operators import splits
from marketframe.operators.calendar import previous_weekday
from marketframe.operators.sizing import checked_broadcast
from marketframe.operators import windows as W
from marketframe.plans.bars import MARKET, clean_bars
from marketframe.plans.features import lazy_training_rows
from marketframe.sources.catalog import save_table
from marketframe.sources.tables import LandedTables, table_path

POOLED_FEATURES = ["returns_qmx", "value_xinfl10", "value_xpolrate", "value_xjobless"]
REGIME_FEATURES = ["returns", "returns_qmx", "value_xinfl10", "value_xpolrate", "value_xjobless", "value_xrate_10y"]
SCORING_MODEL = "ridge_v1"


def split_returns(bars: DataFrame) -> DataFrame:
    """symbol, date, same-day returns and the 70/15/15 split label."""
    return splits.chronological_split(W.add_simple_returns(bars)).select("symbol", "date", "returns", "split")


def _split_returns(spark, data_dir) -> DataFrame:
    return split_returns(clean_bars(LandedTables(spark, data_dir)))


def mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    val = _split_returns(spark, data_dir).where(F.col("split") == "val")
    return val.groupBy("symbol").agg(F.count("returns").alias("n"), F.avg("returns").alias("mean_return"))


def mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _split_returns(spark, data_dir).where(F.col("split") == "train")
    return FC.mean_forecast(train, 100)


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.conformal_intervals(_split_returns(spark, data_dir), alpha=0.1)


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = FC.walk_forward_mean(_split_returns(spark, data_dir))
    return rows.where(F.col("split").isin("val", "test")).select(
        "symbol", "date", "split", F.col("returns").alias("actual"), "prediction"
    )


def _report(t: LandedTables) -> DataFrame:
    val = split_returns(clean_bars(t)).where(F.col("split") == "val")
    return EV.validation_report(t.forecast_runs(), val)


def forecast_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(LandedTables(spark, data_dir))


def forecast_interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often actual returns fall inside each model's intervals, against the level the run states."""
    levels = spark.read.parquet(table_path(data_dir, "forecast_levels"))
    return EV.interval_calibration(_report(LandedTables(spark, data_dir)), levels)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.error_metrics(_report(LandedTables(spark, data_dir)), ["run_id", "model_name", "symbol"])


def forecast_metrics_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    stepped = EV.with_step(_report(t), t.forecast_runs())
    return EV.error_metrics(stepped, ["model_name", "step"])


def forecast_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    rows = split_returns(clean_bars(t))
    mu = rows.where(F.col("split") == "train").groupBy("symbol").agg(F.avg("returns").alias("mu"))
    val = rows.where(F.col("split") == "val")
    return EV.versus_baseline(EV.validation_report(t.forecast_runs(), val), mu)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    pooled = EV.error_metrics(_report(LandedTables(spark, data_dir)), ["symbol", "model_name"], coverage=False)
    return EV.rank_models(pooled).select("symbol", "model_name", "n", "smape", "mae", "rank")


def load_linear_model(weights: DataFrame, model_id: str) -> dict[str, float]:
    """One stored linear model of (model_id, term, weight) rows as {term: weight}."""
    rows = weights.where(F.col("model_id") == model_id).select("term", "weight").collect()
    if not rows:
        raise KeyError(f"no stored model {model_id!r}")
    return {r["term"]: r["weight"] for r in rows}


def lagged_bar_rows(bars: DataFrame) -> DataFrame:
    """Training-table rows restricted to bar columns: lagged values, same-day returns, split."""
    ret = W.add_simple_returns(bars.select("symbol", "date", *schemas.BAR_VALUE_COLUMNS))
    lagged = W.lag_columns(ret, schemas.BAR_VALUE_COLUMNS)
    return splits.chronological_split(lagged)


def score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test rows with every stored linear model and write the results table."""
    t = LandedTables(spark, data_dir)
    test = lagged_bar_rows(clean_bars(t)).where(F.col("split") == "test")
    scored = EV.linear_predictions(test, t.model_weights(), schemas.BAR_VALUE_COLUMNS)
    out = scored.select("model_id", "symbol", "date", F.col("returns").alias("actual"), "predictions")
    return save_table(out, "results")


def ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(LandedTables(spark, data_dir))
    train = splits.chronological_split(bars).where(F.col("split") == "train")
    return FC.ar2_forecast(train, steps=10)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekday and after-holiday forecast of 100 days of returns per symbol."""
    t = LandedTables(spark, data_dir)
    train = _split_returns(spark, data_dir).where(F.col("split") == "train")
    train = train.join(t.instruments().select("symbol", "exchange"), "symbol", "left")
    hol = t.exchange_holidays().select("exchange", F.col("holiday_date").alias("_h")).distinct()
    holidays = checked_broadcast(hol.withColumn("after_holiday", F.lit(1)))

    def after_holiday(df: DataFrame) -> DataFrame:
        d = df.withColumn("_h", previous_weekday(F.col("date")))
        flagged = d.join(holidays, ["exchange", "_h"], "left")
        return flagged.withColumn("after_holiday", F.coalesce("after_holiday", F.lit(0))).drop("_h")

    fc = FC.seasonal_forecast(train, after_holiday, horizon=100)
    return fc.select(F.lit("trend_weekday_holiday").alias("model_name"), "*")


def fit_pooled_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    train = lazy_training_rows(LandedTables(spark, data_dir)).where(F.col("split") == "train")
    return M.fit_pooled_regression(train, "returns", POOLED_FEATURES)


def fit_pooled_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    train = lazy_training_rows(LandedTables(spark, data_dir)).where(F.col("split") == "train")
    return M.fit_pooled_classifier(train, "returns", POOLED_FEATURES)


def pca_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    days = lazy_training_rows(LandedTables(spark, data_dir)).where(F.col("symbol") == MARKET)
    return M.pca_regimes(days, REGIME_FEATURES, k=3, n_regimes=4)


def regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each market regime lasts and how the index behaved in it."""
    days = lazy_training_rows(LandedTables(spark, data_dir)).where(F.col("symbol") == MARKET)
    regimes = M.pca_regimes(days, REGIME_FEATURES, k=3, n_regimes=4, keep=["returns"])
    return M.regime_summary(regimes, "returns")
