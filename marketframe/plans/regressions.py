"""Regressions of returns on the market and the economy: forecasts for tomorrow, and tests of how to fit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import refitting
from marketframe.operators import windows as W
from marketframe.operators.asof import attach_macro
from marketframe.operators.calendar import next_trading_day
from marketframe.operators.evaluate import linear_prediction
from marketframe.operators.least_squares import fits
from marketframe.operators.sizing import materialize
from marketframe.plans.bars import MARKET, clean_bars
from marketframe.plans.features import feature_table, training_rows
from marketframe.plans.forecasting import POOLED_FEATURES
from marketframe.plans.macro import reduced_releases
from marketframe.sources.catalog import save_table
from marketframe.sources.models import load_model, save_model
from marketframe.sources.tables import LandedTables

SERIES = ["XINFL10", "XPOLRATE", "XJOBLESS"]
NEXT_DAY_MODEL = "next_day"
DAILY_MODEL = "daily_return"


def model_rows(t: LandedTables) -> DataFrame:
    """Training rows with the pooled models' features; only their three macro series are attached."""
    rows = training_rows(feature_table(clean_bars(t), reduced_releases(t, SERIES), SERIES))
    return rows.select("symbol", "date", "split", "returns", *POOLED_FEATURES)


def fit_daily_return_model(t: LandedTables, name: str = DAILY_MODEL) -> dict[str, float]:
    """Fit the daily return on the day before over all symbols' training rows, and store the model; without terms if the fit isn't unique."""
    fit = fits(model_rows(t).where("split = 'train'"), [], "returns", POOLED_FEATURES).head()
    coef = fit.coef if fit and fit.coef and None not in fit.coef else []
    save_model(t.spark, name, dict(zip(["intercept", *POOLED_FEATURES], coef)))
    return load_model(t.spark, name)


def retraining_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a pooled return model's error grows with the months since its training ended."""
    return refitting.error_by_age(model_rows(LandedTables(spark, data_dir)), "returns", POOLED_FEATURES)


def pooled_model_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each symbol is forecast best by its mean, by a model of its own or by one for all symbols."""
    return refitting.pooling_benefit(model_rows(LandedTables(spark, data_dir)), "returns", POOLED_FEATURES)


def walk_forward_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out day from regressions on all days before it."""
    return refitting.walk_forward_regression(model_rows(LandedTables(spark, data_dir)), "returns", POOLED_FEATURES)


def known_features(bars: DataFrame, releases: DataFrame) -> DataFrame:
    """Bars with what is known at their close: the last market return and the latest value of three macro series."""
    returns = W.add_simple_returns(bars.where(F.col("symbol") == MARKET))
    # a market return stays current until the next one, like a published value
    market = returns.where("returns is not null").select(
        F.lit("returns_qmx").alias("series_id"), F.col("date").alias("obs_date"), F.col("date").alias("release_date"), F.col("returns").alias("value")
    )
    published = releases.select("series_id", "obs_date", "release_date", "value").unionByName(market)
    known = attach_macro(bars, published, [*SERIES, "returns_qmx"])
    return known.withColumnRenamed("value_returns_qmx", "returns_qmx").select("symbol", "date", "close", *POOLED_FEATURES)


def fit_next_day_model(rows: DataFrame, name: str = NEXT_DAY_MODEL) -> dict[str, float]:
    """Fit tomorrow's return on :func:`known_features` over all symbols and days, and store the model."""
    fit = fits(W.add_next_return_target(rows), [], "target", POOLED_FEATURES).head()
    coef = fit.coef if fit and fit.coef else []
    terms = {t: c for t, c in zip(["intercept", *POOLED_FEATURES], coef) if c is not None}
    save_model(rows.sparkSession, name, terms)
    return terms


def score_next_day(rows: DataFrame, instruments: DataFrame, holidays: DataFrame, name: str = NEXT_DAY_MODEL) -> DataFrame:
    """Apply the stored model to each symbol's latest row: its next trading day's return and close."""
    terms = load_model(rows.sparkSession, name)
    latest = rows.groupBy("symbol").agg(F.max_by(F.struct(*rows.columns[1:]), "date").alias("r")).select("symbol", "r.*")
    dated = next_trading_day(latest, instruments, holidays, "date", "forecast_date")
    predicted = linear_prediction(terms, POOLED_FEATURES) if terms else F.lit(None).cast("double")
    return dated.withColumn("predicted_return", predicted).select(
        "symbol", F.col("date").alias("last_date"), F.col("close").alias("last_close"), "forecast_date", "predicted_return",
        (F.col("close") * (1 + F.col("predicted_return"))).alias("predicted_close"),
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all history, then write and return every symbol's forecast for its next trading day."""
    t = LandedTables(spark, data_dir)
    rows = materialize(known_features(clean_bars(t), reduced_releases(t, SERIES)))
    fit_next_day_model(rows)
    return save_table(score_next_day(rows, t.instruments(), t.exchange_holidays()), "next_day_forecast")


def forecast_setup_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far ahead returns can be forecast best, and whether to learn from all history or from recent years."""
    t = LandedTables(spark, data_dir)
    rows = materialize(known_features(clean_bars(t), reduced_releases(t, SERIES)))
    return refitting.setup_search(rows, POOLED_FEATURES, horizons=(1, 5, 21), years=(1, 2, 5, 0))
