"""Exploratory jobs: profiles, distributions, dependence and unit-root tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import calendar, profile, timeseries
from marketframe.operators import windows as W
from marketframe.operators.asof import bounded_by_calendar
from marketframe.operators.critical_values import verdicts
from marketframe.operators.sizing import materialize
from marketframe.plans.bars import MARKET, clean_bars
from marketframe.plans.features import lazy_training_rows
from marketframe.sources.tables import LandedTables

DESCRIBED = [*schemas.BAR_VALUE_COLUMNS, "returns"]
CORRELATED = ["returns", "open", "close", "volume", "returns_qmx", "value_xinfl10", "value_xjobless", "value_xpolrate"]


def _bars(spark, data_dir) -> DataFrame:
    return clean_bars(LandedTables(spark, data_dir))


def _returns(spark, data_dir) -> DataFrame:
    return W.add_simple_returns(_bars(spark, data_dir))


def describe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(_returns(spark, data_dir), DESCRIBED)


def describe_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(_returns(spark, data_dir), DESCRIBED, approx=True)


def grouped_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.grouped_profile(_returns(spark, data_dir), "returns", "return")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(_returns(spark, data_dir), "returns", 20)


def quantile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quantile_histogram(_returns(spark, data_dir), "returns", 10)


def return_histogram_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histogram per symbol and quarter of its trading volume, to see whether busy days move more."""
    return profile.histogram_by_group(_returns(spark, data_dir), "returns", "volume")


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distribution_shape(_returns(spark, data_dir), "returns")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(_returns(spark, data_dir), "returns")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(lazy_training_rows(LandedTables(spark, data_dir)), CORRELATED)


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.autocorrelation(_returns(spark, data_dir), "returns", 20)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    r = profile.autocorrelation(_returns(spark, data_dir), "returns", 10)
    return profile.partial_autocorrelation(r, 10)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.adf_test(_bars(spark, data_dir), "close")


def cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = _bars(spark, data_dir)
    market = bars.where(F.col("symbol") == MARKET).select("date", F.ln("close").alias("x"))
    pairs = bars.where(F.col("symbol") != MARKET).select("symbol", "date", F.ln("close").alias("y")).join(
        bounded_by_calendar(market), "date"
    )
    return timeseries.engle_granger(pairs, "y", "x")


def stationarity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each symbol's price is stationary, or tied to the market's, by critical values for its own length."""
    adf = adf_test(spark, data_dir).select("symbol", F.lit("adf").alias("test"), (F.col("n_obs") + 2).alias("n"), F.col("adf_stat").alias("statistic"))
    tied = cointegration(spark, data_dir).select("symbol", F.lit("eg").alias("test"), F.col("n_common").alias("n"), F.col("eg_stat").alias("statistic"))
    return verdicts(materialize(adf.unionByName(tied).where("statistic is not null")))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.seasonal_decompose(_bars(spark, data_dir), "close", 5)


def exp_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.exp_smooth(_bars(spark, data_dir), "close", 0.3, 0.1)


def holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.holt_winters(_bars(spark, data_dir), "close", 0.3, 0.1, 0.2, 5)


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.resample(_bars(spark, data_dir), "week")


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.resample(_bars(spark, data_dir), "month")


def regularize_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return calendar.regularize(clean_bars(t), t.instruments(), t.exchange_holidays())


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily return on the first trading day after an exchange holiday, against other days."""
    t = LandedTables(spark, data_dir)
    rets = W.add_simple_returns(clean_bars(t)).select("symbol", "date", "returns")
    return calendar.holiday_effects(rets, t.instruments(), t.exchange_holidays())
