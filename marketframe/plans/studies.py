"""Studies of what moves returns, how stable the data is, and which settings and models pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import conditions, periods, portfolio, selection, splits, trend
from marketframe.operators import windows as W
from marketframe.operators.asof import attach_macro
from marketframe.operators.events import clean_kind
from marketframe.operators.peers import attach_peers, market_return
from marketframe.operators.sizing import materialize
from marketframe.plans.analysis import CORRELATED
from marketframe.plans.bars import MARKET, clean_bars
from marketframe.plans.features import lazy_training_rows
from marketframe.plans.forecasting import score_test_split
from marketframe.plans.macro import reduced_releases
from marketframe.sources.tables import LandedTables

CLIMATE = {"XJOBLESS": "value_xjobless", "XGDP": "value_xgdp", "XCPI": "value_xcpi"}
PEERS = 15


def earnings_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns on a symbol's earnings days, on its competitors' and on all other days."""
    t = LandedTables(spark, data_dir)
    earnings = t.corporate_events().where(clean_kind("kind") == "earnings")
    returns = W.add_simple_returns(clean_bars(t)).select("symbol", "date", "returns")
    return conditions.event_day_profile(returns, earnings, t.instruments())


def macro_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns at low to high unemployment, GDP and inflation, as known on the day."""
    t = LandedTables(spark, data_dir)
    returns = W.add_simple_returns(clean_bars(t)).select("symbol", "date", "returns")
    known = attach_macro(returns, reduced_releases(t, list(CLIMATE)), list(CLIMATE))
    each = F.array(*[F.struct(F.lit(s).alias("series_id"), F.col(c).alias("value")) for s, c in CLIMATE.items()])
    return conditions.bucket_profile(known.select("symbol", "returns", F.inline(each)))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution moved between the training and the test period."""
    return conditions.drift(lazy_training_rows(LandedTables(spark, data_dir)), CORRELATED)


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's smoothing weights, ranked by validation error, with their error on test days."""
    return selection.tune_smoothing(splits.chronological_split(clean_bars(LandedTables(spark, data_dir))))


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wealth and drawdown of following each stored model through the test period."""
    return selection.backtest(score_test_split(spark, data_dir))


def attach_traded_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's day beside the bars and returns of the fifteen symbols with the highest traded value."""
    bars = clean_bars(LandedTables(spark, data_dir))
    # of symbols that would give the same column names, the most traded one stands
    suffix = F.trim(F.regexp_replace(F.lower("symbol"), "[^a-z0-9]", "_"), F.lit("_"))
    traded = bars.groupBy("symbol").agg(F.sum(F.col("close") * F.col("volume")).alias("traded")).where("traded > 0")
    top = traded.groupBy(suffix).agg(F.max(F.struct("traded", "symbol")).alias("top")).select("top.*")
    peers = [row.symbol for row in top.orderBy(F.desc("traded"), "symbol").limit(PEERS).collect()]
    return attach_peers(bars.select("symbol", "date"), bars, peers, by_day=True)


def relationship_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each symbol's return keeps one relation to the market's."""
    returns = W.add_simple_returns(clean_bars(LandedTables(spark, data_dir))).select("symbol", "date", "returns")
    beside = market_return(returns, MARKET).where(F.col("symbol") != MARKET)
    return periods.relationship_periods(beside, "market_return", "returns")


def trend_bends(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and by how much each symbol's long-term price trend changed."""
    t = LandedTables(spark, data_dir)
    return trend.trend_bends(clean_bars(t), t.instruments(), t.exchange_holidays())


def portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How to spread money over all symbols in each month, so that their movements offset each other best."""
    bars = materialize(clean_bars(LandedTables(spark, data_dir)).select("symbol", "date", "close"))
    return portfolio.monthly_weights(bars, MARKET)
