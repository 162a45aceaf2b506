"""Jobs over the clean daily bars table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.functions import dates
from marketframe.functions.names import normalized_names
from marketframe.operators import splits
from marketframe.operators.asof import bounded_by_calendar
from marketframe.operators import windows as W
from marketframe.operators.peers import market_return
from marketframe.sources import bars as B
from marketframe.sources.catalog import list_schema, save_table
from marketframe.sources.history import bar_versions
from marketframe.sources.tables import LandedTables, table_path

BAR_COLUMNS = ["symbol", "date", *schemas.BAR_VALUE_COLUMNS, "fetched_at"]
MARKET = "^QMX"


def clean_bars(t: LandedTables) -> DataFrame:
    return B.ingest_bars(t.raw_bars(), t.instruments())


def land_bars(t: LandedTables, table: str = "bars", quarantine_table: str = "bars_quarantine") -> DataFrame:
    """Write the quarantine and the bars table (replacing them); return bars read back."""
    raw = t.raw_bars()
    save_table(B.quarantine_bars(raw), quarantine_table)
    return save_table(B.ingest_bars(raw, t.instruments()), table)


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land vendor deliveries as the clean daily bars table."""
    return land_bars(LandedTables(spark, data_dir)).select(*BAR_COLUMNS)


def bars_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each bar; :func:`marketframe.sources.history.bars_as_of` gives the bars of any past moment."""
    t = LandedTables(spark, data_dir)
    return save_table(bar_versions(t.raw_bars(), t.instruments()), "bars_history")


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return B.scan_bars(t.raw_bars(), t.instruments(), symbols=None, start="2017-01-01")


def quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.quarantine_bars(LandedTables(spark, data_dir).raw_bars())


def bars_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_schema(clean_bars(LandedTables(spark, data_dir)))


def normalized_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names come from the file itself, so that undeclared columns and collisions show."""
    raw = spark.read.parquet(table_path(data_dir, "raw_bars"))
    return spark.createDataFrame(normalized_names(raw.columns), "position int, raw_name string, name string")


def to_trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return B.trading_dates(t.raw_bars(), t.instruments())


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        clean_bars(LandedTables(spark, data_dir))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.add_simple_returns(clean_bars(LandedTables(spark, data_dir))).select("symbol", "date", "close", "returns")


def next_return_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.add_next_return_target(clean_bars(LandedTables(spark, data_dir))).select("symbol", "date", "close", "target")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.add_log_returns(clean_bars(LandedTables(spark, data_dir))).select("symbol", "date", "close", "log_return")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(LandedTables(spark, data_dir)).select("symbol", "date", *schemas.BAR_VALUE_COLUMNS)
    return W.lag_columns(bars, schemas.BAR_VALUE_COLUMNS)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(LandedTables(spark, data_dir))
    market = bars.where(F.col("symbol") == MARKET).select("date", F.col("close").alias("close_qmx"))
    spine = bars.select("symbol", "date").join(bounded_by_calendar(market), "date", "left").select("symbol", "date", "close_qmx")
    return W.forward_fill(spine, ["close_qmx"], suffix="_filled").select("symbol", "date", "close_qmx", "close_qmx_filled")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(LandedTables(spark, data_dir)).select(
        "symbol",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("dayOfMonth"),
        dates.monday_zero_weekday("date").alias("dayOfWeek"),
    )


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(LandedTables(spark, data_dir)).select(
        "symbol",
        "date",
        F.dayofyear("date").alias("day_of_year"),
        F.weekofyear("date").alias("iso_week"),
        dates.meteorological_season("date").alias("season"),
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.chronological_split(clean_bars(LandedTables(spark, data_dir))).select("symbol", "date", "split")


def head_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.head_per_series(clean_bars(LandedTables(spark, data_dir)), 95).select(*BAR_COLUMNS)


def horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.horizon_returns(clean_bars(LandedTables(spark, data_dir)), h=5).select(
        "symbol", "date", "cum_log_return", "target_h"
    )


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.add_simple_returns(clean_bars(LandedTables(spark, data_dir))).select("symbol", "date", "returns")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _returns(spark, data_dir).withColumn("label", W.direction_label("returns"))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.rolling_stats(clean_bars(LandedTables(spark, data_dir)), "close", 20).select(
        "symbol", "date", "roll_mean", "roll_var", "roll_min", "roll_max"
    )


def expanding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.expanding_stats(clean_bars(LandedTables(spark, data_dir)), "close").select(
        "symbol", "date", "running_mean", "price_to_mean"
    )


def stationarize(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.stationarize(clean_bars(LandedTables(spark, data_dir)), "close").select(
        "symbol", "date", "diff_close", "log_close", "sqrt_close"
    )


def impute_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.impute_rolling(clean_bars(LandedTables(spark, data_dir)), "volume", 5).select(
        "symbol", "date", "volume", "volume_imputed"
    )


def relative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_return(_returns(spark, data_dir), MARKET).select(
        "symbol", "date", "returns", "market_return", "excess_return"
    )


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = market_return(_returns(spark, data_dir), MARKET).select("symbol", "date", "returns", "market_return")
    return W.rolling_correlation(rel, "returns", "market_return", 60).select("symbol", "date", "n_pairs", "corr_60")
