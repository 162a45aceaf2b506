"""Jobs over macroeconomic releases and their point-in-time attachment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import asof
from marketframe.operators import windows as W
from marketframe.operators.calendar import seasonally_adjust
from marketframe.plans.bars import MARKET, clean_bars
from marketframe.sources import releases as R
from marketframe.sources.catalog import save_table
from marketframe.sources.tables import LandedTables

AS_OF = "2026-06-30"


def reduced_releases(t: LandedTables, series: list[str] | None = None) -> DataFrame:
    """Releases table reduced to one release per series and publication day."""
    rel = t.macro_releases()
    if series is not None:
        rel = rel.where(F.col("series_id").isin(series))
    return R.latest_per_release(R.ingest_releases(rel))


def ingest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land macro vintages as the releases table, replacing earlier contents."""
    t = LandedTables(spark, data_dir)
    return save_table(R.ingest_releases(t.macro_releases()), "releases")


def publication_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each macro series is first published, and how much it is revised."""
    return R.publication_lags(R.ingest_releases(LandedTables(spark, data_dir).macro_releases()))


def seasonally_adjust_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and quarterly series that are published unadjusted, without their yearly pattern."""
    t = LandedTables(spark, data_dir)
    unadjusted = t.macro_series().where("seasonal_adjustment = 'NSA' and frequency in ('M', 'Q')").select("series_id", "frequency")
    known = R.ingest_releases(t.macro_releases()).where("value is not null").join(unadjusted, "series_id")
    period = F.when(F.col("frequency") == "M", F.trunc("obs_date", "month")).otherwise(F.trunc("obs_date", "quarter"))
    latest = known.groupBy("series_id", "frequency", period.alias("period")).agg(F.max(F.struct("obs_date", "release_date", "value")).alias("r"))
    return seasonally_adjust(latest.select("series_id", "frequency", "period", "r.value"))


def scan_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.scan_releases(LandedTables(spark, data_dir).macro_releases(), R.NATIONAL_SERIES, AS_OF)


def latest_per_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduced_releases(LandedTables(spark, data_dir)).select("series_id", "release_date", "obs_date", "value")


def to_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.to_release_date(LandedTables(spark, data_dir).macro_releases())


def _attach(spark: SparkSession, data_dir: str, mode: str, strict: bool = False) -> DataFrame:
    t = LandedTables(spark, data_dir)
    spine = clean_bars(t).select("symbol", "date")
    return asof.attach_macro(spine, reduced_releases(t, R.NATIONAL_SERIES), R.NATIONAL_SERIES, mode=mode, strict=strict)


def attach_macro_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attach(spark, data_dir, "exact")


def attach_macro_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attach(spark, data_dir, "asof")


def attach_macro_asof_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attach(spark, data_dir, "asof", strict=True)


def macro_asof_long(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    days = clean_bars(t).where(F.col("symbol") == MARKET).select("date")
    return asof.macro_asof_long(reduced_releases(t), days)


def tomorrow_return_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol and trading day: tomorrow's return and the latest published CPI."""
    t = LandedTables(spark, data_dir)
    spine = W.add_next_return_target(clean_bars(t)).select("symbol", "date", "target")
    out = asof.attach_macro(spine, reduced_releases(t, ["XCPI"]), ["XCPI"], mode="asof")
    return out.select(
        "symbol", "date", "target", F.col("date_xcpi").alias("cpi_obs_date"), F.col("value_xcpi").alias("cpi_value")
    )
