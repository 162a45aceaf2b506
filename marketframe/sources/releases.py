"""Macroeconomic vintages: each value has the period it describes (``obs_date``)
and the day it was published (``release_date``, the date of ``realtime_start``
as stored, never shifted by a zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import date_to_timestamp, iso_text, naive_date
from marketframe.sources.bars import nan_to_null

# The eleven national series of the feature table, in column order.
NATIONAL_SERIES = [
    "XINFL10", "XRATE.10Y", "XMORT30", "XMORT15", "XCPI", "XJOBLESS",
    "XPOLRATE", "XPOP", "XGDP", "XGDP-REAL", "XINC PC",
]


def scan_releases(releases: DataFrame, series: list[str] | None = None, as_of: str | None = None) -> DataFrame:
    """Every vintage of ``series`` published on or before ``as_of``, repeats included.

    There is deliberately no lower bound: early vintages give the first rows of
    an as-of join their values.
    """
    df = releases
    if series is not None:
        df = df.where(F.col("series_id").isin(list(series)))
    df = df.withColumn("release_date", naive_date("realtime_start"))
    if as_of is not None:
        df = df.where(F.col("release_date") <= F.lit(as_of).cast("date"))
    return df.select("series_id", "obs_date", "release_date", nan_to_null("value"))


def ingest_releases(releases: DataFrame) -> DataFrame:
    """The releases table: one row per (series_id, obs_date, release_date).

    Several rows with one key: the latest ``realtime_start`` wins, verbatim
    repeats collapse. Missing observations (NULL or NaN) are kept as NULL, since
    a missing value is also published information.
    """
    return (
        releases.withColumn("release_date", naive_date("realtime_start"))
        .groupBy("series_id", "obs_date", "release_date")
        .agg(F.max(F.struct("realtime_start", nan_to_null("value"))).alias("_w"))
        .select("series_id", "obs_date", "release_date", F.col("_w.value").alias("value"))
    )


def latest_per_release(releases: DataFrame) -> DataFrame:
    """One release per (series_id, release_date): the one with the greatest obs_date.

    A day that only revises an old period keeps that old period. An aggregate,
    not a window, so it is partially computed before the shuffle.
    """
    return (
        releases.groupBy("series_id", "release_date")
        .agg(F.max(F.struct("obs_date", "value")).alias("_w"))
        .select("series_id", "release_date", "_w.obs_date", "_w.value")
    )


def to_release_date(releases: DataFrame) -> DataFrame:
    """Each vintage with its publication date, midnight timestamp and ISO text forms."""
    return releases.select(
        "series_id",
        "obs_date",
        naive_date("realtime_start").alias("release_date"),
        date_to_timestamp(naive_date("realtime_start")).alias("release_ts"),
        iso_text("obs_date").alias("obs_text"),
        nan_to_null("value"),
    )


def publication_lags(releases: DataFrame) -> DataFrame:
    """Per series: days from a period to its first value, and how far later values moved from it.

    Rows without a value don't count; a period's first and last value come from
    its earliest and latest release.
    """
    known = releases.where(F.col("value").isNotNull())
    periods = known.groupBy("series_id", "obs_date").agg(
        F.min("release_date").alias("first_release"),
        F.min_by("value", "release_date").alias("first"),
        F.max_by("value", "release_date").alias("last"),
    )
    lag = F.date_diff("first_release", "obs_date")
    return periods.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.min(lag).alias("min_lag"),
        F.median(lag).alias("median_lag"),
        F.max(lag).alias("max_lag"),
        F.count_if(F.col("first") != F.col("last")).alias("n_revised"),
        F.avg(F.abs(F.col("last") - F.col("first"))).alias("mean_revision"),
    )
