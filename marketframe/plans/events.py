"""Jobs that combine bars with company events, filed reports and macro indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import local_date
from marketframe.operators import events as E
from marketframe.operators.asof import asof_join, attach_macro
from marketframe.operators.peers import attach_peers as attach_peer_columns
from marketframe.plans.bars import MARKET, clean_bars
from marketframe.plans.macro import reduced_releases
from marketframe.sources.bars import with_zone
from marketframe.sources.releases import NATIONAL_SERIES, ingest_releases
from marketframe.sources.tables import LandedTables


def attach_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(LandedTables(spark, data_dir))
    return attach_peer_columns(bars.select("symbol", "date"), bars, [MARKET])


def _clean_events(t: LandedTables) -> DataFrame:
    ev = with_zone(t.corporate_events(), t.instruments())
    return ev.select(
        "symbol", "event_date", E.clean_kind("kind").alias("kind"), local_date("announced_at", "zone").alias("announced_date")
    )


def event_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    spine = clean_bars(t).select("symbol", "date")
    ev = _clean_events(t).where(F.col("kind").isin("earnings", "dividend"))
    return E.event_distance(spine, ev, ["earnings", "dividend"])


def attach_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    reports = with_zone(t.company_reports(), t.instruments()).withColumn("filed_date", local_date("filed_at", "zone"))
    spine = clean_bars(t).select("symbol", "date", "close").join(reports.select("symbol").distinct(), "symbol", "left_semi")
    return E.attach_fundamentals(spine, reports)


def period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    t = LandedTables(spark, data_dir)
    earnings = _clean_events(t).where(F.col("kind") == "earnings").select("symbol", "event_date").distinct()
    w = Window.partitionBy("symbol").orderBy("event_date")
    periods = earnings.select(
        "symbol", F.col("event_date").alias("period_end"), F.date_add(F.lag("event_date").over(w), 1).alias("period_start")
    ).where(F.col("period_start").isNotNull())
    market = clean_bars(t).where(F.col("symbol") == MARKET).select("symbol", "date", "close")
    return E.period_average(periods, market, "close")


def macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real policy rate, mortgage spread and a recession flag on each market day."""
    t = LandedTables(spark, data_dir)
    days = clean_bars(t).where(F.col("symbol") == MARKET).select("date")
    macro = attach_macro(days, reduced_releases(t, NATIONAL_SERIES), NATIONAL_SERIES, mode="asof")
    gdp = ingest_releases(t.macro_releases().where(F.col("series_id") == "XGDP-REAL"))
    snaps = E.vintage_snapshots(gdp, ["series_id"], "obs_date", "release_date", ["value"], 3)
    flags = E.two_successive_falls(snaps).select("series_id", "known_date", "recession")
    keyed = macro.withColumn("series_id", F.lit("XGDP-REAL"))
    out = asof_join(keyed, flags, ["series_id"], "date", "known_date", ["recession"])
    return out.select(
        "date",
        (F.col("value_xpolrate") - F.col("value_xinfl10")).alias("real_rate"),
        (F.col("value_xmort30") - F.col("value_xmort15")).alias("mortgage_spread"),
        "recession",
    )
