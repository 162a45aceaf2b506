"""Point-in-time and independence properties of the feature builders."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators import windows as W
from marketframe.operators.asof import attach_macro
from marketframe.plans import bars, macro
from marketframe.sources.bars import ingest_bars
from marketframe.sources.releases import NATIONAL_SERIES, ingest_releases, latest_per_release
from marketframe.sources.tables import LandedTables
from tests.conftest import data_root

CUTS = [dt.date(2018, 6, 29), dt.date(2021, 3, 1), dt.date(2024, 11, 15)]


@pytest.fixture(scope="module")
def tables(spark):
    return LandedTables(spark, os.path.join(data_root(), "sf0.01"))


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("cut", CUTS)
def test_later_releases_never_change_earlier_rows(spark, tables, cut):
    spine = ingest_bars(tables.raw_bars(), tables.instruments()).select("symbol", "date")
    releases = ingest_releases(tables.macro_releases())
    full = attach_macro(spine, latest_per_release(releases), NATIONAL_SERIES)
    known = attach_macro(spine, latest_per_release(releases.where(F.col("release_date") <= F.lit(cut))), NATIONAL_SERIES)
    upto = F.col("date") <= F.lit(cut)
    assert _same(full.where(upto), known.where(upto))


def test_symbols_never_affect_each_other(spark, tables):
    everything = bars.simple_returns(spark, tables.data_dir)
    one = everything.select("symbol").distinct().orderBy("symbol").first()["symbol"]
    raw = tables.raw_bars().where(F.col("symbol") == one)
    from marketframe.operators.windows import add_simple_returns

    alone = add_simple_returns(ingest_bars(raw, tables.instruments())).select("symbol", "date", "close", "returns")
    assert _same(everything.where(F.col("symbol") == one), alone)


def test_results_ignore_partitioning(spark, tables):
    a = macro.tomorrow_return_with_macro(spark, tables.data_dir)
    shuffled = tables.raw_bars().repartition(7, "delivery_id")
    spine = ingest_bars(shuffled, tables.instruments())
    from marketframe.operators import windows as W

    b = attach_macro(
        W.add_next_return_target(spine).select("symbol", "date", "target"),
        latest_per_release(ingest_releases(tables.macro_releases().repartition(5))),
        ["XCPI"],
    ).select("symbol", "date", "target", F.col("date_xcpi").alias("cpi_obs_date"), F.col("value_xcpi").alias("cpi_value"))
    assert _same(a, b)


def test_trailing_correlations_match_one_window_at_a_time(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"symbol": ["A"] * 150 + ["B"] * 2, "date": [*range(150), 1, 2], "y": rng.normal(size=152), "x": rng.normal(size=152)})
    rows.loc[30:60, "x"] = 0.1
    rows.loc[rng.random(152) < 0.2, "y"] = np.nan
    table = spark.createDataFrame(rows).replace(float("nan"), None)
    out = W.rolling_correlation(table, "y", "x", 20)
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()
    for symbol, found in out.toPandas().sort_values("date").groupby("symbol"):
        for i in range(len(found)):
            both = found.iloc[max(0, i - 19) : i + 1][["y", "x"]].dropna()
            expected = both.y.corr(both.x) if len(both) > 1 and both.x.nunique() > 1 else np.nan
            assert found.n_pairs.iloc[i] == len(both)
            assert found.corr_20.iloc[i] == pytest.approx(expected, abs=1e-12, nan_ok=True)
