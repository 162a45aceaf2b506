"""Past states of the bars table, rebuilt from its history."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import calendar
from marketframe.plans import bars
from marketframe.sources.bars import ingest_bars
from marketframe.sources.history import bar_versions, bars_as_of
from marketframe.sources.tables import LandedTables
from tests.conftest import data_root


def test_past_states_equal_a_rebuild_from_the_deliveries_so_far(spark):
    folder = f"{data_root()}/sf0.001"
    t = LandedTables(spark, folder)
    history = bars.bars_history(spark, folder)
    for moment in t.raw_bars().selectExpr("inline(array(struct(percentile_approx(fetched_at, array(0.3, 0.8)) as m)))").head().m:
        then = F.lit(moment)
        want = ingest_bars(t.raw_bars().where(F.col("fetched_at") <= then), t.instruments()).drop("fetched_at")
        got, want = (df.toPandas().sort_values(["symbol", "date"], ignore_index=True) for df in (bars_as_of(history, then), want))
        assert len(got) > 0
        pd.testing.assert_frame_equal(got, want)


def test_yearly_pattern_is_removed(spark):
    pattern = [3.0, -1.0, 0.5, -2.5]
    rows = [("Q", "Q", dt.date(2020 + i // 4, 1 + i % 4 * 3, 1), 10.0 + i + pattern[i % 4]) for i in range(16)]
    monthly = [("M", "M", dt.date(2020 + i // 12, 1 + i % 12, 1), 5.0 + (i % 12 == 11) * 12) for i in range(48) if i != 20]
    short = [("SHORT", "Q", dt.date(2020, 1 + i * 3, 1), 1.0) for i in range(4)]
    out = calendar.seasonally_adjust(spark.createDataFrame(rows + monthly + short, "series_id string, frequency string, period date, value double")).toPandas()
    q = out[out.series_id == "Q"].sort_values("period")
    assert q.adjusted.tolist() == pytest.approx([10.0 + i for i in range(16)]) and q.trend.isna().tolist() == [True] * 2 + [False] * 12 + [True] * 2
    m = out[out.series_id == "M"].sort_values("period")
    # the mean of a year holds one December, so adjusted months all show the level of the whole year
    assert len(m) == 47 and m.adjusted.tolist() == pytest.approx([6.0] * 47) and m.trend.isna().sum() == 12 + 12
    assert out[out.series_id == "SHORT"].adjusted.isna().all()


def test_versions_of_a_symbol_are_shared_by_many_tasks(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("A", day + dt.timedelta(days=i), 2.0, 2.0, 1.0, 1.0 + k, 5, 0.0, 1.0, k, day + dt.timedelta(days=i + k)) for i in range(60) for k in range(2)]
    raw = spark.createDataFrame(rows, schemas.RAW_BARS)
    found = bar_versions(raw, spark.createDataFrame([("A", "UTC")], "symbol string, zone string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\((.*), \d+\), REPARTITION", re.sub(r"#\d+", "", plan)) == ["symbol, date"]
    assert found.count() == 120
