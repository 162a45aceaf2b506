"""The rows that meet in one task don't grow with the table."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import sizing, splits
from marketframe.operators import windows as W
from marketframe.operators.asof import attach_macro
from marketframe.sources.bars import ingest_bars

START = dt.datetime(2024, 1, 1, 12)


@pytest.fixture
def bars(spark, monkeypatch):
    """Made-up bars of 40 symbols on 30 days, with 20 rows standing for as many as a task should take."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    raw = [(f"S{s}", START + dt.timedelta(days=d), 2.0, 3.0, 1.0, 2.0, 5, 0.0, 0.0, 1, START) for s in range(40) for d in range(30)]
    instruments = spark.createDataFrame([], schemas.INSTRUMENTS)
    return ingest_bars(spark.createDataFrame(raw, schemas.RAW_BARS), instruments)


def exact_macro(bars):
    reduced = bars.sparkSession.createDataFrame([("X", START.date(), START.date(), 1.0)], schemas.RELEASES).select("series_id", "release_date", "obs_date", "value")
    return attach_macro(bars.select("symbol", "date"), reduced, ["X"], mode="exact")


def filled_close(bars):
    return W.forward_fill(bars.select("symbol", "date", "close"), ["close"], suffix="_filled")


@pytest.mark.parametrize("job", [exact_macro, splits.chronological_split, filled_close])
def test_tasks_stay_small(bars, job):
    out = job(bars)
    # the hash keeps Spark from leaving out columns
    tasks = out.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max(F.hash(*out.columns))).collect()
    assert sum(t.n for t in tasks) == 1200
    assert max(t.n for t in tasks) <= 300


@pytest.mark.parametrize("job", [splits.chronological_split, filled_close])
def test_every_shuffle_of_a_long_table_follows_its_rows(bars, job):
    plan = job(bars)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan)
    assert any("bar_time" in keys for keys, _ in shuffles)
    assert all(int(n) == 1200 / sizing.ROWS_PER_TASK for _, n in shuffles), shuffles
