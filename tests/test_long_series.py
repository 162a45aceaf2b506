"""Series worked on period by period give the rows of a plain window, and spread over tasks."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.operators.asof import asof_join
from marketframe.operators.windows import forward_fill


@pytest.fixture(scope="module")
def ticks(spark):
    """Made-up prices at odd times: one busy symbol, a quiet one, one without a name, and a row without a time."""
    rng = np.random.default_rng(5)
    start, rows = dt.datetime(2024, 1, 1), []
    for symbol, n in (("busy", 3000), ("quiet", 6), (None, 40)):
        for minute in rng.choice(400_000, n, replace=False):
            price = [None, float("nan"), float(rng.integers(1, 99))][rng.choice(3, p=[0.6, 0.2, 0.2])]
            rows.append((symbol, start + dt.timedelta(minutes=int(minute)), price, "x" if rng.random() < 0.001 else None))
    rows.append(("quiet", None, 7.0, None))
    ticks = spark.createDataFrame(rows, "symbol string, at timestamp, price double, note string").cache()
    yield ticks
    ticks.unpersist()


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("suffix", ["", "_filled"])
def test_fill_equals_plain_window(ticks, suffix):
    plain = forward_fill(ticks, ["price", "note"], suffix, time="at")
    assert same(forward_fill(ticks, ["price", "note"], suffix, time="at", period="week"), plain)
    assert forward_fill(ticks.limit(0), ["price"], suffix, time="at", period="week").isEmpty()


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_equals_plain_window(ticks, strict):
    known = ticks.where("price > 50").select("symbol", F.col("at").alias("since"), F.col("price").alias("seen"), F.col("note").alias("why"))
    plain, split = (asof_join(ticks, known, ["symbol"], "at", "since", ["seen", "why"], strict=strict, period=p) for p in (None, "month"))
    assert same(split, plain)
    assert plain.where("seen is not null").count() > 1000


def test_a_busy_symbol_is_shared_by_tasks(spark, ticks):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        busy = ticks.where("symbol = 'busy'")
        # the sum keeps Spark from leaving out the fill
        tasks = lambda df: df.withColumn("task", F.spark_partition_id()).agg(F.count_distinct("task"), F.sum("price")).head()[0]
        assert tasks(forward_fill(busy, ["price"], time="at")) == 1
        assert tasks(forward_fill(busy, ["price"], time="at", period="week")) > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
