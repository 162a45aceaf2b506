"""Hand-worked cases: replaced files, flat series, holidays of all-day exchanges, missing index bars, undeclared columns."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from marketframe.operators import calendar, events
from marketframe.plans import bars
from tests.conftest import data_root


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


@pytest.fixture()
def folder(tmp_path):
    for name in ("raw_bars", "instruments"):
        shutil.copy(os.path.join(data_root(), "sf0.001", f"{name}.parquet"), tmp_path)
    return tmp_path


def test_replaced_bars_are_read_anew(spark, folder):
    bars.relative_returns(spark, str(folder)).count()
    raw = spark.read.parquet(f"{folder}/raw_bars.parquet")
    moved = raw.withColumn("close", F.col("close") * (1 + F.dayofyear("bar_time") % 7 / 10))
    moved.coalesce(1).write.parquet(f"{folder}/new")
    part = next(f for f in os.listdir(folder / "new") if f.endswith(".parquet"))
    os.replace(folder / "new" / part, folder / "raw_bars.parquet")
    again = bars.relative_returns(spark, str(folder))
    excess = [c for c in again.columns if c not in ("symbol", "date")][-1]
    assert again.where((F.col("symbol") == "^QMX") & (F.abs(excess) > 1e-12)).count() == 0
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_all_day_exchange_keeps_its_holidays(spark):
    extent = spark.createDataFrame([("C", _day(0), _day(4))], "symbol string, first_date date, last_date date")
    instruments = spark.createDataFrame([("C", "CRY")], "symbol string, exchange string")
    holidays = spark.createDataFrame([("CRY", _day(2))], "exchange string, holiday_date date")
    assert calendar.business_days(extent, instruments, holidays).count() == 5


def test_period_without_index_bars_counts_zero_days(spark):
    periods = spark.createDataFrame([("A", _day(0), _day(9))], "symbol string, period_start date, period_end date")
    prices = spark.createDataFrame([], "symbol string, date date, close double")
    row = events.period_average(periods, prices).head()
    assert (row.n_days, row.avg_close) == (0, None)


def test_undeclared_columns_are_listed(spark, folder, tmp_path):
    raw = spark.read.parquet(f"{folder}/raw_bars.parquet").withColumn("Extra Column", F.lit(1))
    raw.write.parquet(f"{tmp_path}/wide/raw_bars.parquet")
    names = bars.normalized_column_names(spark, f"{tmp_path}/wide").collect()
    assert names[-1].name == "extra_column" and len(names) == len(raw.columns)
