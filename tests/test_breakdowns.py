"""Hand-worked cases of histograms by volume, publication lags and interval calibration."""

import datetime as dt

import pytest

from marketframe.operators import evaluate, profile
from marketframe.plans import analysis, forecasting, macro
from marketframe.sources import releases
from tests.conftest import data_root


def test_histogram_by_volume_group(spark):
    rows = [("A", 0.0, 10), ("A", 1.0, 10), ("A", 2.0, 20), ("A", 4.0, 30), ("A", 3.0, None), ("A", None, 40)]
    df = spark.createDataFrame(rows, "symbol string, returns double, volume long")
    out = profile.histogram_by_group(df, "returns", "volume", groups=4, bins=2).collect()
    # two of four rows share the lowest volume, so group 1 is empty
    assert {(r.volume_group, r.bin): (r["count"], r.share) for r in out} == {
        (2, 1): (2, 1.0), (2, 2): (0, 0.0), (3, 1): (0, 0.0), (3, 2): (1, 1.0), (4, 1): (0, 0.0), (4, 2): (1, 1.0)
    }
    assert {(r.lower, r.upper) for r in out} == {(0.0, 2.0), (2.0, 4.0)}


def test_publication_lags(spark):
    day = lambda m, d: dt.date(2024, m, d)
    rows = [("X", day(1, 1), day(1, 11), 1.0), ("X", day(1, 1), day(3, 1), 3.0), ("X", day(2, 1), day(2, 21), 5.0), ("X", day(3, 1), day(3, 2), None)]
    df = spark.createDataFrame(rows, "series_id string, obs_date date, release_date date, value double")
    assert tuple(releases.publication_lags(df).head()) == ("X", 2, 10, 15.0, 20, 1, 1.0)


def test_interval_calibration(spark):
    rows = [(1, "m", a, 0.0, 1.0) for a in (0.0, 0.5, 1.5, -1.0)] + [(1, "m", None, 0.0, 1.0), (2, "m", 0.5, 0.0, 1.0)]
    report = spark.createDataFrame(rows, "run_id long, model_name string, actual double, returns_lower double, returns_upper double")
    levels = spark.createDataFrame([(1, 0.8), (2, None)], "run_id long, interval_level double")
    row = evaluate.interval_calibration(report, levels).head()
    assert tuple(row)[:6] == ("m", 0.8, 4, 0.5, 0.25, 0.25) and row.gap == pytest.approx(-0.3)


@pytest.mark.parametrize(
    "job", [analysis.return_histogram_by_volume, macro.publication_lags, forecasting.forecast_interval_calibration]
)
def test_jobs_run_on_landed_tables(spark, job):
    assert job(spark, f"{data_root()}/sf0.001").count() > 0
