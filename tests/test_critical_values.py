"""Simulated critical values against published ones, and the simulated statistics against those computed by Spark."""

import datetime as dt

import numpy as np
import pytest

from marketframe.operators import critical_values


def test_values_match_published_tables(spark):
    # unit root with constant: Fuller's tables; cointegration of two series: MacKinnon's response surface
    published = {
        ("adf", 100): (-3.51, -2.89, -2.58), ("adf", 250): (-3.46, -2.88, -2.57), ("adf", 3000): (-3.43, -2.86, -2.57),
        ("eg", 100): (-4.01, -3.40, -3.09), ("eg", 500): (-3.92, -3.35, -3.05), ("adf", 25): (-3.75, -3.00, -2.63),
    }
    sizes = spark.createDataFrame([*published, ("adf", 100)], "test string, n long")
    found = {(r.test, r.n): r[2:] for r in critical_values.critical_values(sizes).collect()}
    assert found.keys() == published.keys()
    for key, values in published.items():
        assert found[key] == pytest.approx(values, rel=0.02)


def test_curve_meets_lengths_that_were_not_used(spark):
    found = critical_values.critical_values(spark.createDataFrame([("eg", 63)], "test string, n long")).head()
    drawn = np.concatenate([critical_values.simulate("eg", 63, 10_000, 1000 + s) for s in range(10)])
    assert found[2:] == pytest.approx(np.quantile(drawn, [0.01, 0.05, 0.1]), rel=0.015)


def test_verdicts_repeat(spark):
    rows = spark.createDataFrame([("A", "adf", 40, -9.0), ("B", "adf", 40, -0.5), ("C", "eg", 900, -3.2)], "symbol string, test string, n long, statistic double")
    a, b = (critical_values.verdicts(rows).orderBy("symbol").collect() for _ in range(2))
    assert a == b and [r.rejected for r in a] == [True, False, False] and a[0].critical_5 == a[1].critical_5
