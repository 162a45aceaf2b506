"""Critical values of the unit-root and cointegration statistics for series of any length, by simulation.

The statistics of :mod:`marketframe.operators.timeseries` are computed on many random walks, in which no
series returns to a level or to another series. Below ``SMOOTH_FROM`` values each length in use is
simulated; above, a few lengths are, and a polynomial in one over the length gives the values between.
Batches of walks have seeds of their own and are spread over the tasks, so the result depends on neither.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = {"critical_1": 0.01, "critical_5": 0.05, "critical_10": 0.10}
#: Walks of one batch, and batches per length.
WALKS, BATCHES = 5000, 16
SMOOTH_FROM = 50
#: Lengths simulated to find the values of all lengths from ``SMOOTH_FROM`` on.
LENGTHS = (50, 58, 70, 85, 105, 140, 200, 320, 800)
DEGREE = 3


def t_ratios(change: np.ndarray, level: np.ndarray, before: np.ndarray, constant: bool) -> np.ndarray:
    """Per row, the t-ratio of ``level`` in the regression of ``change`` on it and on ``before``."""
    n, used = change.shape[1], 2 + constant
    if constant:
        change, level, before = (v - v.mean(1, keepdims=True) for v in (change, level, before))
    s11, s12, s22, t1, t2, yy = (
        np.einsum("ij,ij->i", a, b)
        for a, b in ((level, level), (level, before), (before, before), (change, level), (change, before), (change, change))
    )
    det = s11 * s22 - s12 * s12
    b1, b2 = (s22 * t1 - s12 * t2) / det, (s11 * t2 - s12 * t1) / det
    return b1 / np.sqrt((yy - b1 * t1 - b2 * t2) / (n - used) * s22 / det)


def simulate(test: str, n: int, walks: int, seed: int) -> np.ndarray:
    """The statistic of ``test`` ('adf' or 'eg') on ``walks`` random walks (or pairs of them) of ``n`` values."""
    rng = np.random.default_rng([seed, n, test == "eg"])
    draw = lambda: np.cumsum(rng.standard_normal((walks, n), dtype=np.float32), axis=1, dtype=float)
    y = draw()
    if test == "eg":
        x = draw()
        x -= x.mean(1, keepdims=True)
        y -= y.mean(1, keepdims=True)
        y -= x * (np.einsum("ij,ij->i", x, y) / np.einsum("ij,ij->i", x, x))[:, None]
    steps = np.diff(y, axis=1)
    return t_ratios(steps[:, 1:], y[:, 1:-1], steps[:, :-1], constant=test == "adf")


def critical_values(sizes: DataFrame) -> DataFrame:
    """(test, n, critical_1, critical_5, critical_10) for each distinct (test, n) of ``sizes``."""
    spark, sizes = sizes.sparkSession, sizes.select("test", F.col("n").cast("long").alias("n")).distinct()
    # lengths are bounded by the calendar, and only the short ones come here
    wanted = [(r.test, r.n) for r in sizes.where(F.col("n") < SMOOTH_FROM).collect()] + [(test, n) for test in ("adf", "eg") for n in LENGTHS]
    batches = [(test, n, seed) for test, n in sorted(wanted) for seed in range(BATCHES)]

    def run(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            found = [np.quantile(simulate(t, n, WALKS, s), list(LEVELS.values())) for t, n, s in part.itertuples(index=False)]
            yield part[["test", "n", "seed"]].assign(**dict(zip(LEVELS, np.reshape(found, (-1, len(LEVELS))).T)))

    tasks = spark.createDataFrame(batches, "test string, n long, seed int").repartition(min(len(batches), 200), "seed", "n", "test")
    simulated = tasks.mapInPandas(run, "test string, n long, seed int, " + ", ".join(f"{c} double" for c in LEVELS))
    # one row per batch; averaged in a fixed order, so that reruns agree to the last digit
    each = simulated.toPandas().sort_values(["test", "n", "seed"]).groupby(["test", "n"])[list(LEVELS)].mean()
    long = {}
    for column in LEVELS:
        value = F.lit(None).cast("double")
        for test in ("adf", "eg"):
            at = each.loc[test].loc[list(LENGTHS)]
            terms = np.polynomial.polynomial.polyfit(SMOOTH_FROM / at.index.to_numpy(float), at[column].to_numpy(), DEGREE)
            curve = sum((F.lit(float(c)) * F.pow(SMOOTH_FROM / F.col("n"), F.lit(i)) for i, c in enumerate(terms)), F.lit(0.0))
            value = F.when(F.col("test") == test, curve).otherwise(value)
        long[column] = value
    short = each.reset_index().query("n < @SMOOTH_FROM")
    short = spark.createDataFrame([tuple(r) for r in short.itertuples(index=False)], "test string, n long, " + ", ".join(f"{c} double" for c in LEVELS))
    return sizes.where(F.col("n") >= SMOOTH_FROM).withColumns(long).unionByName(sizes.join(short, ["test", "n"]))


def verdicts(statistics: DataFrame) -> DataFrame:
    """``statistics`` (symbol, test, n, statistic) with critical values and whether the 5 percent one is passed.

    ``rejected`` means that the series is stationary (adf), or tied to the other one (eg).
    """
    values = critical_values(statistics)
    return statistics.join(values, ["test", "n"]).select(
        "symbol", "test", "n", "statistic", *LEVELS, (F.col("statistic") < F.col("critical_5")).alias("rejected")
    )
