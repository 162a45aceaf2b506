"""Per-series window operators: returns, lags, fills and trailing statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.long_series import carry_forward

KEYS = ("symbol",)
TIME = "date"


def series_window(keys: Sequence[str] = KEYS, time: str = TIME) -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(time)


def trailing(n: int, keys: Sequence[str] = KEYS, time: str = TIME) -> WindowSpec:
    """This row and the ``n - 1`` rows before it (rows, not calendar days)."""
    return series_window(keys, time).rowsBetween(1 - n, 0)


def running(keys: Sequence[str] = KEYS, time: str = TIME) -> WindowSpec:
    """All rows of the series up to and including this one."""
    return series_window(keys, time).rowsBetween(Window.unboundedPreceding, 0)


def simple_return(price: str = "close", n: int = 1, keys=KEYS, time=TIME) -> Column:
    """``p[t] / p[t-n] - 1``; NULL on the first rows, for a NULL price or a zero divisor."""
    return F.try_divide(F.col(price), F.lag(price, n).over(series_window(keys, time))) - F.lit(1.0)


def forward_return(price: str = "close", n: int = 1, keys=KEYS, time=TIME) -> Column:
    """``p[t+n] / p[t] - 1`` stored on row t; NULL on the last rows."""
    return F.try_divide(F.lead(price, n).over(series_window(keys, time)), F.col(price)) - F.lit(1.0)


def log_return(price: str = "close", n: int = 1, keys=KEYS, time=TIME) -> Column:
    """``ln(p[t] / p[t-n])``; NULL when the ratio is missing or <= 0, never infinite."""
    ratio = F.try_divide(F.col(price), F.lag(price, n).over(series_window(keys, time)))
    return F.when(ratio > 0, F.ln(ratio))


def add_simple_returns(df: DataFrame, price="close", out="returns", keys=KEYS, time=TIME) -> DataFrame:
    return df.withColumn(out, simple_return(price, 1, keys, time))


def add_next_return_target(df: DataFrame, price="close", out="target", keys=KEYS, time=TIME) -> DataFrame:
    """Tomorrow's return on today's row. The last row stays NULL: it never borrows a label."""
    return df.withColumn(out, forward_return(price, 1, keys, time))


def add_log_returns(df: DataFrame, price="close", out="log_return", keys=KEYS, time=TIME) -> DataFrame:
    return df.withColumn(out, log_return(price, 1, keys, time))


def lag_columns(df: DataFrame, cols: Sequence[str], n: int = 1, keys=KEYS, time=TIME) -> DataFrame:
    """Replace each column by its value ``n`` rows earlier in the series.

    All lags share one window, so Spark evaluates them in one Window operator
    after one shuffle and sort.
    """
    w = series_window(keys, time)
    return df.withColumns({c: F.lag(c, n).over(w) for c in cols})


def forward_fill(df: DataFrame, cols: Sequence[str], suffix: str = "", keys=KEYS, time=TIME, period: str | None = None) -> DataFrame:
    """Carry each column's latest non-missing value forward, without limit.

    NaN counts as missing. Leading gaps stay NULL. With ``suffix`` the filled
    values go to new columns ``<col><suffix>``. With ``period`` (such as ``month``) long
    series are filled by several tasks, one for each period.
    """
    w = running(keys, time)
    values = {}
    for c in cols:
        dtype = dict(df.dtypes)[c]
        v = F.nanvl(F.col(c), F.lit(None).cast("double")) if dtype in ("double", "float") else F.col(c)
        values[c + suffix] = v
    if period:
        return carry_forward(df, values, keys, [time], period)
    return df.withColumns({out: F.last(v, ignorenulls=True).over(w) for out, v in values.items()})


def rolling_stats(df: DataFrame, col: str = "close", n: int = 20, keys=KEYS, time=TIME) -> DataFrame:
    """Trailing ``n``-row mean, sample variance, min and max; NULL until n rows exist."""
    w = trailing(n, keys, time)
    full = F.count(F.lit(1)).over(w) == n
    return df.withColumns(
        {
            "roll_mean": F.when(full, F.avg(col).over(w)),
            "roll_var": F.when(full, F.var_samp(col).over(w)),
            "roll_min": F.when(full, F.min(col).over(w)),
            "roll_max": F.when(full, F.max(col).over(w)),
        }
    )


def expanding_stats(df: DataFrame, col: str = "close", keys=KEYS, time=TIME) -> DataFrame:
    """Running mean since the first row, and the value relative to it."""
    mean = F.avg(col).over(running(keys, time))
    return df.withColumn("running_mean", mean).withColumn(
        "price_to_mean", F.try_divide(F.col(col), F.col("running_mean"))
    )


def impute_rolling(df: DataFrame, col: str = "volume", n: int = 5, out: str | None = None, keys=KEYS, time=TIME) -> DataFrame:
    """Fill a missing value with the mean of the non-null values among the ``n`` preceding rows.

    Known values never change; the result is NULL when all of those are NULL.
    """
    w = series_window(keys, time).rowsBetween(-n, -1)
    out = out or f"{col}_imputed"
    return df.withColumn(out, F.coalesce(F.col(col).cast("double"), F.avg(F.col(col).cast("double")).over(w)))


def stationarize(df: DataFrame, col: str = "close", keys=KEYS, time=TIME) -> DataFrame:
    """First difference, natural log and square root of a positive series."""
    w = series_window(keys, time)
    return df.withColumns(
        {
            f"diff_{col}": F.col(col) - F.lag(col).over(w),
            f"log_{col}": F.when(F.col(col) > 0, F.ln(col)),
            f"sqrt_{col}": F.when(F.col(col) >= 0, F.sqrt(col)),
        }
    )


def direction_label(returns: str = "returns") -> Column:
    """1 for a positive return, 0 otherwise, NULL for NULL."""
    r = F.col(returns)
    return F.when(r.isNull() | F.isnan(r), F.lit(None).cast("int")).when(r > 0, 1).otherwise(0)


def horizon_returns(df: DataFrame, price: str = "close", h: int = 5, keys=KEYS, time=TIME) -> DataFrame:
    """Cumulative log return over the last ``h`` rows and the ``h``-row forward target."""
    return df.withColumns(
        {
            "cum_log_return": log_return(price, h, keys, time),
            "target_h": forward_return(price, h, keys, time),
        }
    )


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Correlation from centred sums; NULL (never an error or NaN) for zero variance."""
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def trailing_correlations(y: np.ndarray, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, in how many of the last ``n`` both arrays have a value, and their correlation there (NaN if either is constant)."""
    both = ~np.isnan(y) & ~np.isnan(x)
    known = np.lib.stride_tricks.sliding_window_view(np.pad(both, (n - 1, 0)), n)
    count = known.sum(axis=1)

    def centred(values: np.ndarray) -> np.ndarray:
        # less the latest known value first, which leaves exact zeros of a constant
        latest = np.maximum.accumulate(np.where(both, np.arange(len(values)), 0))
        shifted = np.lib.stride_tricks.sliding_window_view(np.pad(np.where(both, values, 0), (n - 1, 0)), n) - np.where(both[latest], values[latest], 0)[:, None]
        shifted *= known
        return (shifted - (shifted.sum(axis=1) / np.maximum(count, 1))[:, None]) * known

    dy, dx = centred(y), centred(x)
    syy, sxx, sxy = (np.einsum("ij,ij->i", a, b) for a, b in ((dy, dy), (dx, dx), (dy, dx)))
    varies = (sxx > 0) & (syy > 0)
    return count, np.where(varies, sxy / np.sqrt(np.where(varies, sxx * syy, 1)), np.nan)


def rolling_correlation(df: DataFrame, y: str, x: str, n: int = 60, keys=KEYS, time=TIME) -> DataFrame:
    """Trailing ``n``-row Pearson correlation over the rows where both values exist.

    Each series, at most one row a day, is one group whose windows are computed together; a window
    function would go through all ``n`` rows again for every row.
    """

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(time, kind="stable")
        count, found = trailing_correlations(rows[y].to_numpy(float), rows[x].to_numpy(float), n)
        return rows.assign(**{"n_pairs": count, f"corr_{n}": found})

    schema = T.StructType([*df.schema.fields, T.StructField("n_pairs", T.IntegerType()), T.StructField(f"corr_{n}", T.DoubleType())])
    return df.groupBy(*keys).applyInPandas(correlate, schema)
