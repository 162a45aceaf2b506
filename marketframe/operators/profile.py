"""Per-series profiles: summaries, histograms, moments, correlations, autocorrelation.

All are grouped aggregates keyed by the series (and column or bin), computed
with Spark's built-in aggregates; none collects a series to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.windows import KEYS, TIME, pearson, series_window

QUARTILES = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, cols: Sequence[str], keys=KEYS) -> DataFrame:
    """Unpivot numeric columns to ``(keys..., column, value double)``."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(keys), list(cols), "column", "value"
    )


def describe(df: DataFrame, cols: Sequence[str], keys=KEYS, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column per series.

    Exact quartiles interpolate linearly between order statistics at
    ``p * (count - 1)``; each exact group holds one series' values of one
    column. ``approx=True`` uses ``percentile_approx`` (rank error about
    ``count / accuracy``) for groups too large to hold in one task. All
    columns are summarised in one aggregate per series, and only the small
    result is turned into one row per column.
    """
    aggs, entries = [], []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        q = F.percentile_approx(v, list(QUARTILES), accuracy) if approx else F.percentile(v, list(QUARTILES))
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), q.alias(f"q{i}"), F.max(v).alias(f"hi{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("q75"), F.col(f"hi{i}").alias("max"),
            )
        )
    return df.groupBy(*keys).agg(*aggs).select(*keys, F.inline(F.array(*entries)))


def grouped_profile(df: DataFrame, col: str = "returns", name: str = "return", keys=KEYS, time=TIME) -> DataFrame:
    """Spread and level of a column per series and calendar month of the date."""
    v = F.col(col)
    return df.groupBy(*keys, F.year(time).alias("year"), F.month(time).alias("month")).agg(
        F.count(v).alias("n"),
        F.min(v).alias(f"min_{name}"),
        F.max(v).alias(f"max_{name}"),
        F.avg(v).alias(f"mean_{name}"),
        F.var_samp(v).alias(f"var_{name}"),
    )


def histogram(df: DataFrame, col: str = "returns", bins: int = 20, keys=KEYS) -> DataFrame:
    """Equal-width bins between each series' min and max; empty bins count 0.

    Bin of x: ``min(bins, 1 + floor((x - lo) / w))`` with ``w = (hi - lo) / bins``,
    so the maximum falls in the last bin; a constant series puts everything in
    bin 1. All bin counts come from one aggregate per series, then one explode.
    """
    vals = df.where(F.col(col).isNotNull()).select(*keys, F.col(col).alias("x"))
    part = Window.partitionBy(*keys)
    lo, hi = F.min("x").over(part), F.max("x").over(part)
    binned = vals.withColumns({"lo": lo, "hi": hi}).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.lit(1) + F.floor((F.col("x") - F.col("lo")) / F.col("w"))).cast("int"))
    )
    binned = binned.withColumn("bin", b)
    counts = binned.groupBy(*keys).agg(
        F.first("lo").alias("lo"),
        F.first("w").alias("w"),
        F.array(*[F.count(F.when(F.col("bin") == i, 1)) for i in range(1, bins + 1)]).alias("_c"),
    )
    exploded = counts.select(*keys, "lo", "w", F.posexplode("_c").alias("_i", "count"))
    return exploded.select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("bin"),
        (F.col("lo") + F.col("_i") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("_i") + 1) * F.col("w")).alias("upper"),
        F.col("count").cast("long").alias("count"),
    )


def histogram_by_group(df: DataFrame, col: str, by: str, groups: int = 4, bins: int = 20, keys=KEYS) -> DataFrame:
    """Histogram of ``col`` within even groups of a second, possibly skewed variable.

    A row's group is the smallest whole number of at least ``groups`` times the
    share of rows whose ``by`` is no larger, so equal values stay together. All groups
    use the limits of the series' whole histogram.
    """
    limits = histogram(df, col, bins, keys).drop("count")
    edges = limits.where("bin = 1").select(*keys, F.col("lower").alias("_lo"), (F.col("upper") - F.col("lower")).alias("_w"))
    part = Window.partitionBy(*keys)
    up_to = F.count(F.lit(1)).over(part.orderBy(by).rangeBetween(Window.unboundedPreceding, 0))
    rows = df.where(F.col(col).isNotNull() & F.col(by).isNotNull()).select(
        *keys, F.col(col).alias("_x"), F.ceil(groups * up_to / F.count(F.lit(1)).over(part)).cast("int").alias(f"{by}_group")
    )
    place = F.when(F.col("_w") == 0, 1).otherwise(
        F.least(F.lit(bins), (1 + F.floor(F.try_divide(F.col("_x") - F.col("_lo"), "_w"))).cast("int"))
    )
    counts = rows.join(edges, list(keys)).withColumn("bin", place).groupBy(*keys, f"{by}_group").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("bin") == i).alias(f"_{i}") for i in range(1, bins + 1)]
    )
    each = counts.select(*keys, f"{by}_group", "_n", F.posexplode(F.array(*[f"_{i}" for i in range(1, bins + 1)])).alias("bin", "count"))
    return each.withColumn("bin", F.col("bin") + 1).join(limits, [*keys, "bin"]).select(
        *keys, f"{by}_group", "bin", "lower", "upper", "count", (F.col("count") / F.col("_n")).alias("share")
    )


def quantile_histogram(df: DataFrame, col: str = "returns", bins: int = 10, keys=KEYS, time=TIME) -> DataFrame:
    """Equal-count bins: values ordered (ties by time) are cut by ``ntile``,
    larger groups first; a bin with no values has no row."""
    vals = df.where(F.col(col).isNotNull())
    nt = F.ntile(bins).over(Window.partitionBy(*keys).orderBy(col, time))
    return (
        vals.withColumn("bin", nt)
        .groupBy(*keys, "bin")
        .agg(F.min(col).alias("lower"), F.max(col).alias("upper"), F.count(F.lit(1)).alias("count"))
    )


def distribution_shape(df: DataFrame, col: str = "returns", keys=KEYS) -> DataFrame:
    """Skewness, excess kurtosis (population moments) and Jarque-Bera per series."""
    v = F.col(col)
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"), F.var_pop(v).alias("_m2"), F.skewness(v).alias("_s"), F.kurtosis(v).alias("_k")
    )
    ok = (F.col("n") >= 3) & (F.col("_m2") > 0)
    return agg.select(
        *keys,
        "n",
        F.when(ok, F.col("_s")).alias("skewness"),
        F.when(ok, F.col("_k")).alias("excess_kurtosis"),
        F.when(ok, F.col("n") / F.lit(6.0) * (F.col("_s") ** 2 + F.col("_k") ** 2 / F.lit(4.0))).alias("jarque_bera"),
    )


def approx_quantiles(df: DataFrame, col: str = "returns", probs=(0.01, 0.05, 0.5, 0.95, 0.99), keys=KEYS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per series (rank error about n / accuracy) with exact n."""
    v = F.col(col)
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("_q")
    )
    return agg.select(
        *keys, F.posexplode("_q").alias("_i", "value"), "n"
    ).select(*keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "n", "value")


def correlation_matrix(df: DataFrame, cols: Sequence[str], keys=KEYS) -> DataFrame:
    """Pairwise-complete Pearson correlation for each ordered pair (a before b), long form.

    Each row is turned into one (pair, x, y) entry per column pair, and one
    aggregate per (series, pair) takes ``regr_count``, ``regr_sxx``,
    ``regr_syy`` and ``regr_sxy``; a pair with NULL on either side is skipped,
    which is the pairwise-complete rule. The entries exist only inside the map
    stage: the partial aggregate leaves one small buffer per series and pair
    before the shuffle, and four small aggregates compile to tight code where
    one aggregate with a hundred would not. Zero variance or fewer than two
    pairs give NULL.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("_x"), F.col(b).cast("double").alias("_y"))
            for a, b in pairs
        ]
    )
    x, y = F.col("_x"), F.col("_y")
    stats = df.select(*keys, F.inline(entries)).groupBy(*keys, "col_a", "col_b").agg(
        F.regr_count(y, x).alias("n"), F.regr_sxy(y, x).alias("_sxy"), F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy")
    )
    return stats.select(
        *keys, "col_a", "col_b", "n",
        F.when(F.col("n") >= 2, pearson(F.col("_sxy"), F.col("_sxx"), F.col("_syy"))).alias("corr"),
    )


def autocorrelation(df: DataFrame, col: str = "returns", max_lag: int = 20, keys=KEYS, time=TIME) -> DataFrame:
    """Sample autocorrelation of each series' non-null values for lags 1..max_lag.

    Lags run over the non-null values in time order. One window pass adds the
    demeaned value and its lags (all lags share one sort), one aggregate sums
    the products. ``band`` is the 95 percent band ``1.96 / sqrt(n)``.
    """
    vals = df.where(F.col(col).isNotNull()).select(*keys, time, F.col(col).alias("x"))
    d = F.col("x") - F.avg("x").over(Window.partitionBy(*keys))
    demeaned = vals.withColumn("d", d)
    w = series_window(keys, time)
    lagged = demeaned.select(*keys, "d", *[F.lag("d", k).over(w).alias(f"l{k}") for k in range(1, max_lag + 1)])
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("d") * F.col("d")).alias("den"),
        *[F.sum(F.col("d") * F.col(f"l{k}")).alias(f"s{k}") for k in range(1, max_lag + 1)],
    )
    entries = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("num")) for k in range(1, max_lag + 1)])
    out = sums.select(*keys, "n", "den", F.inline(entries)).where(F.col("lag") < F.col("n"))
    return out.select(
        *keys,
        "lag",
        "n",
        F.when(F.col("den") != 0, F.try_divide(F.coalesce("num", F.lit(0.0)), F.col("den"))).alias("acf"),
        (F.lit(1.96) / F.sqrt(F.col("n"))).alias("band"),
    )


def _durbin_levinson(pdf: pd.DataFrame, key_names: list[str], max_lag: int) -> pd.DataFrame:
    pdf = pdf.sort_values("lag")
    r = dict(zip(pdf["lag"].astype(int), pdf["acf"]))
    rows = []
    phi_prev: list[float] = []
    broken = False
    for k in range(1, max_lag + 1):
        if k not in r:
            break
        value = None
        if not broken:
            rk = r[k]
            if rk is None or pd.isna(rk) or any(pd.isna(r[j]) for j in range(1, k)):
                broken = True
            elif k == 1:
                value, phi_prev = float(rk), [float(rk)]
            else:
                num = rk - sum(phi_prev[j - 1] * r[k - j] for j in range(1, k))
                den = 1.0 - sum(phi_prev[j - 1] * r[j] for j in range(1, k))
                if den == 0:
                    broken = True
                else:
                    value = num / den
                    phi_prev = [phi_prev[j - 1] - value * phi_prev[k - j - 1] for j in range(1, k)] + [value]
        rows.append({**{n: pdf[n].iloc[0] for n in key_names}, "lag": k, "pacf": value})
    return pd.DataFrame(rows, columns=[*key_names, "lag", "pacf"])


def partial_autocorrelation(acf: DataFrame, max_lag: int = 10, keys=KEYS) -> DataFrame:
    """Durbin-Levinson partial autocorrelation from each series' acf rows.

    Each group is one series' ``max_lag`` autocorrelations, so the grouped
    pandas step handles a handful of numbers per series.
    """
    keys = list(keys)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in acf.schema.fields if f.name in keys] + ["lag int", "pacf double"])
    small = acf.where(F.col("lag") <= max_lag).select(*keys, "lag", "acf")
    return small.groupBy(*keys).applyInPandas(lambda p: _durbin_levinson(p, keys, max_lag), schema)
