"""Chronological splits and per-series previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.windows import KEYS, TIME, series_window


def chronological_split(
    df: DataFrame,
    train: float = 0.7,
    val: float = 0.15,
    gap: int = 0,
    keys=KEYS,
    time=TIME,
    out: str = "split",
) -> DataFrame:
    """Label each series' rows 'train', 'val' or 'test' by time.

    With n rows, the first ``int(train * n)`` are train, the next
    ``int(val * n)`` val and all the rest test; the products are binary
    floating point and truncated (n = 90 gives 62, 13, 15). ``gap`` rows after
    train and after val are labelled 'gap' so that a label computed from the
    next row never crosses a boundary; the default keeps every row.
    """
    rn = F.row_number().over(series_window(keys, time))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    n_train = F.floor(n.cast("double") * F.lit(float(train)))
    n_val = F.floor(n.cast("double") * F.lit(float(val)))
    if gap == 0:
        label = F.when(rn <= n_train, "train").when(rn <= n_train + n_val, "val").otherwise("test")
    else:
        label = (
            F.when(rn <= n_train, "train")
            .when(rn <= n_train + gap, "gap")
            .when(rn <= n_train + gap + n_val, "val")
            .when(rn <= n_train + 2 * gap + n_val, "gap")
            .otherwise("test")
        )
    return df.withColumn(out, label)


def head_per_series(df: DataFrame, n: int = 95, keys=KEYS, time=TIME) -> DataFrame:
    """Each series' first ``n`` rows in time order.

    Spark plans ``row_number() <= n`` as a per-partition group limit, so each
    task keeps only ``n`` rows per series before the final window.
    """
    rn = F.row_number().over(series_window(keys, time))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")
