"""Carry the latest known value along series that are too long for one task.

A window over a series puts all its rows in one task. That suits daily bars; ticks or minute bars of one busy
symbol may be a third of a table. Here each series is cut into periods that are worked on side by side. What is known at
a period's end comes from an aggregate, one row per period, and enters the next ones as a row ahead of their own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, values: Mapping[str, Column], keys: Sequence[str], order: Sequence[str], period: str) -> DataFrame:
    """Add to each row, under the names in ``values``, the latest non-null value of each up to and including this row.

    The same as ``last(value, ignorenulls)`` over the series ``keys`` in the order ``order``, whose first column is a date or
    timestamp. ``period`` is a unit of ``date_trunc``, such as ``month``, that holds few enough rows of one series for a task.
    Rows without a time come first, as in a window.
    """
    names = {out: f"_value{i}" for i, out in enumerate(values)}
    rows = df.withColumns({names[out]: value for out, value in values.items()} | {"_period": F.date_trunc(period, order[0]), "_own": F.lit(True)})
    at_end = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in names.values()]
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    openings = rows.groupBy(*keys, "_period").agg(*at_end).select(
        *keys, "_period", F.lit(False).alias("_own"), *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in names.values()]
    )
    within = Window.partitionBy(*keys, "_period").orderBy("_own", *order).rowsBetween(Window.unboundedPreceding, 0)
    both = rows.unionByName(openings, allowMissingColumns=True)
    filled = both.withColumns({out: F.last(c, ignorenulls=True).over(within) for out, c in names.items()})
    return filled.where("_own").drop("_period", "_own", *names.values())
