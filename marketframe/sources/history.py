"""Every version of each bar, with the time from which and until which it was the current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.schemas import BAR_VALUE_COLUMNS
from marketframe.sources.bars import daily_winners, nan_to_null


def bar_versions(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """(symbol, date, version, valid_from, valid_to, bar values) from all deliveries.

    A delivery that changes nothing opens no version. Deliveries with the same ``fetched_at``
    count as one, and ``valid_to`` is null for the current version.
    """
    fetched = daily_winners(raw.withColumn("_fetch", F.col("fetched_at")), instruments, extra_keys=("_fetch",))
    value = F.struct(*[nan_to_null(c) if c in ("dividends", "stock_splits") else F.col(c) for c in BAR_VALUE_COLUMNS])
    order = Window.partitionBy("symbol", "date").orderBy("valid_from")
    bars = fetched.select("symbol", "date", F.col("fetched_at").alias("valid_from"), value.alias("bar"))
    opened = bars.withColumn("_before", F.lag("bar").over(order)).where(~F.col("_before").eqNullSafe(F.col("bar")))
    return opened.select(
        "symbol", "date", F.row_number().over(order).alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "bar.*"
    )


def bars_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The bars table as it was at ``moment``."""
    current = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(current).select("symbol", "date", *BAR_VALUE_COLUMNS)
