"""Compare a series' values under different conditions: events, macro levels, periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.windows import TIME


def spread(col: str = "returns", name: str = "return") -> list[Column]:
    """Aggregates that describe a column: count, extremes, mean and sample variance (null below two values)."""
    return [
        F.count(col).alias("n"), F.min(col).alias(f"min_{name}"), F.max(col).alias(f"max_{name}"),
        F.avg(col).alias(f"mean_{name}"), F.var_samp(col).alias(f"var_{name}"),
    ]


def event_day_profile(returns: DataFrame, events: DataFrame, sectors: DataFrame) -> DataFrame:
    """Returns on a symbol's own event days, on those of others in its sector, and on all other days.

    ``events``: symbol, event_date; ``sectors``: symbol, sector. An event on a day that is
    not the symbol's own belongs to a competitor, so one row per sector and day
    suffices, and symbols are never paired with each other.
    """
    own = events.select("symbol", F.col("event_date").alias(TIME)).dropna().distinct()
    known = sectors.select("symbol", "sector").dropna()
    in_sector = own.join(known, "symbol").select("sector", TIME).distinct().withColumn("_near", F.lit(True))
    kind = F.when(F.col("_own"), "own").when(F.col("_near"), "competitor").otherwise("other")
    return (
        returns.where("returns is not null")
        .join(own.withColumn("_own", F.lit(True)), ["symbol", TIME], "left")
        .join(known, "symbol", "left")
        .join(in_sector, ["sector", TIME], "left")
        .groupBy("symbol", kind.alias("day_type"))
        .agg(*spread())
    )


def bucket_profile(rows: DataFrame, groups: int = 4) -> DataFrame:
    """Returns per symbol within even groups of an indicator, which are common to all symbols.

    ``rows``: series_id, value, symbol, returns. Rows are counted per distinct value
    first, so the ordered window sees an indicator's published values, not all rows.
    """
    rows = rows.dropna(subset=["value", "returns"])
    part = Window.partitionBy("series_id")
    up_to = F.sum("_rows").over(part.orderBy("value"))
    limits = Window.partitionBy("series_id", "bucket")
    buckets = (
        rows.groupBy("series_id", "value")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("series_id", "value", F.ceil(groups * up_to / F.sum("_rows").over(part)).cast("int").alias("bucket"))
        .withColumns({"lower": F.min("value").over(limits), "upper": F.max("value").over(limits)})
    )
    return rows.join(buckets, ["series_id", "value"]).groupBy("series_id", "bucket", "symbol", "lower", "upper").agg(*spread()).select(
        "series_id", "bucket", "symbol", "lower", "upper", "n", "min_return", "max_return", "mean_return", "var_return"
    )


def drift(rows: DataFrame, cols: Sequence[str], split: str = "split") -> DataFrame:
    """How far each column's distribution moved from train to test rows of a symbol.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic, ``mean_shift`` the
    change of the mean in standard deviations of the train values. All columns
    share one shuffle; a window holds one symbol's values of one column.
    """
    long = rows.where(F.col(split).isin("train", "test")).select(
        "symbol", split, *[F.col(c).cast("double").alias(c) for c in cols]
    ).unpivot(["symbol", split], list(cols), "column", "_x")
    part = Window.partitionBy("symbol", "column")
    value = {s: F.when(F.col(split) == s, F.col("_x")) for s in ("train", "test")}
    share = {s: F.try_divide(F.count(v).over(part.orderBy("_x")), F.count(v).over(part)) for s, v in value.items()}
    placed = long.withColumn("_apart", F.abs(share["train"] - share["test"]))
    train, test = value["train"], value["test"]
    shift = F.when(F.min(train) < F.max(train), (F.avg(test) - F.avg(train)) / F.nullif(F.stddev_samp(train), F.lit(0.0)))
    return placed.groupBy("symbol", "column").agg(
        F.count(train).alias("n_train"), F.count(test).alias("n_test"), F.max("_apart").alias("distance"), shift.alias("mean_shift")
    )
