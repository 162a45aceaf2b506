"""Point-in-time joins of bitemporal releases onto a (symbol, date) spine.

Macro series have no symbol, so they are resolved per series on the calendar
and only then attached to symbols. Each reduced release (one per series and
publication day) is current from its publication day (the day after, when
strict) until the next release of the series. Expanding those intervals gives
a daily as-of table with at most one row per series and calendar day: its size
is set by the time span and the number of series, not by the number of symbols
or bars. Pivoted to one row per date it is small enough to broadcast to the
spine, which then needs no shuffle at all.

``mode='exact'`` reproduces the join-then-fill behaviour: a release is matched
only on a spine date equal to its publication day and carried forward over the
symbol's own trading days, so releases on other days are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.names import series_suffix, unique_mapping
from marketframe.operators.long_series import carry_forward
from marketframe.operators.sizing import checked_broadcast
from marketframe.operators.windows import KEYS, TIME, forward_fill


def macro_column_names(series: Sequence[str]) -> list[tuple[str, str, str]]:
    """``(series_id, date_<s>, value_<s>)`` per series, refusing suffix collisions."""
    mapping = unique_mapping(series, series_suffix)
    return [(s, f"date_{mapping[s]}", f"value_{mapping[s]}") for s in series]


def bounded_by_calendar(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """A table with at most one row per calendar date, broadcast after a size check.

    Such a table is bounded by the time span, not by the data size (about 366
    rows per year), so it normally fits; :func:`checked_broadcast` measures it
    and falls back to Spark's join selection when it does not.
    """
    return checked_broadcast(df, max_bytes)


def _last_release_day(reduced: DataFrame) -> Column:
    return reduced.select(F.max("release_date")).scalar()


def asof_daily(reduced: DataFrame, strict: bool = False) -> DataFrame:
    """Daily as-of table ``(series_id, date, obs_date, release_date, value)``.

    ``reduced`` holds one release per (series_id, release_date). Each release is
    current from its release_date (strict: the next day) up to the day before
    the series' next release, the last one up to the latest release day of all
    series (strict: one day later). ``obs_date`` and ``release_date`` are the
    current release's; ``value`` is the latest non-null value published so far.
    Dates after the covered range take the last row: see :func:`asof_lookup_date`.
    """
    w = Window.partitionBy("series_id").orderBy("release_date")
    shift = 1 if strict else 0
    end_all = F.date_add(_last_release_day(reduced), shift)
    start = F.date_add("release_date", shift)
    end = F.coalesce(F.date_add(F.lead("release_date").over(w), shift - 1), end_all)
    return (
        reduced.select(
            "series_id",
            "obs_date",
            "release_date",
            F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("value"),
            start.alias("_start"),
            end.alias("_end"),
        )
        .where(F.col("_start") <= F.col("_end"))
        .select(
            "series_id",
            F.explode(F.sequence("_start", "_end")).alias("date"),
            "obs_date",
            "release_date",
            "value",
        )
    )


def asof_lookup_date(date: Column, reduced: DataFrame, strict: bool = False) -> Column:
    """The date to look up in :func:`asof_daily`: later dates see the final state."""
    return F.least(date, F.date_add(_last_release_day(reduced), 1 if strict else 0))


def _widen(long: DataFrame, key: str, series: Sequence[str]) -> DataFrame:
    """One row per ``key`` with ``date_<s>``, ``value_<s>`` for each series.

    A pivot with an explicit value list, written as conditional aggregates so
    the output names follow the suffix rule. Each (series, key) has one row.
    """
    aggs = []
    for s, dcol, vcol in macro_column_names(series):
        hit = F.col("series_id") == F.lit(s)
        aggs.append(F.max(F.when(hit, F.col("obs_date"))).alias(dcol))
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(vcol))
    return long.groupBy(key).agg(*aggs)


def attach_macro(
    spine: DataFrame,
    reduced: DataFrame,
    series: Sequence[str],
    mode: str = "asof",
    strict: bool = False,
    keys: Sequence[str] = KEYS,
    time: str = TIME,
) -> DataFrame:
    """Add ``date_<s>`` and ``value_<s>`` for each series to every spine row.

    ``reduced``: releases reduced to one per (series_id, release_date), with
    obs_date and value. The spine's row count never changes.
    """
    series = list(series)
    reduced = reduced.where(F.col("series_id").isin(series))
    names = [c for _, d, v in macro_column_names(series) for c in (d, v)]
    if mode == "asof":
        wide = _widen(asof_daily(reduced, strict), "date", series).withColumnRenamed("date", "_macro_date")
        out = spine.withColumn("_macro_date", asof_lookup_date(F.col(time), reduced, strict)).join(
            bounded_by_calendar(wide), "_macro_date", "left"
        )
        return out.drop("_macro_date")
    if mode == "exact":
        if strict:
            raise ValueError("strict applies to mode='asof' only")
        wide = _widen(reduced, "release_date", series).withColumnRenamed("release_date", "_macro_date")
        out = spine.join(bounded_by_calendar(wide), spine[time] == wide["_macro_date"], "left").drop("_macro_date")
        return forward_fill(out, names, keys=keys, time=time)
    raise ValueError(f"unknown mode {mode!r}")


def macro_asof_long(reduced: DataFrame, days: DataFrame, time: str = TIME) -> DataFrame:
    """For every series and day in ``days``: the latest release published on or before it.

    Rows exist only where the series has a release by that day.
    """
    daily = asof_daily(reduced).withColumnRenamed("date", "_macro_date")
    d = days.select(time).distinct().withColumn("_macro_date", asof_lookup_date(F.col(time), reduced))
    return d.join(daily, "_macro_date").select("series_id", time, "obs_date", "release_date", "value")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    columns: Sequence[str],
    strict: bool = False,
    prefix: str = "",
    period: str | None = None,
) -> DataFrame:
    """For each left row, the right row with the greatest ``right_time`` <= ``left_time``.

    Both sides share a key ``by``. Implemented as a union of both sides and a
    window ordered by time in which right rows sort before left rows of the
    same time (after them when ``strict``); ``last(ignorenulls)`` of a struct
    carries the latest right row forward. Right rows are dropped afterwards, so
    the left row count never changes. A plain inequality join would compare
    every pair in a key; this sorts each key once. With ``period`` (such as
    ``month``) several tasks share a key with many rows, one for each period.
    """
    by = list(by)
    payload = F.struct(*[F.col(c) for c in columns])
    payload_type = right.select(payload.alias("p")).schema["p"].dataType
    rows_left = left.select("*", F.col(left_time).alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast(payload_type).alias("_p"))
    rows_right = right.select(
        *[F.col(k) for k in by],
        F.col(right_time).alias("_t"),
        F.lit(0 if not strict else 2).alias("_side"),
        payload.alias("_p"),
    )
    unioned = rows_left.unionByName(rows_right, allowMissingColumns=True)
    if period:
        carried = carry_forward(unioned, {"_p": F.col("_p")}, by, ["_t", "_side"], period)
    else:
        w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
        carried = unioned.withColumn("_p", F.last("_p", ignorenulls=True).over(w))
    carried = carried.where(F.col("_side") == 1)
    return carried.select(
        *[c for c in left.columns], *[F.col(f"_p.{c}").alias(prefix + c) for c in columns]
    )
