"""Company events, filed reports and revised series as known on each date."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.asof import asof_join, bounded_by_calendar
from marketframe.operators.windows import TIME


def clean_kind(col: str = "kind"):
    """Event kind trimmed and case-folded (vendors send 'EARNINGS', 'split ')."""
    return F.lower(F.trim(F.col(col)))


def event_distance(spine: DataFrame, events: DataFrame, kinds: Sequence[str] = ("earnings", "dividend")) -> DataFrame:
    """Days since the last and until the next event of each kind, per spine row.

    ``events``: symbol, event_date, kind (clean), announced_date. "Since" looks
    back at every past event; "until" counts only events already announced on
    the row's date. The backward side is a union-and-window as-of per symbol.
    The forward side expands each event over the days from its announcement to
    its date (work proportional to announcement lead times) and takes the
    earliest event per day, then joins on (symbol, date). The as-of output
    keeps exactly the spine's rows, so it serves as the spine of that join.
    """
    kinds = list(kinds)
    ev = events.select("symbol", "event_date", "kind", "announced_date").distinct()
    marks = ev.select(
        "symbol",
        F.col("event_date").alias(TIME),
        F.lit(0).alias("_side"),
        *[F.when(F.col("kind") == k, F.col("event_date")).alias(f"_last_{k}") for k in kinds],
    )
    rows = spine.select("symbol", TIME, F.lit(1).alias("_side"), *[F.lit(None).cast("date").alias(f"_last_{k}") for k in kinds])
    w = Window.partitionBy("symbol").orderBy(TIME, "_side").rowsBetween(Window.unboundedPreceding, 0)
    since = (
        rows.unionByName(marks)
        .select("symbol", TIME, "_side", *[F.last(f"_last_{k}", ignorenulls=True).over(w).alias(f"_last_{k}") for k in kinds])
        .where(F.col("_side") == 1)
        .drop("_side")
    )
    ahead = ev.where(F.col("announced_date") <= F.col("event_date")).select(
        "symbol", "kind", "event_date", F.explode(F.sequence("announced_date", "event_date")).alias(TIME)
    )
    upcoming = ahead.groupBy("symbol", TIME).agg(
        *[F.min(F.when(F.col("kind") == k, F.col("event_date"))).alias(f"_next_{k}") for k in kinds]
    )
    out = since.join(upcoming, ["symbol", TIME], "left")
    cols = []
    for k in kinds:
        cols.append(F.datediff(F.col(TIME), F.col(f"_last_{k}")).alias(f"days_since_{k}"))
        cols.append(F.datediff(F.col(f"_next_{k}"), F.col(TIME)).alias(f"days_until_{k}"))
    return out.select("symbol", TIME, *cols)


def _missing_to_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _snapshots(pdf: pd.DataFrame, keys, period, known, order, values, depth) -> pd.DataFrame:
    pdf = pdf.sort_values([known, *order], kind="mergesort")
    periods, days = pdf[period].tolist(), pdf[known].tolist()
    cols = [pdf[v].tolist() for v in values]
    key_values = {k: pdf[k].iloc[0] for k in keys}
    latest: dict = {}
    out = {k: [] for k in [*keys, "known_date", "periods", *values]}
    for i in range(len(periods)):
        latest[periods[i]] = tuple(_missing_to_none(c[i]) for c in cols)
        if i + 1 < len(periods) and days[i + 1] == days[i]:
            continue
        top = heapq.nlargest(depth, latest)
        for k in keys:
            out[k].append(key_values[k])
        out["known_date"].append(days[i])
        out["periods"].append(top)
        for j, v in enumerate(values):
            out[v].append([latest[p][j] for p in top])
    return pd.DataFrame(out)


def vintage_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    known: str,
    values: Sequence[str],
    depth: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """What was known after each knowledge day: the ``depth`` latest periods and their values.

    Every row is a version of ``period``'s values that became known on
    ``known`` (a date); a later version of a period replaces the earlier one
    (ties broken by ``order``). For each key and knowledge day the output holds
    the latest ``depth`` periods, newest first, as arrays. Each group is one
    key's filings or vintages, processed in knowledge order by pandas.
    """
    keys, values = list(keys), list(values)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join(
        [f"`{k}` {fields[k]}" for k in keys]
        + ["known_date date", f"periods array<{fields[period]}>"]
        + [f"`{v}` array<{fields[v]}>" for v in values]
    )
    small = df.select(*keys, period, known, *order, *values)
    return small.groupBy(*keys).applyInPandas(
        lambda p: _snapshots(p, keys, period, known, list(order), values, depth), schema
    )


def attach_fundamentals(spine: DataFrame, reports: DataFrame) -> DataFrame:
    """Trailing EPS, P/E, P/E against the market, cash and rating as known on each date.

    ``spine``: symbol, date, close. ``reports``: symbol, period_end, filed_date
    (in the symbol's zone), report_id, eps, cash, rating. A report counts from
    its filing day; a restatement replaces the earlier filing of its period.
    eps_ttm sums the four latest known periods (NULL if fewer or any NULL);
    cash and rating come from the latest known period. The market P/E is a
    window over each date's rows (one shuffle by date; a date holds one row
    per reporting symbol).
    """
    snaps = vintage_snapshots(reports, ["symbol"], "period_end", "filed_date", ["eps", "cash", "rating"], 4, ["filed_at", "report_id"])
    eps = F.col("eps")
    ttm = F.when((F.size(eps) == 4) & F.forall(eps, lambda e: e.isNotNull()), F.aggregate(eps, F.lit(0.0), lambda a, e: a + e))
    state = snaps.select(
        "symbol", "known_date", ttm.alias("eps_ttm"), F.element_at("cash", 1).alias("cash"), F.element_at("rating", 1).alias("rating")
    )
    known = asof_join(spine, state, ["symbol"], TIME, "known_date", ["eps_ttm", "cash", "rating"])
    known = known.withColumn("pe_ttm", F.when(F.col("eps_ttm") > 0, F.try_divide(F.col("close"), F.col("eps_ttm"))))
    out = known.withColumn("_pe_market", F.avg("pe_ttm").over(Window.partitionBy(TIME)))
    return out.select(
        "symbol", TIME, "eps_ttm", "pe_ttm", F.try_divide(F.col("pe_ttm"), F.col("_pe_market")).alias("pe_relative"), "cash", "rating"
    )


def two_successive_falls(snapshots: DataFrame, value: str = "value") -> DataFrame:
    """1 when each of the three latest known periods is lower than the one before, else 0.

    NULL when fewer than three periods are known or any of the three is NULL.
    ``snapshots`` comes from :func:`vintage_snapshots` with depth 3 (newest first).
    """
    v = F.col(value)
    ok = (F.size(v) == 3) & F.forall(v, lambda e: e.isNotNull())
    falls = (F.element_at(v, 1) < F.element_at(v, 2)) & (F.element_at(v, 2) < F.element_at(v, 3))
    return snapshots.withColumn("recession", F.when(ok, falls.cast("int")))


def period_average(periods: DataFrame, prices: DataFrame, value: str = "close") -> DataFrame:
    """Count and mean of one price series over each (period_start, period_end] span.

    ``periods``: symbol, period_start, period_end; ``prices``: symbol, date,
    value for a single instrument (its window is keyed by that symbol). Running count and sum of the prices are laid out on a
    daily calendar (one row per day, broadcast), so each period needs two
    lookups instead of a scan of its days: work proportional to the number of
    periods, however many symbols share the instrument.
    """
    w = Window.partitionBy("symbol").orderBy(TIME)
    run = prices.select("symbol", TIME, F.col(value).alias("v")).withColumns(
        {
            "_n": F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_s": F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_next": F.lead(TIME).over(w),
        }
    )
    last_day = prices.select(F.max(TIME)).scalar()
    daily = run.select(
        F.explode(F.sequence(F.col(TIME), F.coalesce(F.date_sub("_next", 1), F.col(TIME)))).alias("_d"), "_n", "_s"
    )
    first_day = prices.select(F.min(TIME)).scalar()

    def lookup(df, col, prefix):
        d = F.least(F.col(col), last_day)
        df = df.withColumn("_d", d).join(bounded_by_calendar(daily), "_d", "left")
        before = F.col(col) < first_day
        return df.withColumns(
            {
                f"{prefix}_n": F.when(before, F.lit(0)).otherwise(F.col("_n")),
                f"{prefix}_s": F.when(before, F.lit(0.0)).otherwise(F.col("_s")),
            }
        ).drop("_d", "_n", "_s")

    p = periods.withColumn("_prev", F.date_sub("period_start", 1))
    p = lookup(lookup(p, "period_end", "_e"), "_prev", "_b")
    n = F.coalesce((F.col("_e_n") - F.col("_b_n")).cast("long"), F.lit(0))
    return p.select(
        "symbol", "period_end", "period_start", n.alias("n_days"),
        F.when(n > 0, (F.col("_e_s") - F.col("_b_s")) / n).alias("avg_close"),
    )
