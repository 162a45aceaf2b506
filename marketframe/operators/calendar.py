"""Calendar operators: downsampling and regular business-day calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.sizing import checked_broadcast
from marketframe.operators.windows import KEYS, TIME

ALL_DAYS_EXCHANGES = ("CRY",)


def resample(bars: DataFrame, unit: str = "week", keys=KEYS, time=TIME) -> DataFrame:
    """Downsample daily bars to ``unit`` ('week' starts Monday, 'month') per series.

    open is the earliest bar's open, close the latest bar's close; high and low
    are extremes; volume sums the non-null volumes (NULL when all are NULL).
    ``min_by``/``max_by`` with a date ordering keep this a hash aggregate.
    """
    start = F.to_date(F.date_trunc(unit, F.col(time).cast("timestamp_ntz")))
    return bars.groupBy(*keys, start.alias("period_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min_by("open", time).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time).alias("close"),
        F.sum("volume").alias("volume"),
    )


def business_days(extent: DataFrame, instruments: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each series' calendar from ``first_date`` to ``last_date``.

    Every day for all-days exchanges (crypto); otherwise Monday to Friday minus
    the exchange's holidays. Symbols without an instruments row get Monday to
    Friday. ``holidays`` is a small fixed table, broadcast after a size check.
    """
    ex = extent.join(instruments.select("symbol", "exchange"), "symbol", "left")
    days = ex.select(
        "symbol", "exchange", F.explode(F.sequence("first_date", "last_date")).alias(TIME)
    )
    every_day = F.col("exchange").isin(list(ALL_DAYS_EXCHANGES))
    days = days.where(every_day | (F.weekday(TIME) < 5))
    hol = holidays.where(~F.col("exchange").isin(list(ALL_DAYS_EXCHANGES)))
    hol = hol.select("exchange", F.col("holiday_date").alias(TIME)).distinct()
    days = days.join(checked_broadcast(hol), ["exchange", TIME], "left_anti")
    return days.select("symbol", TIME)


def regularize(bars: DataFrame, instruments: DataFrame, holidays: DataFrame, cols=("close", "volume")) -> DataFrame:
    """Put every series on its exchange calendar, filling closed or missing days.

    Bar dates outside the calendar are kept. A filled day takes the values of
    the latest earlier bar (as one row, so a NULL volume stays NULL). Bars and
    calendar days are unioned and resolved in one window per series: no join
    between them, and no second shuffle.
    """
    cols = list(cols)
    extent = bars.groupBy("symbol").agg(F.min(TIME).alias("first_date"), F.max(TIME).alias("last_date"))
    cal = business_days(extent, instruments, holidays)
    bar_type = bars.select(F.struct(*cols).alias("b")).schema["b"].dataType
    u = bars.select("symbol", TIME, F.struct(*cols).alias("_bar"), F.lit(True).alias("_has")).unionByName(
        cal.select("symbol", TIME, F.lit(None).cast(bar_type).alias("_bar"), F.lit(False).alias("_has"))
    )
    w = Window.partitionBy("symbol").orderBy(TIME, "_has")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumns(
        {
            "_dup": (F.lead(TIME).over(w) == F.col(TIME)) & ~F.col("_has"),
            "_carried": F.last("_bar", ignorenulls=True).over(run),
        }
    )
    return u.where(~F.col("_dup")).select(
        "symbol", TIME, (~F.col("_has")).alias("is_filled"), *[F.col(f"_carried.{c}").alias(c) for c in cols]
    )


def next_trading_day(df: DataFrame, instruments: DataFrame, holidays: DataFrame, date: str, out: str) -> DataFrame:
    """Add the first day after ``date`` on which each symbol's exchange trades.

    Days count as in :func:`business_days`. The search spans as many weeks as the exchange's
    holidays could close, so it always ends at a trading day.
    """
    closed = holidays.where("exchange is not null and holiday_date is not null").groupBy("exchange").agg(F.collect_set("holiday_date").alias("_closed"))
    known = df.join(instruments.select("symbol", "exchange"), "symbol", "left").join(closed, "exchange", "left")
    every_day = F.coalesce(F.col("exchange").isin(list(ALL_DAYS_EXCHANGES)), F.lit(False))
    shut = F.coalesce("_closed", F.array().cast("array<date>"))
    weeks = F.floor(F.size(shut) / 5) + 2
    days = F.sequence(F.date_add(date, 1), F.date_add(date, (7 * weeks).cast("int")))
    open_days = F.filter(days, lambda d: (F.weekday(d) < 5) & ~F.array_contains(shut, d))
    return known.select(*df.columns, F.when(every_day, F.date_add(date, 1)).otherwise(F.get(open_days, F.lit(0))).alias(out))


def previous_weekday(d):
    """The weekday before a date: Friday for a Monday."""
    return F.when(F.weekday(d) == 0, F.date_sub(d, 3)).otherwise(F.date_sub(d, 1))


def holiday_effects(returns: DataFrame, instruments: DataFrame, holidays: DataFrame, col: str = "returns") -> DataFrame:
    """Return statistics per exchange on days after a holiday and on other days.

    A row is "after a holiday" when the weekday before its date is a holiday
    of the symbol's exchange. Symbols without an exchange are left out. Both
    joins are against small tables (instruments by symbol, holidays measured
    and broadcast), so the returns are read once and aggregated per exchange.
    """
    hol = checked_broadcast(
        holidays.select("exchange", F.col("holiday_date").alias("_prev")).distinct().withColumn("_hit", F.lit(True))
    )
    rows = returns.join(instruments.select("symbol", "exchange"), "symbol").where(F.col("exchange").isNotNull())
    flagged = rows.withColumn("_prev", previous_weekday(F.col(TIME))).join(hol, ["exchange", "_prev"], "left")
    v = F.col(col)
    return flagged.groupBy("exchange", F.coalesce("_hit", F.lit(False)).alias("after_holiday")).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean_return"), F.stddev_samp(v).alias("std_return")
    )


def seasonally_adjust(values: DataFrame, keys=("series_id",)) -> DataFrame:
    """Take the yearly pattern out of monthly and quarterly series.

    ``values``: the keys, frequency ('M' or 'Q'), period (its first day), value; one row per period. ``trend`` is the centred mean over a
    year, with half weight on its two ends, and null where a period is missing. ``seasonal`` is the mean distance from it for the month or quarter,
    less the mean of all of them; a series that lacks one has none.
    """
    keys = list(keys)
    year = F.when(F.col("frequency") == "M", 12).otherwise(4)
    number = F.year("period") * year + F.floor((F.month("period") - 1) * year / 12)
    rows = values.select(*keys, "frequency", "period", "value", number.cast("long").alias("_n"), year.alias("_m"))
    # the frame holds a year of months; quarters use its inner part
    order = Window.partitionBy(*keys, "frequency").orderBy("_n")

    def centred(half: int) -> Column:
        frame = order.rangeBetween(-half, half)
        total = F.sum("value").over(frame) - (F.first("value").over(frame) + F.last("value").over(frame)) / 2
        return F.when(F.count("value").over(frame) == 2 * half + 1, total / (2 * half))

    rows = rows.withColumn("trend", F.when(F.col("_m") == 12, centred(6)).otherwise(centred(2))).withColumn("_season", F.col("_n") % F.col("_m"))
    seasons = rows.groupBy(*keys, "frequency", "_m", "_season").agg(F.avg(F.col("value") - F.col("trend")).alias("_mean"))
    whole = Window.partitionBy(*keys, "frequency")
    pattern = seasons.withColumn("seasonal", F.when(F.count("_mean").over(whole) == F.col("_m"), F.col("_mean") - F.avg("_mean").over(whole)))
    return rows.join(pattern.select(*keys, "frequency", "_season", "seasonal"), [*keys, "frequency", "_season"]).select(
        *keys, "period", "value", "trend", "seasonal", (F.col("value") - F.col("seasonal")).alias("adjusted")
    )
