"""Baseline and statistical forecasts per symbol, with intervals."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.regression import grouped_ols, ols2_solution, ols2_stats
from marketframe.operators.windows import KEYS, TIME, series_window


def mean_forecast(train: DataFrame, horizon: int = 100, col: str = "returns") -> DataFrame:
    """Each symbol's mean training value for the ``horizon`` calendar days after training."""
    per = train.groupBy("symbol").agg(F.avg(col).alias("mu"), F.max(TIME).alias("_last")).where(F.col("mu").isNotNull())
    days = F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))
    return per.select("symbol", F.explode(days).alias(TIME), F.col("mu").alias(col))


def conformal_intervals(rows: DataFrame, alpha: float = 0.1, col: str = "returns", split: str = "split") -> DataFrame:
    """Split-conformal intervals around the training mean, calibrated on val, for test rows.

    Scores are ``|y - mu|`` on val rows; q is the k-th smallest with
    ``k = ceil((n + 1)(1 - alpha))`` in exact rational arithmetic; q is NULL
    when k > n. Every step is a window over the symbol, so the rows are
    shuffled once.
    """
    one_minus = Fraction(1) - Fraction(str(alpha))
    num, den = one_minus.numerator, one_minus.denominator
    part = Window.partitionBy("symbol")
    y = F.col(col)
    r = rows.withColumn("_mu", F.avg(F.when(F.col(split) == "train", y)).over(part))
    r = r.withColumn("_score", F.when((F.col(split) == "val") & y.isNotNull(), F.abs(y - F.col("_mu"))))
    r = r.withColumns(
        {
            "_n": F.count("_score").over(part),
            "_rank": F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("_score").asc_nulls_last(), TIME)),
        }
    )
    k = ((F.col("_n") + 1) * F.lit(num) + F.lit(den - 1)).cast("long") / F.lit(den)
    r = r.withColumn("_k", F.floor(k))
    q = F.max(F.when((F.col("_rank") == F.col("_k")) & F.col("_score").isNotNull(), F.col("_score"))).over(part)
    r = r.withColumn("_q", F.when((F.col("_k") <= F.col("_n")) & F.col("_mu").isNotNull(), q))
    return r.where(F.col(split) == "test").select(
        "symbol", TIME,
        F.col("_mu").alias("prediction"),
        (F.col("_mu") - F.col("_q")).alias("lower"),
        (F.col("_mu") + F.col("_q")).alias("upper"),
        y.alias("actual"),
    )


def walk_forward_mean(rows: DataFrame, col: str = "returns", keys=KEYS, time=TIME) -> DataFrame:
    """Predict each row from the mean of all earlier rows of its series only."""
    w = series_window(keys, time).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("prediction", F.avg(col).over(w))


def ar2_forecast(closes: DataFrame, steps: int = 10, min_rows: int = 10, col: str = "close") -> DataFrame:
    """AR(2) with a constant on first differences, forecast ``steps`` ahead per symbol.

    Least squares of ``d(t)`` on 1, ``d(t-1)``, ``d(t-2)`` from centred sums;
    the recursion runs from the last two differences, forecast differences
    feeding later steps, and the close forecast adds them to the last close.
    The recursion folds over the steps in one column expression (no Python per row).
    """
    w = series_window()
    d = closes.select("symbol", TIME, col).withColumn("d", F.col(col) - F.lag(col).over(w))
    d = d.withColumns({"d1": F.lag("d").over(w), "d2": F.lag("d", 2).over(w)})
    stats = d.groupBy("symbol").agg(
        *ols2_stats("d", "d1", "d2"),
        F.max_by(col, TIME).alias("_last_close"),
        F.max_by("d", TIME).alias("_dT"),
        F.max_by("d1", TIME).alias("_dT1"),
    )
    fit = ols2_solution(stats, dof_loss=3).where((F.col("n") >= min_rows) & F.col("b1").isNotNull())
    c, p1, p2 = F.col("b0"), F.col("b1"), F.col("b2")
    start = F.struct(
        F.col("_dT").alias("d"), F.col("_dT1").alias("d1"), F.col("_last_close").alias("close"), F.array().cast("array<double>").alias("path")
    )

    def step(state: Column, _: Column) -> Column:
        change = c + p1 * state["d"] + p2 * state["d1"]
        close = state["close"] + change
        return F.struct(change.alias("d"), state["d"].alias("d1"), close.alias("close"), F.array_append(state["path"], close).alias("path"))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda state: state["path"])
    forecast = fit.select("symbol", c.alias("c"), p1.alias("phi1"), p2.alias("phi2"), F.posexplode(path).alias("pos", "close_forecast"))
    return forecast.select("symbol", (F.col("pos") + 1).alias("step"), "c", "phi1", "phi2", "close_forecast")


WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat")


def _seasonal_design(df: DataFrame, origin: str, holiday_flag: str) -> DataFrame:
    wd = F.weekday(TIME)
    cols = {f"_wd_{n}": (wd == i).cast("double") for i, n in enumerate(WEEKDAYS)}
    cols["_trend"] = F.datediff(F.col(TIME), F.col(origin)).cast("double") / F.lit(365.25)
    cols["_after_holiday"] = F.col(holiday_flag).cast("double")
    return df.withColumns(cols)


def seasonal_forecast(
    train: DataFrame,
    after_holiday,
    horizon: int = 100,
    quantiles: tuple[float, float] = (0.05, 0.95),
    col: str = "returns",
) -> DataFrame:
    """Trend + weekday + after-holiday regression per symbol, forecast ``horizon`` days.

    ``train``: symbol, date, returns, exchange. ``after_holiday(df)`` adds a
    0/1 column ``after_holiday`` to rows with symbol, date and exchange. The
    regression runs on aggregated sufficient statistics per symbol;
    weekday dummies that never vary for a symbol (weekends of equities) get
    the minimum-norm coefficient 0. Bounds add the residual quantiles.
    """
    xs = [f"_wd_{n}" for n in WEEKDAYS] + ["_trend", "_after_holiday"]
    origin = train.groupBy("symbol").agg(F.min(TIME).alias("_origin"), F.max(TIME).alias("_last"))
    base = after_holiday(train.join(origin, "symbol"))
    design = _seasonal_design(base, "_origin", "after_holiday")
    fit = grouped_ols(design, ["symbol"], col, xs)
    coef = fit.select("symbol", "coef").where(F.col("coef").isNotNull())

    def predict(df: DataFrame) -> DataFrame:
        e = F.element_at("coef", 1)
        for i, x in enumerate(xs):
            e = e + F.element_at("coef", i + 2) * F.col(x)
        return df.withColumn("_pred", e)

    resid = predict(design.join(coef, "symbol")).where(F.col(col).isNotNull())
    bands = resid.groupBy("symbol").agg(
        F.percentile(F.col(col) - F.col("_pred"), list(quantiles)).alias("_band")
    )
    future = origin.join(train.select("symbol", "exchange").distinct(), "symbol").select(
        "symbol", "exchange", "_origin", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias(TIME)
    )
    future = _seasonal_design(after_holiday(future), "_origin", "after_holiday")
    out = predict(future.join(coef, "symbol")).join(bands, "symbol")
    return out.select(
        "symbol", TIME,
        F.col("_pred").alias(col),
        (F.col("_pred") + F.element_at("_band", 1)).alias(f"{col}_lower"),
        (F.col("_pred") + F.element_at("_band", 2)).alias(f"{col}_upper"),
    )
