"""What regressions achieve when they are refitted as time goes on, or fitted per symbol instead of for all."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.asof import bounded_by_calendar
from marketframe.operators.evaluate import smape_term
from marketframe.operators.least_squares import Moments, as_lists, complete, fits, moment_columns, predicted
from marketframe.operators.sizing import materialize

HELD_OUT = ("val", "test")


def error_by_age(rows: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Error of a pooled regression by the months since its training ended: (cutoff, months_after, n, smape, mae, mae_baseline).

    There is a model for each 1 January, fitted on all rows before it and applied to all from then on. The baseline is the mean of its
    training rows. One aggregate per year gives all models; a row is scored by as many as there are years before it.
    """
    data = materialize(complete(rows, [target, *features]).select("date", target, *features))
    years = data.groupBy(F.year("date").alias("year")).agg(*moment_columns(target, features)).orderBy("year").toPandas()
    first, last = (int(years.year.min()) + 1, int(years.year.max())) if len(years) else (1, 0)
    earlier = Moments.of_aggregates(years).before()
    coefficients = as_lists(earlier.fit())
    # a year without rows has a cutoff too: that of the next year with rows
    groups = {year: int(np.searchsorted(years.year, year)) for year in range(first, last + 1)}
    models = [(year, coefficients[i], float(earlier.mean[i, 0])) for year, i in groups.items() if coefficients[i]]
    fitted = data.sparkSession.createDataFrame(models, "year int, coef array<double>, mean double")
    scored = (
        data.where(F.year("date") >= first)
        .withColumn("year", F.explode(F.sequence(F.lit(first), F.year("date"))))
        .join(F.broadcast(fitted), "year")  # one row per year
        .withColumn("p", predicted(F.col("coef"), features))
    )
    months = (F.year("date") - F.col("year")) * 12 + F.month("date")
    actual = F.col(target)
    return scored.groupBy(F.make_date("year", F.lit(1), F.lit(1)).alias("cutoff"), months.cast("int").alias("months_after")).agg(
        F.count("*").alias("n"), F.avg(smape_term(F.col("p"), actual)).alias("smape"),
        F.avg(F.abs(F.col("p") - actual)).alias("mae"), F.avg(F.abs(F.col("mean") - actual)).alias("mae_baseline"),
    )


def pooling_benefit(rows: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Errors of three models per symbol: its mean, its own regression and one for all symbols.

    Returns (symbol, model, val_smape, val_mae, test_smape, test_mae, chosen) for symbols with train rows. The model with the
    lowest ``val_smape`` is chosen, ties by name.
    """
    data = materialize(complete(rows, [target, *features]).select("symbol", "split", target, *features))
    train = data.where("split = 'train'")
    pooled = fits(train, [], target, features).head()
    pooled = F.lit(None).cast("array<double>") if not pooled or pooled.coef is None else F.array(*map(F.lit, pooled.coef)).cast("array<double>")
    own = fits(train, ["symbol"], target, features)
    models = {"mean": F.col("mean"), "own": predicted(F.col("coef"), features), "pooled": predicted(pooled, features)}
    each = F.array(*[F.struct(F.lit(name).alias("model"), p.alias("p")) for name, p in models.items()])
    scored = data.join(own, "symbol").select("symbol", "split", F.col(target).alias("actual"), F.inline(each))

    def errors(split: str) -> list:
        p, actual = F.col("p"), F.when(F.col("split") == split, F.col("actual"))
        # a null on either side leaves the term out; without the check, two missing values would count as equal
        smape = F.when(p.isNotNull() & actual.isNotNull(), smape_term(p, actual))
        return [F.avg(smape).alias(f"{split}_smape"), F.avg(F.abs(p - actual)).alias(f"{split}_mae")]

    out = scored.groupBy("symbol", "model").agg(*errors("val"), *errors("test"))
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.asc_nulls_last("val_smape"), "model"))
    return out.withColumn("chosen", (place == 1) & F.col("val_smape").isNotNull())


def setup_search(rows: DataFrame, features: Sequence[str], horizons: Sequence[int], years: Sequence[int], price: str = "close") -> DataFrame:
    """How well pooled regressions forecast the return over each of ``horizons`` rows, by the years of history they learn from.

    ``rows``: symbol, date, the price and the features. For each 1 January a model is fitted on the rows of the last so many ``years``
    (0: all) whose later price is known by then, and applied to the year that follows. Returns (cutoff, horizon, years, n_train, n,
    mae, mae_baseline); the baseline is the mean of the fitted returns. Rows are aggregated once by the years of their two prices.
    """
    order = Window.partitionBy("symbol").orderBy("date")
    ahead = [F.struct(F.lit(h).alias("horizon"), F.lead(price, h).over(order).alias("later"), F.lead("date", h).over(order).alias("until")) for h in horizons]
    targets = rows.select("symbol", "date", price, *features, F.array(*ahead).alias("_ahead")).select("date", price, *features, F.inline("_ahead"))
    targets = targets.withColumn("target", F.try_divide("later", price) - 1)
    data = materialize(complete(targets, ["target", *features]).select(F.year("date").alias("year"), F.year("until").alias("known"), "horizon", "target", *features))
    first = rows.agg(F.min("date")).head()[0]
    groups = data.groupBy("horizon", "year", "known").agg(*moment_columns("target", features)).orderBy("horizon", "year", "known").toPandas()
    asked = [
        (int(cutoff), int(h), y)
        for h in horizons for y in years for cutoff in sorted(set(groups.year))
        if not y or (first.year, first.month, first.day) <= (cutoff - y, 1, 1)
    ]
    of = lambda c, h, y: (groups.horizon == h) & (groups.known < c) & ((groups.year >= c - y) | (y == 0))
    members = np.array([of(*a) for a in asked], bool).reshape(len(asked), len(groups))
    fitted = Moments.of_aggregates(groups).united(members)
    models = [
        (*a, coef, float(mean), int(n)) for a, coef, mean, n in zip(asked, as_lists(fitted.fit()), fitted.mean[:, 0], fitted.n) if coef
    ]
    stored = data.sparkSession.createDataFrame(models, "year int, horizon int, years int, coef array<double>, mean double, n_train bigint")
    scored = data.join(F.broadcast(stored), ["year", "horizon"])  # a few rows per year
    error = lambda p: F.avg(F.abs(p - F.col("target")))
    return scored.groupBy(F.make_date("year", F.lit(1), F.lit(1)).alias("cutoff"), "horizon", "years").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n"), error(predicted(F.col("coef"), features)).alias("mae"), error(F.col("mean")).alias("mae_baseline")
    )


def _own(features: Sequence[str], target: str):
    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        values = series[[target, *features]].to_numpy(float, na_value=np.nan)
        earlier = Moments.of_rows(values).before()
        coefficients = earlier.fit()
        used = ~np.isnan(coefficients[:, 1:])
        prediction = coefficients[:, 0] + np.where(used, coefficients[:, 1:] * values[:, 1:], 0).sum(1)
        out = series[["symbol", "date", "split", target, *features]].assign(n_own=earlier.n.astype(int), prediction_own=prediction)
        return out[series["split"].isin(HELD_OUT).to_numpy()]

    return run


def walk_forward_regression(rows: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Predict every held-out row by regressions on all earlier dates, its own symbol's rows and those of all symbols.

    ``rows``: symbol, date, split, target, features; at most one row per symbol and date. Nothing is fitted twice: running
    totals along a symbol's days, and along the calendar for all symbols, give every day's fit.
    """
    data = materialize(rows.select("symbol", "date", "split", F.col(target).cast("double").alias(target), *[F.col(f).cast("double").alias(f) for f in features]))
    numbers = ", ".join(f"`{c}` double" for c in (target, *features))
    # a symbol has at most one row a day, so a group is bounded by the calendar
    own = data.groupBy("symbol").applyInPandas(
        _own(features, target), f"symbol string, date date, split string, {numbers}, n_own bigint, prediction_own double"
    )

    def per_day(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        earlier = Moments.of_aggregates(days).before()
        return pd.DataFrame({"date": days["date"], "n_pooled": earlier.n.astype(int), "coef": as_lists(earlier.fit())})

    # one row per date, with a row for dates on which no symbol has all values
    whole = F.lit(True)
    for c in (target, *features):
        whole &= F.col(c).isNotNull() & ~F.isnan(c)
    blank = data.select("date", *[F.when(whole, F.col(c)).alias(c) for c in (target, *features)])
    count, *others = moment_columns(target, features)
    days = blank.groupBy("date").agg(F.count(target).alias("n"), *others)
    pooled = days.groupBy().applyInPandas(per_day, "date date, n_pooled bigint, coef array<double>")
    return own.join(bounded_by_calendar(pooled), "date", "left").select(
        "symbol", "date", "split", F.col(target).alias("actual"), "n_own", "prediction_own", "n_pooled",
        predicted(F.col("coef"), features).alias("prediction_pooled"),
    )
