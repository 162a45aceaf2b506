"""Choose among candidate settings and models by what they would have achieved."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALPHAS, BETAS = (0.1, 0.3, 0.5, 0.7, 0.9), (0.1, 0.3, 0.5)


def holt_errors(series: pd.DataFrame, weights: Sequence[tuple[float, float]]) -> pd.DataFrame:
    """SMAPE of one-step Holt forecasts of one series, per pair of weights, on val and test rows."""
    series = series.sort_values("date")
    x, split = series["close"].to_numpy(float), series["split"].to_numpy()
    alpha, beta = np.array(weights).T
    level, trend = np.full(len(weights), x[0]), np.zeros(len(weights))
    errors = np.full((len(x), len(weights)), np.nan)
    for t in range(1, len(x)):
        forecast = level + trend
        size = np.abs(forecast) + abs(x[t])
        errors[t] = 2 * np.abs(forecast - x[t]) / np.where(size > 0, size, 1)
        before, level = level, alpha * x[t] + (1 - alpha) * forecast
        trend = beta * (level - before) + (1 - beta) * trend
    errors, split = errors[1:], split[1:]
    mean = {s: errors[split == s].mean(0) if (split == s).any() else [None] * len(weights) for s in ("val", "test")}
    return pd.DataFrame(
        {"symbol": series["symbol"].iloc[0], "alpha": alpha, "beta": beta, "val_smape": mean["val"], "test_smape": mean["test"]}
    )


def tune_smoothing(closes: DataFrame, alphas=ALPHAS, betas=BETAS) -> DataFrame:
    """Rank each symbol's Holt weights by their error on val rows; test rows only report.

    ``closes``: symbol, date, close, split. All candidates run side by side in one
    pass over a symbol's bars, of which there is at most one a day.
    """
    weights = list(product(alphas, betas))
    errors = closes.select("symbol", "date", "close", "split").groupBy("symbol").applyInPandas(
        lambda series: holt_errors(series, weights), "symbol string, alpha double, beta double, val_smape double, test_smape double"
    )
    best = Window.partitionBy("symbol").orderBy(F.round("val_smape", 12).asc_nulls_last(), "alpha", "beta")
    return errors.withColumn("rank", F.row_number().over(best))


def backtest(scored: DataFrame) -> DataFrame:
    """Hold what a model expects to rise, day by day, against holding everything.

    ``scored``: model_id, date, actual, predictions. Held symbols weigh the same;
    there are no costs. Rows become one per model and day before the running
    products, so a model's window holds trading days only.
    """
    held = F.col("predictions") > 0
    days = scored.dropna(subset=["actual", "predictions"]).groupBy("model_id", "date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if(held).alias("n_held"),
        F.coalesce(F.avg(F.when(held, F.col("actual"))), F.lit(0.0)).alias("portfolio_return"),
        F.avg("actual").alias("market_return"),
    )
    so_far = Window.partitionBy("model_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    grown = days.withColumns(
        {"wealth": F.product(1 + F.col("portfolio_return")).over(so_far), "market_wealth": F.product(1 + F.col("market_return")).over(so_far)}
    )
    return grown.withColumn("drawdown", 1 - F.col("wealth") / F.greatest(F.lit(1.0), F.max("wealth").over(so_far)))
