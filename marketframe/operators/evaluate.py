"""Forecast evaluation: line forecasts up with actuals and score them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.sizing import checked_broadcast
from marketframe.sources.bars import nan_to_null


def validation_report(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner-join each forecast day to the actual row of its symbol and date.

    ``forecasts``: run_id, model_name, symbol, ds (naive timestamp), returns,
    returns_lower, returns_upper. ``actuals``: symbol, date, returns. Forecast
    days without an actual row (weekends, holidays) drop out; NaN is NULL.
    """
    f = forecasts.select(
        "run_id", "model_name", "symbol", F.to_date("ds").alias("date"),
        nan_to_null("returns"), nan_to_null("returns_lower"), nan_to_null("returns_upper"),
    )
    a = actuals.select("symbol", "date", F.col("returns").alias("actual"))
    return f.join(a, ["symbol", "date"], "inner").select(
        "run_id", "model_name", "symbol", "date", "returns", "returns_lower", "returns_upper", "actual"
    )


def smape_term(p: Column, a: Column) -> Column:
    """``2|p - a| / (|p| + |a|)``, with 0/0 counted as 0."""
    den = F.abs(p) + F.abs(a)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(2.0) * F.abs(p - a) / den)


def error_metrics(report: DataFrame, by: Sequence[str], coverage: bool = True) -> DataFrame:
    """n, SMAPE, MAE, RMSE and interval coverage per group, over rows with both values."""
    p, a = F.col("returns"), F.col("actual")
    rows = report.where(p.isNotNull() & a.isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(smape_term(p, a)).alias("smape"),
        F.avg(F.abs(p - a)).alias("mae"),
        F.sqrt(F.avg((p - a) * (p - a))).alias("rmse"),
    ]
    if coverage:
        lo, hi = F.col("returns_lower"), F.col("returns_upper")
        inside = F.when(lo.isNotNull() & hi.isNotNull(), ((lo <= a) & (a <= hi)).cast("double"))
        aggs.append(F.avg(inside).alias("coverage"))
    return rows.groupBy(*by).agg(*aggs)


def with_step(report: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add ``step``: days since the run's first forecast date, plus 1."""
    starts = forecasts.groupBy("run_id").agg(F.min(F.to_date("ds")).alias("_first"))
    return report.join(starts, "run_id").withColumn(
        "step", (F.datediff(F.col("date"), F.col("_first")) + 1).cast("int")
    ).drop("_first")


def versus_baseline(report: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each run's MAE beside a per-symbol constant forecast ``mu`` on the same rows."""
    p, a = F.col("returns"), F.col("actual")
    rows = report.where(p.isNotNull() & a.isNotNull()).join(baseline.select("symbol", "mu"), "symbol").where(
        F.col("mu").isNotNull()
    )
    out = rows.groupBy("run_id", "model_name", "symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(p - a)).alias("mae_model"),
        F.avg(F.abs(F.col("mu") - a)).alias("mae_baseline"),
    )
    return out.withColumn("skill", F.lit(1.0) - F.try_divide(F.col("mae_model"), F.col("mae_baseline")))


def rank_models(metrics: DataFrame) -> DataFrame:
    """Rank models per symbol: lowest SMAPE, then lowest MAE, then name."""
    w = Window.partitionBy("symbol").orderBy("smape", "mae", "model_name")
    return metrics.withColumn("rank", F.row_number().over(w))


def linear_prediction(model: dict[str, float], features: Sequence[str]) -> Column:
    """One linear model {term: weight} as an expression over ``features``; NULL when a used column is NULL."""
    unknown = set(model) - {"intercept", *features}
    if unknown:
        raise ValueError(f"unknown terms {sorted(unknown)}")
    used = [F.lit(float(w)) * F.col(term).cast("double") for term, w in model.items() if term != "intercept"]
    return sum(used, F.lit(float(model.get("intercept", 0.0))))


def linear_predictions(rows: DataFrame, weights: DataFrame, features: Sequence[str]) -> DataFrame:
    """Score every row with every linear model; one output row per (model, row).

    ``weights`` holds (model_id, term, weight) rows; 'intercept' is the constant. A
    missing term contributes 0; a prediction is NULL when a used column is NULL, and
    a term that is neither a feature nor the intercept fails the job. The weights are
    reduced to one row per model and joined to every input row, which asks for each
    combination by its nature; the models' size is checked before they are broadcast.
    """
    terms = ["intercept", *features]
    unknown = F.concat(F.lit("unknown term "), F.coalesce("term", F.lit("null")))
    known = F.when(F.col("term").isin(terms), F.col("term")).otherwise(F.raise_error(unknown))
    weight = {t: F.max(F.when(F.col("_term") == t, F.col("weight"))).alias(f"_w_{t}") for t in terms}
    models = weights.withColumn("_term", known).groupBy("model_id").agg(*weight.values())
    used = [
        F.when(F.col(f"_w_{f}").isNull(), 0.0).otherwise(F.col(f"_w_{f}") * F.col(f).cast("double")) for f in features
    ]
    total = sum(used, F.coalesce("_w_intercept", F.lit(0.0)))
    scored = rows.join(checked_broadcast(models), F.lit(True)).withColumn("predictions", total)
    return scored.select(*rows.columns, "model_id", "predictions")


def score_with_pipeline(rows: DataFrame, path: str) -> DataFrame:
    """Apply a saved ``pyspark.ml`` pipeline model to every row on the executors."""
    from pyspark.ml import PipelineModel

    return PipelineModel.load(path).transform(rows)


def score_with_predictor(rows: DataFrame, model, features: Sequence[str], out: str = "predictions") -> DataFrame:
    """Apply any object with ``predict(frame)`` to every row, in Arrow batches.

    The model travels to the executors with the function; each task passes its
    batches of ``features`` as pandas frames and appends the predictions, so
    no rows go through the driver.
    """
    features = list(features)
    schema = T.StructType([*rows.schema.fields, T.StructField(out, T.DoubleType(), True)])

    def predict(batches):
        for pdf in batches:
            pdf[out] = [float(v) for v in model.predict(pdf[features])]
            yield pdf

    return rows.mapInPandas(predict, schema)


def interval_calibration(report: DataFrame, levels: DataFrame) -> DataFrame:
    """Share of actual values inside, below and above each model's intervals, against their nominal level.

    ``levels``: run_id, interval_level. ``gap`` is negative when intervals are too narrow.
    """
    rows = report.join(levels.select("run_id", "interval_level"), "run_id").dropna(
        subset=["actual", "returns_lower", "returns_upper", "interval_level"]
    )
    below, above = F.col("actual") < F.col("returns_lower"), F.col("actual") > F.col("returns_upper")
    share = lambda hit: F.avg(hit.cast("double"))
    counted = rows.groupBy("model_name", "interval_level").agg(
        F.count(F.lit(1)).alias("n"), share(~below & ~above).alias("coverage"), share(below).alias("below"), share(above).alias("above")
    )
    return counted.withColumn("gap", F.col("coverage") - F.col("interval_level"))
