"""Jobs that keep tables current as deliveries arrive, and dataset publishing."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.plans.features import SPLITS, lazy_training_rows
from marketframe.operators.sizing import materialize
from marketframe.plans.bars import MARKET
from marketframe.plans.forecasting import POOLED_FEATURES, load_linear_model
from marketframe.plans.regressions import SERIES, fit_daily_return_model
from marketframe.sources.models import load_model, model_exists
from marketframe.sources.tables import LandedTables
from marketframe.sources.versions import DatasetVersions
from marketframe.streaming.day_scoring import DayScoring, day_events
from marketframe.streaming.ingest import ingest_stream
from marketframe.streaming.merge import apply_deliveries
from marketframe.streaming.scoring import PredictionSink, sink_events
from marketframe.streaming.state import scoring_events
from marketframe.streaming.store import BarStore, checkpoint_root, state_key

SCORING_MODEL = "ridge_v1"


def bars_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deliveries to the bars table in delivery order; resumes after a stop."""
    t = LandedTables(spark, data_dir)
    store = BarStore.for_source(spark, "bars_merge", data_dir)
    return apply_deliveries(t.raw_bars(), t.instruments(), store)


def stream_bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw deliveries into the bars table; restarts resume from the checkpoint."""
    t = LandedTables(spark, data_dir)
    root = f"{checkpoint_root(spark)}/stream_bars_ingest/{state_key(spark, data_dir)}"
    store, checkpoint = BarStore(spark, f"{root}/store"), f"{root}/checkpoint"
    ingest_stream(t.stream("raw_bars"), t.instruments(), store, checkpoint)
    return store.bars()


def score_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new trading day from the symbol's previous bar as bars stream in."""
    t = LandedTables(spark, data_dir)
    root = f"{checkpoint_root(spark)}/score_incremental/{state_key(spark, data_dir)}"
    store, checkpoint = BarStore(spark, f"{root}/store"), f"{root}/checkpoint"
    sink = PredictionSink(store)
    model = load_linear_model(t.model_weights(), SCORING_MODEL)
    instruments = t.instruments()
    events = scoring_events(t.stream("raw_bars"), instruments, model)
    query = (
        events.writeStream.foreachBatch(lambda b, i: sink_events(b, i, store, sink, model))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.rows()


def stream_macro_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each day's return from the day before, while bars and macro publications arrive on two streams.

    The model is fitted on the first run and loaded by later ones, which go on where the last one stopped.
    """
    t = LandedTables(spark, data_dir)
    key = state_key(spark, data_dir)
    root = f"{checkpoint_root(spark)}/stream_macro_scoring/{key}"
    name = f"daily_return_{re.sub('[^a-z0-9]', '_', key.lower())}"
    model = load_model(spark, name) if model_exists(spark, name) else fit_daily_return_model(t, name)
    bars, releases = (t.stream(table) for table in ("raw_bars", "macro_releases"))
    scoring = DayScoring(spark, f"{root}/tables", model, POOLED_FEATURES, SERIES)
    return scoring.run(day_events(bars, t.instruments(), releases, MARKET, SERIES), f"{root}/checkpoint")


def publish_dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training rows as a new described version; read it and the one before it back.

    Returns the version log; ``reads_back`` says of these two whether their stored rows
    are as published, and is null for older versions.
    """
    t = LandedTables(spark, data_dir)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    versions = DatasetVersions(spark, "training", f"{warehouse}/marketframe.db/training_versions_{state_key(spark, data_dir)}")
    rows = materialize(lazy_training_rows(t))
    counts = rows.agg(*[F.count_if(F.col("split") == s).alias(s) for s in SPLITS]).head().asDict()
    comment = "training rows: same-day return target, features lagged one bar, 70/15/15 split " + ", ".join(
        f"{k}={v}" for k, v in counts.items()
    )
    current = versions.publish(rows, comment)
    reads_back = F.when(F.col("version") == current, F.lit(versions.unchanged(current)))
    if current > 1:
        reads_back = reads_back.when(F.col("version") == current - 1, F.lit(versions.unchanged(current - 1)))
    return versions.versions().withColumns({"reads_back": reads_back, "is_current": F.col("version") == current}).orderBy("version")
