"""Incremental scoring of new bars with a stored linear model.

For each symbol and trading day the prediction uses the symbol's previous
bar. The stream keeps per-symbol state (the latest bar, see
:mod:`marketframe.streaming.state`) and scores new days from it as they
arrive. Each micro-batch's sink then stores the incoming bars in the bars
table, records bars older than the state as late rows, rescores each symbol
with late rows from its earliest late date on (a late or revised bar changes
its own prediction's input and the next bar's), and stores the predictions. The
latest batch that scored a (symbol, date) counts. A batch that is replayed
after a restart replaces only what it stored itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.evaluate import linear_prediction
from marketframe.operators.sizing import checked_broadcast
from marketframe.schemas import BAR_VALUE_COLUMNS
from marketframe.streaming.store import STORE_COLUMNS, BarStore, current_bars, read_stored, write_batch

PREDICTION_SCHEMA = "symbol string, date date, prev_date date, predictions double, batch string"


class PredictionSink:
    """Predictions and late rows, one partition per micro-batch."""

    def __init__(self, store: BarStore):
        self.store = store
        self.path = f"{store.root}/predictions"
        self.late_path = f"{store.root}/late_rows"

    def rows(self) -> DataFrame:
        """The current prediction per (symbol, date)."""
        stored = read_stored(self.store.spark, self.path, PREDICTION_SCHEMA)
        latest = stored.groupBy("symbol", "date").agg(F.max(F.struct("batch", "prev_date", "predictions")).alias("p"))
        return latest.select("symbol", "date", "p.prev_date", "p.predictions")


def rescore_from(store: BarStore, starts: DataFrame, model: dict[str, float]) -> DataFrame:
    """Predictions of each symbol in ``starts`` for its dates on or after ``_start``."""
    bars = current_bars(store.delivered().join(starts, "symbol", "left_semi"))
    w = Window.partitionBy("symbol").orderBy("date")
    prev = bars.select(
        "symbol", "date", F.lag("date").over(w).alias("prev_date"), *[F.lag(c).over(w).alias(c) for c in BAR_VALUE_COLUMNS]
    )
    fresh = prev.join(starts, "symbol").where((F.col("date") >= F.col("_start")) & F.col("prev_date").isNotNull())
    return fresh.select("symbol", "date", "prev_date", linear_prediction(model, BAR_VALUE_COLUMNS).alias("predictions"))


def sink_events(events: DataFrame, batch_id: int, store: BarStore, sink: PredictionSink, model: dict[str, float]) -> None:
    """Apply one micro-batch of scoring events to the bars and predictions tables."""
    events = events.persist()
    batch = f"{batch_id:012d}"
    store.upsert(events.where(F.col("kind") == "bar").select(*STORE_COLUMNS), batch)
    late = events.where(F.col("kind") == "late").select("symbol", "date")
    write_batch(late, sink.late_path, batch)
    starts = checked_broadcast(late.groupBy("symbol").agg(F.min("date").alias("_start")))
    scored = (
        events.where(F.col("kind") == "scored")
        .join(starts, "symbol", "left")
        .where(F.col("_start").isNull() | (F.col("date") < F.col("_start")))
        .select("symbol", "date", "prev_date", "predictions")
    )
    write_batch(scored.unionByName(rescore_from(store, starts, model)), sink.path, batch)
    events.unpersist()
