"""Scoring of daily returns while prices and macro publications arrive on two streams.

Each return is predicted from what was known at the symbol's previous bar: the market's return on that day and the
latest published values. So a prediction depends on its ``prev_date`` alone, and the scoring keeps

* per symbol, the days that have a bar, as a bitmap in the stream's state (:func:`link_days`). A new bar gives its own
  day a ``prev_date`` and, if it is late, moves the next bar's;
* per day, the model's answer, from the market's bars and the publications stored so far. The
  table has one row per trading day, whatever the number of symbols;
* the predictions, upserted by symbol and date.

A publication or a revised market bar that arrives late changes the answers of some days. Only predictions made from
these days are made again. Both streams feed one query with one checkpoint, and every micro-batch stores its rows as
partitions of its own, so that a batch replayed after a stop replaces what it had stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketframe.functions.dates import local_date
from marketframe.operators import windows as W
from marketframe.operators.asof import attach_macro
from marketframe.operators.evaluate import linear_prediction
from marketframe.operators.sizing import checked_broadcast
from marketframe.sources.bars import _latest, valid_bars, with_zone
from marketframe.sources.releases import ingest_releases, latest_per_release
from marketframe.streaming.store import read_stored, write_batch

MARKET_SCHEMA = "symbol string, date date, close double, fetched_at timestamp, delivery_id bigint, batch string"
RELEASE_SCHEMA = "series_id string, obs_date date, realtime_start timestamp_ntz, value double, batch string"
DAY_SCHEMA = "date date, prediction double, batch string"
PREDICTION_SCHEMA = "symbol string, date date, prev_date date, prediction double, batch string"


def distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop repeats within each Arrow batch, so that a symbol delivered over and over costs little to shuffle."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def link_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The symbol's days whose previous bar is new, each with that bar's day. Days are counted from 1970."""
    known = np.zeros(0, np.int64)
    if state.exists:
        first, bits = state.get
        known = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))) + first
    arrived = np.zeros(0, np.int64)
    for rows in batches:
        arrived = np.union1d(arrived, rows["day"].to_numpy(np.int64))
    days = np.union1d(known, arrived)
    bitmap = np.zeros(days[-1] - days[0] + 1, bool)
    bitmap[days - days[0]] = True
    state.update((int(days[0]), np.packbits(bitmap).tobytes()))
    at = np.searchsorted(days, np.setdiff1d(arrived, known))
    moved = np.union1d(at, at + 1)
    moved = moved[(moved > 0) & (moved < len(days))]
    yield pd.DataFrame({"symbol": key[0], "day": days[moved], "prev_day": days[moved - 1]})


def day_events(raw_bars: DataFrame, instruments: DataFrame, releases: DataFrame, market: str, series: Sequence[str]) -> DataFrame:
    """Both streams as one: links between a symbol's days, bars of the market, and publications of ``series``."""
    timed = valid_bars(raw_bars).where("bar_time is not null")
    dated = with_zone(timed, instruments).withColumn("date", local_date("bar_time", "zone"))
    days = dated.select("symbol", F.unix_date("date").alias("day"))
    links = (
        days.mapInArrow(distinct_rows, days.schema)
        .groupBy("symbol")
        .applyInPandasWithState(link_days, "symbol string, day int, prev_day int", "first int, days binary", "append", GroupStateTimeout.NoTimeout)
        .select(F.lit("link").alias("kind"), "symbol", F.date_from_unix_date("day").alias("date"), F.date_from_unix_date("prev_day").alias("prev_date"))
    )
    bars = dated.where(F.col("symbol") == market).select(F.lit("market").alias("kind"), "symbol", "date", "close", "fetched_at", "delivery_id")
    published = releases.where(F.col("series_id").isin(list(series))).select(
        F.lit("release").alias("kind"), "series_id", "obs_date", "realtime_start", "value"
    )
    return links.unionByName(bars, allowMissingColumns=True).unionByName(published, allowMissingColumns=True)


class DayScoring:
    """The tables that :func:`day_events` keep current, under one folder."""

    def __init__(self, spark: SparkSession, root: str, model: dict[str, float], features: Sequence[str], series: Sequence[str]):
        """``model`` has a weight per term; ``features`` are ``returns_qmx`` and the values of ``series``. Without terms it predicts null."""
        self.spark, self.model, self.features, self.series = spark, model, list(features), list(series)
        self.market_path, self.release_path = f"{root}/market", f"{root}/releases"
        self.day_path, self.prediction_path = f"{root}/days", f"{root}/predictions"

    def answers(self) -> DataFrame:
        """The model's answer for each day of the market, from all that is stored."""
        bars = _latest(read_stored(self.spark, self.market_path, MARKET_SCHEMA), ["symbol", "date"], ["close", "fetched_at", "delivery_id"])
        days = W.add_simple_returns(bars).select("date", F.col("returns").alias("returns_qmx"))
        releases = latest_per_release(ingest_releases(read_stored(self.spark, self.release_path, RELEASE_SCHEMA)))
        known = attach_macro(days, releases, self.series)
        return known.select("date", (linear_prediction(self.model, self.features) if self.model else F.lit(None).cast("double")).alias("prediction"))

    def days(self, before: str | None = None) -> DataFrame:
        """The stored answer per day, as it was before the batch ``before``."""
        stored = read_stored(self.spark, self.day_path, DAY_SCHEMA)
        if before:
            stored = stored.where(F.col("batch") < before)
        return stored.groupBy("date").agg(F.max(F.struct("batch", "prediction")).alias("d")).select("date", "d.prediction")

    def predictions(self) -> DataFrame:
        """The current prediction per (symbol, date).

        A late bar can only bring ``prev_date`` closer, so the latest ``prev_date`` counts, then the latest batch.
        """
        stored = read_stored(self.spark, self.prediction_path, PREDICTION_SCHEMA)
        latest = stored.groupBy("symbol", "date").agg(F.max(F.struct("prev_date", "batch", "prediction")).alias("p"))
        return latest.select("symbol", "date", "p.prev_date", "p.prediction")

    def _changed_days(self, batch: str) -> DataFrame:
        old = self.days(before=batch).select("date", F.col("prediction").alias("old"), F.lit(True).alias("was"))
        changed = self.answers().join(old, "date", "left").where(F.col("was").isNull() | ~F.col("prediction").eqNullSafe(F.col("old")))
        return checked_broadcast(changed.select("date", "prediction"))

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and bring the predictions that it touches up to date."""
        events = events.persist()
        try:
            self._store(events, f"{batch_id:012d}")
        finally:
            events.unpersist()

    def _store(self, events: DataFrame, batch: str) -> None:
        links = events.where("kind = 'link'").select("symbol", "date", "prev_date")
        if not events.where("kind <> 'link'").isEmpty():
            bars = events.where("kind = 'market'")
            write_batch(_latest(bars, ["symbol", "date"], ["close", "fetched_at", "delivery_id"]), self.market_path, batch)
            write_batch(events.where("kind = 'release'").select("series_id", "obs_date", "realtime_start", "value").distinct(), self.release_path, batch)
            changed = self._changed_days(batch)
            write_batch(changed, self.day_path, batch)
            first = changed.agg(F.min("date")).head()[0]
            if first is not None:
                earlier = read_stored(self.spark, self.prediction_path, PREDICTION_SCHEMA).where((F.col("batch") < batch) & (F.col("prev_date") >= first))
                touched = earlier.join(changed.select(F.col("date").alias("prev_date")), "prev_date", "left_semi")
                links = links.unionByName(touched.select("symbol", "date", "prev_date")).distinct()
        answers = checked_broadcast(self.days().withColumnRenamed("date", "prev_date"))
        write_batch(links.join(answers, "prev_date", "left").select("symbol", "date", "prev_date", "prediction"), self.prediction_path, batch)

    def run(self, events: DataFrame, checkpoint: str) -> DataFrame:
        """Consume all that both streams hold now, and return the predictions."""
        query = events.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        return self.predictions()
