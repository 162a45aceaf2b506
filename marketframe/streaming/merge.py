"""Apply raw bar deliveries to the bars table in delivery order, resumably.

Deliveries are applied in ascending (fetched_at, delivery_id). They are
grouped into consecutive ranges of fetched_at (one batch per range, in
order); applying a range at once equals applying its deliveries one by one, because
the table's readers take the maximum (fetched_at, delivery_id) per key. After each
range its deliveries are appended to a log with their number of rows; a restart skips
logged deliveries, unless more of their rows have landed since, and re-applying one
changes nothing. The driver loops over a fixed number of ranges, never over deliveries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.sizing import checked_broadcast, materialize
from marketframe.sources.bars import daily_winners
from marketframe.streaming.store import QUARANTINE_SCHEMA, BarStore, read_stored

LOG_SCHEMA = "delivery_id bigint, fetched_at timestamp, n_rows bigint, batch string"


def applied_deliveries(store: BarStore) -> DataFrame:
    """Per applied delivery its rows and the batch that holds them; the fullest one if it landed in parts."""
    log = read_stored(store.spark, store.log_path, LOG_SCHEMA)
    return log.groupBy("delivery_id", "fetched_at").agg(F.max(F.struct("n_rows", "batch")).alias("l")).select("delivery_id", "fetched_at", "l.*")


def pending_deliveries(raw: DataFrame, store: BarStore) -> DataFrame:
    """Deliveries of which not all landed rows have been applied."""
    landed = raw.groupBy("delivery_id", "fetched_at").agg(F.count(F.lit(1)).alias("n_rows"))
    return landed.join(applied_deliveries(store).drop("batch"), ["delivery_id", "fetched_at", "n_rows"], "left_anti")


def quarantined(store: BarStore) -> DataFrame:
    """Invalid rows of all applied deliveries; what a stopped batch left behind doesn't count."""
    rows = read_stored(store.spark, store.quarantine_path, QUARANTINE_SCHEMA)
    return rows.join(applied_deliveries(store).drop("n_rows"), ["delivery_id", "fetched_at", "batch"], "left_semi").drop("batch")


def apply_deliveries(raw: DataFrame, instruments: DataFrame, store: BarStore, batches: int = 4) -> DataFrame:
    """Apply every pending delivery in ``batches`` ordered groups; return the bars table.

    Group boundaries are approximate quantiles of the pending fetched_at
    values, so groups hold similar numbers of deliveries and only a few
    numbers reach the driver. The pending raw rows are read once for all groups' daily
    winners, which are staged in the checkpoint folder and then applied in order.
    """
    pending = materialize(pending_deliveries(raw, store))
    if pending.isEmpty():
        return store.bars()
    micros = F.unix_micros("fetched_at")
    probs = [i / batches for i in range(1, batches)]
    cuts = sorted({int(q) for q in pending.select(micros.cast("double").alias("t")).approxQuantile("t", probs, 0.001)})
    group = sum((F.when(micros >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    groups = pending.withColumn("group", group)
    rows = raw.join(checked_broadcast(groups.select("delivery_id", "fetched_at", "group")), ["delivery_id", "fetched_at"])
    staged = materialize(daily_winners(rows, instruments, ("group",)))
    run = uuid.uuid4().hex
    for number in range(len(cuts) + 1):
        batch = f"{run}-{number}"
        store.quarantine(rows.where(F.col("group") == number), batch)
        store.upsert(staged.where(F.col("group") == number), batch)
        applied = groups.where(F.col("group") == number).select("delivery_id", "fetched_at", "n_rows", F.lit(batch).alias("batch"))
        applied.write.mode("append").parquet(store.log_path)
    return store.bars()
