"""Structured Streaming ingest of raw bar deliveries into the bars table.

Each micro-batch quarantines its invalid rows and upserts its valid ones
(``foreachBatch``). The checkpoint records which files were consumed; a batch
that ran but was not committed is replayed after a restart, and the upsert
makes the replay harmless. Late bars (older dates) update their dates like
any other bar, so nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketframe.streaming.store import BarStore


def ingest_stream(
    raw_stream: DataFrame,
    instruments: DataFrame,
    store: BarStore,
    checkpoint: str,
    on_batch=None,
) -> None:
    """Run the stream over everything available now, then stop."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply_raw(batch, instruments, f"{batch_id:012d}")
        if on_batch is not None:
            on_batch(batch, batch_id)

    query = (
        raw_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
