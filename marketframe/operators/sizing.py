"""Choose broadcasts and numbers of tasks by measured sizes."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

#: Rows of whole series that one task groups, sorts and widens.
ROWS_PER_TASK = 500_000


def broadcast_limit(spark) -> int:
    """Largest table we broadcast: the session's threshold, at least 64 MiB."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        configured = int(str(raw).lower().rstrip("b"))
    except ValueError:
        configured = 10485760
    return max(configured, DEFAULT_BROADCAST_BYTES)


def checked_broadcast(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``df`` stored once, marked for broadcast only if its measured size fits.

    The table is checkpointed and its rows are counted; it is broadcast when rows x
    columns x 16 bytes fits ``max_bytes`` (default :func:`broadcast_limit`),
    otherwise Spark's own join selection (sort-merge beyond its threshold)
    applies. Nothing stays cached in the session, so a later run over changed
    files computes the table anew.
    """
    stored = materialize(df)
    limit = max_bytes if max_bytes is not None else broadcast_limit(df.sparkSession)
    if stored.count() * max(len(stored.columns), 1) * 16 <= limit:
        return F.broadcast(stored)
    return stored


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the cluster's checkpoint folder, computing it once.

    An eager checkpoint counts the rows in one job and writes them in a
    second; keeping the rows for that moment lets the write read them instead
    of recomputing the plan. The returned frame reads the checkpoint files,
    so its lineage starts there.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = kept.checkpoint(eager=True)
    kept.unpersist()
    return stored


def partition_by_series(df: DataFrame, rows: int | None = None, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one partition, and more partitions the more ``rows`` it has.

    Spark merges shuffled partitions by their compressed bytes, down to about one per core. Short rows of a
    long table then meet by the million in one task, which needs memory for all of them once they are grouped, sorted
    and joined with wide tables. Beyond :data:`ROWS_PER_TASK` rows per core the number of partitions is therefore fixed.
    """
    spark = df.sparkSession
    tasks = ceil((rows or 0) / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
