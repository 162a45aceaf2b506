"""A bars table maintained by appended batches.

Each batch of deliveries is stored as its own partition and never touches rows
stored before it, so a stop at any moment loses nothing: a batch that is applied
again replaces only its own partition. Readers take per (symbol, date) the bar
with the greatest (fetched_at, delivery_id) over all batches; a bar that is stored
twice, or batches in another grouping, give the same table. A delivery
costs what it holds, whatever the table's size. :meth:`BarStore.compact` merges the
batches from time to time, as reading costs more the more of them there are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.schemas import BAR_VALUE_COLUMNS
from marketframe.sources.bars import _latest, bars_columns, daily_winners, quarantine_bars
from marketframe.sources.catalog import DEFAULT_DATABASE

STATE_FORMAT = "v3"
STORE_COLUMNS = ["symbol", "date", *BAR_VALUE_COLUMNS, "fetched_at", "delivery_id"]
STORE_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double, volume bigint, "
    "dividends double, stock_splits double, fetched_at timestamp, delivery_id bigint, batch string"
)
QUARANTINE_SCHEMA = "symbol string, bar_time timestamp, delivery_id bigint, fetched_at timestamp, reason string, batch string"

STATE_TAG_CONF = "spark.marketframe.stateTag"


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def state_key(spark: SparkSession, data_dir: str) -> str:
    """Short stable key of a source folder, so each source keeps its own state.

    It comes from the folder's full address, whatever the working directory. The session
    setting ``spark.marketframe.stateTag`` starts a separate state, for
    instance one per test run.
    """
    hpath, fs = _hadoop_path(spark, data_dir)
    digest = hashlib.sha1(fs.makeQualified(hpath).toString().encode()).hexdigest()[:12]
    tag = spark.conf.get(STATE_TAG_CONF, "")
    return f"{digest}-{STATE_FORMAT}" + (f"-{tag}" if tag else "")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming state needs a shared folder")
    return root.rstrip("/")


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with a declared schema; no rows where nothing has been stored yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Store ``rows`` as the partition ``batch``; writing the same batch again replaces it."""
    (
        rows.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


class BarStore:
    """The maintained bars table and its side tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.quarantine_path = f"{self.root}/quarantine"
        self.log_path = f"{self.root}/applied"
        self.compactions_path = f"{self.root}/compactions"

    @classmethod
    def for_source(cls, spark: SparkSession, name: str, data_dir: str, database: str = DEFAULT_DATABASE) -> "BarStore":
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return cls(spark, f"{warehouse}/{database}.db/{name}_{state_key(spark, data_dir)}")

    def compactions(self) -> int:
        """How often the batches have been merged; each time the table moves to a new folder."""
        return read_stored(self.spark, self.compactions_path, "number int").agg(F.coalesce(F.max("number"), F.lit(0))).head()[0]

    def bars_path(self, compaction: int | None = None) -> str:
        return f"{self.root}/bars/{self.compactions() if compaction is None else compaction}"

    def delivered(self) -> DataFrame:
        """Stored bars of all batches, before one is chosen per (symbol, date)."""
        return read_stored(self.spark, self.bars_path(), STORE_SCHEMA)

    def bars(self) -> DataFrame:
        """The current bar per (symbol, date), with the clean bars table's columns."""
        return bars_columns(current_bars(self.delivered()))

    def upsert(self, winners: DataFrame, batch: str) -> None:
        """Store a batch's winners per (symbol, date) (``daily_winners`` output)."""
        write_batch(winners.select(*STORE_COLUMNS), self.bars_path(), batch)

    def compact(self) -> None:
        """Merge all batches into one, in a new folder; readers see it once its number is logged.

        Run it while no other job writes to the table. The old folder stays for readers that have begun.
        """
        number = self.compactions() + 1
        write_batch(current_bars(self.delivered()), self.bars_path(number), "compacted")
        self.spark.range(1).select(F.lit(number).alias("number")).write.mode("append").parquet(self.compactions_path)

    def quarantine(self, raw: DataFrame, batch: str) -> None:
        """Record a batch's invalid rows."""
        write_batch(quarantine_bars(raw), self.quarantine_path, batch)

    def apply_raw(self, raw: DataFrame, instruments: DataFrame, batch: str) -> None:
        """Quarantine a batch's invalid rows and store its valid ones."""
        self.quarantine(raw, batch)
        self.upsert(daily_winners(raw, instruments), batch)


def current_bars(delivered: DataFrame) -> DataFrame:
    return _latest(delivered, ["symbol", "date"], [*BAR_VALUE_COLUMNS, "fetched_at", "delivery_id"])
