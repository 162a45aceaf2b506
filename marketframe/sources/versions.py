"""Named, described dataset versions behind a stable view.

Each publish writes the dataset to its own version folder, records the
version (number, comment, row count) in a version log, creates a catalog
table for it with the comment, and only then points the stable view at it,
so readers never see a half-written version. Older versions stay readable, and
each can be checked against the row count and checksum logged when it was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.catalog import DEFAULT_DATABASE, ensure_database, qualified
from marketframe.streaming.store import _exists


def content(rows: DataFrame) -> tuple:
    """Row count and a checksum that doesn't depend on the rows' order, from one pass."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return tuple(rows.agg(F.count(F.lit(1)), F.coalesce(total, F.lit(0).cast("decimal(38,0)"))).head())


class DatasetVersions:
    def __init__(self, spark: SparkSession, name: str, root: str, database: str = DEFAULT_DATABASE):
        self.spark, self.name, self.root, self.database = spark, name, root.rstrip("/"), database
        self.log_path = f"{self.root}/_versions"

    def versions(self) -> DataFrame:
        return self.spark.read.parquet(self.log_path)

    def _next_version(self) -> int:
        if not _exists(self.spark, self.log_path):
            return 1
        return int(self.versions().agg(F.max("version")).first()[0]) + 1

    def path(self, version: int) -> str:
        return f"{self.root}/v{version}"

    def table(self, version: int) -> str:
        return f"{self.name}_v{version}"

    def publish(self, df: DataFrame, comment: str) -> int:
        """Store ``df`` as the next version and return its number. ``df`` is read twice: to write it, and for its checksum."""
        spark = self.spark
        version = self._next_version()
        df.write.mode("overwrite").parquet(self.path(version))
        entry = spark.createDataFrame(
            [(self.name, version, comment, *content(df), self.path(version))],
            "dataset string, version int, comment string, n_rows bigint, checksum decimal(38,0), path string",
        ).withColumn("published_at", F.current_timestamp())
        entry.write.mode("append").parquet(self.log_path)
        ensure_database(spark, self.database)
        table = qualified(self.table(version), self.database)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{self.path(version)}'")
        spark.sql(f"COMMENT ON TABLE {table} IS '{comment.replace(chr(39), chr(39) * 2)}'")
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(self.name, self.database)} AS SELECT * FROM {table}")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            return self.spark.table(qualified(self.name, self.database))
        return self.spark.read.parquet(self.path(version))

    def unchanged(self, version: int) -> bool:
        """Whether a version still reads back as it was published."""
        logged = self.versions().where(F.col("version") == version).select("n_rows", "checksum").head()
        return logged is not None and tuple(logged) == content(self.read(version))
