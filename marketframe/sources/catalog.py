"""Catalog tables: create the database, overwrite a table, read it back.

Writing a result and reading it back by name also cuts the plan's lineage, so
later stages restart from stored files, not from the raw scan, when an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "marketframe"


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"`{database}`.`{name}`"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_location(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str:
    """Folder of a table under the session's warehouse directory."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db/{name}"


def save_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite table ``database.name`` with ``df`` (data and schema) and return it read back.

    The table is written to its warehouse folder by path, so an overwrite
    also succeeds when files remain from a session whose catalog is gone.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    writer = (
        df.write.mode("overwrite")
        .option("overwriteSchema", "true")
        .option("path", table_location(spark, name, database))
        .format("parquet")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(name, database))
    return spark.table(qualified(name, database))


def read_table(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return spark.table(qualified(name, database))


def list_schema(df: DataFrame) -> DataFrame:
    """Column names and Spark SQL type names in order, as a small DataFrame."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, type string")
