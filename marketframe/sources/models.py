"""A store for fitted linear models: one table per model, one row per term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.catalog import DEFAULT_DATABASE, save_table, table_location

SCHEMA = "term string, weight double"


def save_model(spark: SparkSession, name: str, terms: dict[str, float], database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store a model, replacing an earlier one of that name. A model without terms predicts nothing."""
    rows = spark.createDataFrame([(t, float(w)) for t, w in terms.items()], SCHEMA)
    return save_table(rows.coalesce(1), f"model_{name}", database)


def load_model(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> dict[str, float]:
    """A stored model's weight by term. Read from its folder, so that a later session finds it whatever its catalog knows."""
    rows = spark.read.schema(SCHEMA).parquet(table_location(spark, f"model_{name}", database))
    return {r.term: r.weight for r in rows.collect()}


def model_exists(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> bool:
    """Whether a model of that name has been stored completely."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_location(spark, f'model_{name}', database)}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)
