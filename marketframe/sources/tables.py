"""Schema-checked readers for the landed Parquet tables.

A landed folder holds one ``<name>.parquet`` per table. Reading first compares
the file's footer schema with the declared one (a metadata read, no data), then
scans with the declared schema so Spark never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketframe import schemas


#: Bytes of the files that a micro-batch of a stream takes.
BATCH_BYTES = 1024**3


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name!r}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Check ``path`` against ``schema``, then scan it with that schema."""
    check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class LandedTables:
    """The landed tables of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_declared(self.spark, table_path(self.data_dir, name), schemas.INPUTS[name], name)

    def stream(self, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
        """The same table as a streaming source with the declared schema.

        A micro-batch takes as many files as fit ``max_bytes_per_trigger``, so its fixed cost is not paid for every small file.

        A table landed as a folder of files streams file by file; a table
        landed as one file streams from its folder, filtered to that file.
        """
        path = table_path(self.data_dir, name)
        check_schema(self.spark.read.parquet(path).schema, schemas.INPUTS[name], name)
        reader = self.spark.readStream.schema(schemas.INPUTS[name]).option("maxBytesPerTrigger", max_bytes_per_trigger)
        if _is_dir(self.spark, path):
            return reader.parquet(path)
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.data_dir)

    def raw_bars(self) -> DataFrame:
        return self.read("raw_bars")

    def instruments(self) -> DataFrame:
        return self.read("instruments")

    def macro_series(self) -> DataFrame:
        return self.read("macro_series")

    def macro_releases(self) -> DataFrame:
        return self.read("macro_releases")

    def corporate_events(self) -> DataFrame:
        return self.read("corporate_events")

    def company_reports(self) -> DataFrame:
        return self.read("company_reports")

    def forecast_runs(self) -> DataFrame:
        return self.read("forecast_runs")

    def exchange_holidays(self) -> DataFrame:
        return self.read("exchange_holidays")

    def model_weights(self) -> DataFrame:
        return self.read("model_weights")
