"""Bring untyped vendor tables, whose values are all text, to a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.names import normalize_columns
from marketframe.sources.catalog import save_table


def typed_records(export: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns of ``export``, and ``misfits``: column and text of every value that doesn't fit.

    Column names are normalised first. Empty text, and 'NaN' outside text columns, are
    missing values and become null.
    """
    export = normalize_columns(export)
    numbers_and_times = [f for f in declared if not isinstance(f.dataType, T.StringType)]
    missing = {f.name: ("", "NaN") if f in numbers_and_times else ("",) for f in declared}
    texts = export.select(*[F.when(~F.col(c).isin(*none), F.col(c)).alias(c) for c, none in missing.items()])
    values = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared]
    # inline keeps Spark from moving a filter on the misfits below this step, where it would make and cast every text anew
    records = texts.select(F.inline(F.array(F.struct(*values, F.struct(*[f.name for f in numbers_and_times]).alias("_texts")))))
    misfits = [
        F.when(F.col("_texts")[f.name].isNotNull() & F.col(f.name).isNull(), F.struct(F.lit(f.name).alias("column"), F.col("_texts")[f.name].alias("text")))
        for f in numbers_and_times
    ]
    return records.select(*declared.names, F.array_compact(F.array(*misfits)).alias("misfits"))


def conform(export: DataFrame, declared: T.StructType, misfit_table: str) -> DataFrame:
    """Records that fit ``declared``; the others go to ``misfit_table``, whole and with what is wrong."""
    records = typed_records(export, declared)
    save_table(records.where(F.size("misfits") > 0), misfit_table)
    return records.where(F.size("misfits") == 0).drop("misfits")
