"""Jobs whose results are metadata or catalog state."""

import os

import pytest

from marketframe.functions.names import NameCollision, normalized_names
from marketframe.plans import bars, incremental
from marketframe.sources.catalog import qualified
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_bars_schema_lists_the_clean_columns(spark, data_dir):
    rows = [tuple(r) for r in bars.bars_schema(spark, data_dir).orderBy("position").collect()]
    assert rows == [
        (1, "symbol", "string"), (2, "date", "date"), (3, "open", "double"), (4, "high", "double"),
        (5, "low", "double"), (6, "close", "double"), (7, "volume", "bigint"), (8, "dividends", "double"),
        (9, "stock_splits", "double"), (10, "fetched_at", "timestamp"),
    ]


def test_normalized_names_of_the_landed_table(spark, data_dir):
    rows = bars.normalized_column_names(spark, data_dir).orderBy("position").collect()
    assert [r["raw_name"] for r in rows] == spark.read.parquet(os.path.join(data_dir, "raw_bars.parquet")).columns
    assert all(r["name"] == r["raw_name"] for r in rows)
    assert [n for _, _, n in normalized_names([r["name"] for r in rows])] == [r["name"] for r in rows]
    with pytest.raises(NameCollision):
        normalized_names(["Stock Splits", "stock_splits"])


def test_publish_keeps_older_versions(spark, data_dir):
    first = incremental.publish_dataset_version(spark, data_dir).collect()
    second = incremental.publish_dataset_version(spark, data_dir).collect()
    assert len(second) == len(first) + 1
    assert all(r["reads_back"] for r in second)
    assert [r["is_current"] for r in second].count(True) == 1 and second[-1]["is_current"]
    assert spark.table(qualified("training")).count() == second[-1]["n_rows"]
