"""Search a table in parts: each part is indexed by one task, which then answers all queries as they stream by."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def part_of(key: str, parts: int) -> Column:
    """The part that a row belongs to, by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def search_parts(rows: DataFrame, queries: DataFrame, parts: int, index: Callable[[pa.Table], object], answer: Callable[[object, pa.Table], list[tuple]], schema: str) -> DataFrame:
    """What ``answer`` finds for every query in every part.

    ``rows`` has a column ``part`` (0 to ``parts`` - 1) beside those of ``queries``. ``index`` gets all rows of a part, ``answer`` what it
    made of them and some of the queries. Rows travel once, queries once per part; a task holds one part and a batch of queries.
    """
    columns = queries.columns
    held = rows.select("part", F.lit(False).alias("asks"), *columns)
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), *columns)
    out = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, made = [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting.append(table.filter(pc.invert(table["asks"])))
            asked = table.filter(table["asks"])
            if not len(asked):
                continue
            if made is None:
                own = pa.concat_tables(waiting).combine_chunks()
                if not len(own):
                    return
                made = index(own)
            waiting = []
            found = answer(made, asked.combine_chunks())
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * len(out), out)], schema=out)

    # a part's own rows come before the queries
    return held.unionByName(sent).repartitionById(parts, F.col("part")).sortWithinPartitions("asks").mapInArrow(run, schema)
