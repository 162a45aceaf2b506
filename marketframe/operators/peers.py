"""Peer enrichment: another instrument's bar and return on each spine date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.names import ticker_suffix, unique_mapping
from marketframe.operators.asof import bounded_by_calendar
from marketframe.operators.windows import TIME, add_simple_returns
from marketframe.schemas import BAR_VALUE_COLUMNS


def peer_table(bars: DataFrame, peers: Sequence[str], columns: Sequence[str] = BAR_VALUE_COLUMNS) -> DataFrame:
    """One row per date with ``<col>_<peer>`` and ``returns_<peer>`` for each peer.

    Returns are computed on each peer's own calendar before the pivot, so a
    spine day after a peer's holiday compares with the peer's previous bar.
    """
    peers = list(peers)
    mapping = unique_mapping(peers, ticker_suffix)
    own = add_simple_returns(bars.where(F.col("symbol").isin(peers)))
    aggs = []
    for p in peers:
        hit = F.col("symbol") == F.lit(p)
        for c in list(columns) + ["returns"]:
            aggs.append(F.max(F.when(hit, F.col(c))).alias(f"{c}_{mapping[p]}"))
    return own.groupBy(TIME).agg(*aggs)


def attach_peers(
    spine: DataFrame, bars: DataFrame, peers: Sequence[str], columns: Sequence[str] = BAR_VALUE_COLUMNS, by_day: bool = False
) -> DataFrame:
    """Left-join each peer's bar and own-calendar return onto the spine by date.

    A spine date without a peer bar gets NULLs; nothing is filled. With ``by_day`` the rows of a day come
    together: the spine is shuffled once more, while it is still narrow, and a columnar file then holds the
    peers' values once per day instead of once per row. That pays with many peers.
    """
    table = peer_table(bars, peers, columns)
    added = [c for c in table.columns if c != TIME]
    # a merge join leaves its rows sorted by date
    table = table.hint("merge") if by_day else bounded_by_calendar(table)
    return spine.join(table, TIME, "left").select(*spine.columns, *added)


def market_return(returns: DataFrame, market: str = "^QMX") -> DataFrame:
    """Each row's return beside the market's return on the same date, and the excess."""
    mkt = returns.where(F.col("symbol") == market).select(TIME, F.col("returns").alias("market_return"))
    out = returns.join(bounded_by_calendar(mkt), TIME, "left").select(*returns.columns, "market_return")
    return out.withColumn("excess_return", F.col("returns") - F.col("market_return"))
