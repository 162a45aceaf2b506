"""Per-symbol streaming state for incremental scoring.

The state of a symbol is its latest bar (date, delivery order and values).
For each micro-batch the symbol's incoming bars are sorted by date: a bar for
a new day is scored from the latest bar and becomes the latest; a corrected
copy of the latest bar replaces it when delivered later; a bar older than the
latest is late and is emitted as such so the sink can rescore it from the
bars table. Every incoming bar is also emitted so the sink can keep that
table current.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketframe.schemas import BAR_VALUE_COLUMNS
from marketframe.sources.bars import valid_bars, with_zone
from marketframe.functions.dates import local_date

EVENT_SCHEMA = (
    "symbol string, date date, kind string, prev_date date, predictions double, "
    "open double, high double, low double, close double, volume bigint, dividends double, "
    "stock_splits double, fetched_at timestamp, delivery_id bigint"
)
STATE_SCHEMA = (
    "date date, fetched_at timestamp, delivery_id bigint, open double, high double, low double, "
    "close double, volume double, dividends double, stock_splits double"
)


def _predictions(model: dict[str, float], bars: pd.DataFrame) -> pd.Series:
    """The model's answer for each bar, NaN where a value that it uses is missing."""
    total = pd.Series(float(model.get("intercept", 0.0)), bars.index)
    for term, weight in model.items():
        if term != "intercept":
            total += float(weight) * (bars[term].astype(float) if term in bars else np.nan)
    return total


def score_symbol(model: dict[str, float]):
    columns = [c.split(" ")[0] for c in EVENT_SCHEMA.split(", ")]
    kept = [c.split(" ")[0] for c in STATE_SCHEMA.split(", ")]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        winners = None
        for rows in batches:  # never more than one bar per date is held beside the rows being read
            rows = rows if winners is None else pd.concat([winners, rows], ignore_index=True)
            winners = rows.sort_values(["date", "fetched_at", "delivery_id"], kind="mergesort").groupby("date", sort=True).tail(1)
        yield winners.assign(kind="bar", volume=winners["volume"].astype("Int64")).reindex(columns=columns)
        chain = winners[kept]
        if state.exists:
            latest = pd.DataFrame([state.get], columns=kept)
            date, *order = latest.loc[0, ["date", "fetched_at", "delivery_id"]]
            late = winners[winners["date"] < date]
            if len(late):
                yield late[["symbol", "date"]].assign(kind="late").reindex(columns=columns)
            same = chain[chain["date"] == date]
            if len(same) and tuple(same.iloc[0][["fetched_at", "delivery_id"]]) > tuple(order):
                latest = same
            newer = chain[chain["date"] > date]
            chain = pd.concat([latest, newer], ignore_index=True) if len(newer) else latest
        if len(chain) > 1:
            before = chain.iloc[:-1].reset_index(drop=True)
            scored = pd.DataFrame({"symbol": key[0], "date": chain["date"].to_numpy()[1:], "kind": "scored", "prev_date": before["date"]})
            yield scored.assign(predictions=_predictions(model, before)).reindex(columns=columns)
        last = chain.iloc[-1]
        state.update((last["date"], last["fetched_at"], int(last["delivery_id"]), *[None if pd.isna(last[c]) else float(last[c]) for c in BAR_VALUE_COLUMNS]))

    return step


def scoring_events(raw_stream: DataFrame, instruments: DataFrame, model: dict[str, float]) -> DataFrame:
    """Stream of bar, scored and late events, with per-symbol state."""
    dated = with_zone(valid_bars(raw_stream), instruments).withColumn("date", local_date("bar_time", "zone"))
    rows = dated.select("symbol", "date", *BAR_VALUE_COLUMNS, "fetched_at", "delivery_id")
    return rows.groupBy("symbol").applyInPandasWithState(
        score_symbol(model), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def events_only(events: DataFrame, kind: str) -> DataFrame:
    return events.where(F.col("kind") == kind)
