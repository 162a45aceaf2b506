"""Vendor bars: typed scans, validation, quarantine and the clean daily bars table.

A raw bar's trading date is the calendar date of ``bar_time`` in the zone of
its instrument (UTC when the symbol has no instruments row). A delivery may
repeat or correct earlier bars; the clean table keeps, per symbol and trading
date, the valid bar delivered last (latest ``fetched_at``, then greatest
``delivery_id``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import local_date
from marketframe.operators.sizing import partition_by_series
from marketframe.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

DEFAULT_ZONE = "UTC"


def nan_to_null(c: str) -> Column:
    """Vendor gaps arrive as NaN; Spark windows and aggregates want NULL."""
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def with_zone(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach each symbol's zone; symbols without an instruments row get UTC.

    ``instruments`` holds one row per symbol, so the left join keeps every bar.
    Spark picks the join strategy from the table's size.
    """
    zones = instruments.select("symbol", "zone")
    return raw.join(zones, "symbol", "left").withColumn(
        "zone", F.coalesce(F.col("zone"), F.lit(DEFAULT_ZONE))
    )


def trading_dates(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every raw bar with its zone and trading date, repeats included."""
    return with_zone(raw.select("symbol", "bar_time"), instruments).select(
        "symbol", "bar_time", "zone", local_date("bar_time", "zone").alias("trading_date")
    )


def violation(prefix: str = "") -> Column:
    """The first validation rule a raw bar breaks, or NULL for a valid bar.

    Rules in order: a price (open, high, low, close) is null or NaN; a price is
    <= 0; high < low. NaN needs its own test because Spark orders NaN above
    every number, so ``NaN > 0`` is true.
    """
    prices = [F.col(prefix + p) for p in PRICE_COLUMNS]
    missing = reduce(lambda a, b: a | b, [p.isNull() | F.isnan(p) for p in prices])
    nonpositive = reduce(lambda a, b: a | b, [p <= 0 for p in prices])
    return (
        F.when(missing, F.lit("missing_price"))
        .when(nonpositive, F.lit("nonpositive_price"))
        .when(F.col(prefix + "high") < F.col(prefix + "low"), F.lit("high_below_low"))
    )


def quarantine_bars(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, repeats included, with the first rule broken."""
    return raw.select(
        "symbol", "bar_time", "delivery_id", "fetched_at", violation().alias("reason")
    ).where(F.col("reason").isNotNull())


def valid_bars(raw: DataFrame) -> DataFrame:
    return raw.where(violation().isNull())


def _latest(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key, the row with the greatest (fetched_at, delivery_id), then payload.

    ``max`` over a struct led by the two ordering keys is a sort-based aggregate
    (its buffer is a struct): a task sorts all rows that it gets. Trailing
    payload fields only order verbatim copies, which are equal anyway.
    """
    order = ["fetched_at", "delivery_id"] + [c for c in payload if c not in ("fetched_at", "delivery_id")]
    return df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_w")).select(*keys, "_w.*")


def daily_winners(raw: DataFrame, instruments: DataFrame, extra_keys: tuple[str, ...] = (), rows: int | None = None) -> DataFrame:
    """Per (symbol, trading date) the valid bar delivered last, with its delivery.

    Two aggregation levels: first per (symbol, bar_time), which removes the bulk
    of repeated deliveries without a join; then the zone is attached to the
    reduced rows and the winner per (symbol, trading date) is taken. The max is
    associative, so the two levels give the same winner as one. The reduced
    rows (at most one per symbol and instant, so no symbol is hot any more) are
    hash-partitioned by symbol: the second level and every later per-symbol
    window then need no further shuffle, and a sort-merge join with a large
    instruments table reuses that partitioning. Columns: the
    bar values, fetched_at and delivery_id. ``extra_keys`` (such as a batch
    label) are kept as further grouping keys in front; a symbol may then have many
    rows a day, so these are partitioned by symbol and date. ``rows``, the number of raw
    rows if known, keeps the rows of one task few enough for its memory at both levels. The
    raw rows are therefore partitioned before they are grouped: a scan task would sort its whole share of the files.
    """
    extra = list(extra_keys)
    payload = list(BAR_VALUE_COLUMNS) + ["fetched_at", "delivery_id"]
    valid = valid_bars(raw)
    if not extra:
        valid = partition_by_series(valid, rows, ["symbol", "bar_time"])
    per_instant = _latest(valid, [*extra, "symbol", "bar_time"], payload)
    if not extra:
        per_instant = partition_by_series(per_instant, rows)
    dated = with_zone(per_instant, instruments).withColumn("date", local_date("bar_time", "zone"))
    if extra:
        dated = dated.repartition("symbol", "date")
    return _latest(dated, [*extra, "symbol", "date"], payload)


def bars_columns(df: DataFrame) -> DataFrame:
    """The clean bars table's columns; NaN dividends and splits become NULL."""
    return df.select(
        "symbol",
        "date",
        *PRICE_COLUMNS,
        "volume",
        nan_to_null("dividends"),
        nan_to_null("stock_splits"),
        "fetched_at",
    )


def ingest_bars(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """The clean daily bars table: one valid, latest-delivered bar per (symbol, date)."""
    return bars_columns(daily_winners(raw, instruments, rows=raw.count()))


def scan_bars(
    raw: DataFrame,
    instruments: DataFrame,
    symbols: list[str] | None = None,
    start: str | None = "2017-01-01",
) -> DataFrame:
    """Typed raw bars for ``symbols`` (all when None) with a trading date on or after ``start``.

    One row per raw row, repeats included; NaN in any double column becomes
    NULL; no validation and no choice among deliveries. A loose bound on
    ``bar_time`` (two days before ``start``) reaches the Parquet scan; the exact
    bound on the zoned trading date is applied after the zone is known.
    """
    df = raw
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        df = df.where(F.col("bar_time") >= F.to_timestamp(F.date_sub(F.lit(start).cast("date"), 2)))
    df = with_zone(df, instruments).withColumn("date", local_date("bar_time", "zone"))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    return df.select(
        "symbol",
        "date",
        *[nan_to_null(c) for c in PRICE_COLUMNS],
        "volume",
        nan_to_null("dividends"),
        nan_to_null("stock_splits"),
        "delivery_id",
        "fetched_at",
    )
