"""Declared schemas of the landed input tables and of the tables we produce.

Inputs are checked against these before any data is read, so a vendor change
in a column's type fails loudly at the boundary instead of deep in a plan.
"""

from pyspark.sql import types as T

_S, _D, _L, _TS, _NTZ, _DT = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.TimestampType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")

RAW_BARS = _schema(
    ("symbol", _S), ("bar_time", _TS), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("volume", _L), ("dividends", _D), ("stock_splits", _D),
    ("delivery_id", _L), ("fetched_at", _TS),
)

INSTRUMENTS = _schema(
    ("symbol", _S), ("asset_class", _S), ("exchange", _S), ("zone", _S),
    ("currency", _S), ("name", _S), ("description", _S), ("listed_on", _DT),
    ("delisted_on", _DT), ("sector", _S),
)

MACRO_SERIES = _schema(
    ("series_id", _S), ("title", _S), ("frequency", _S), ("units", _S),
    ("seasonal_adjustment", _S), ("region", _S), ("notes", _S),
)

MACRO_RELEASES = _schema(
    ("series_id", _S), ("obs_date", _DT), ("realtime_start", _NTZ), ("value", _D),
)

CORPORATE_EVENTS = _schema(
    ("event_id", _L), ("symbol", _S), ("event_date", _DT), ("kind", _S),
    ("amount", _D), ("announced_at", _TS),
)

COMPANY_REPORTS = _schema(
    ("report_id", _L), ("symbol", _S), ("period_end", _DT), ("filed_at", _TS),
    ("eps", _D), ("revenue", _D), ("cash", _D), ("shares_out", _L), ("rating", _S),
)

FORECAST_RUNS = _schema(
    ("run_id", _L), ("model_name", _S), ("symbol", _S), ("ds", _NTZ),
    ("returns", _D), ("returns_lower", _D), ("returns_upper", _D), ("created_at", _TS),
)

EXCHANGE_HOLIDAYS = _schema(("exchange", _S), ("holiday_date", _DT), ("name", _S))

MODEL_WEIGHTS = _schema(("model_id", _S), ("term", _S), ("weight", _D))

INPUTS = {
    "raw_bars": RAW_BARS,
    "instruments": INSTRUMENTS,
    "macro_series": MACRO_SERIES,
    "macro_releases": MACRO_RELEASES,
    "corporate_events": CORPORATE_EVENTS,
    "company_reports": COMPANY_REPORTS,
    "forecast_runs": FORECAST_RUNS,
    "exchange_holidays": EXCHANGE_HOLIDAYS,
    "model_weights": MODEL_WEIGHTS,
}

# The clean daily bars table: one row per (symbol, date).
BARS = _schema(
    ("symbol", _S), ("date", _DT), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("volume", _L), ("dividends", _D), ("stock_splits", _D),
    ("fetched_at", _TS),
)

# The releases table: one row per (series_id, obs_date, release_date).
RELEASES = _schema(
    ("series_id", _S), ("obs_date", _DT), ("release_date", _DT), ("value", _D),
)

QUARANTINE = _schema(
    ("symbol", _S), ("bar_time", _TS), ("delivery_id", _L), ("fetched_at", _TS),
    ("reason", _S),
)
