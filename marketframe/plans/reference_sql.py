"""DuckDB SQL that states what several jobs return, used to test them.

Each constant is a complete query over views named like the landed tables
(raw_bars, instruments, macro_releases, ...). The shared pieces below are
common table expressions composed into the per-query statements. NaN is
recognised by its text form, which DuckDB evaluates the same way wherever a
filter is placed.
"""

from marketframe.functions.names import series_suffix
from marketframe.sources.releases import NATIONAL_SERIES


def _nan_null(col: str, src: str = "r") -> str:
    return f"CASE WHEN {src}.{col}::VARCHAR ILIKE '%nan%' THEN NULL ELSE {src}.{col} END AS {col}"


# Clean daily bars: per symbol and trading date in the instrument's zone, the
# valid bar delivered last (latest fetched_at, then greatest delivery_id).
CLEAN_BARS_CTE = f"""
typed_bars AS (
  SELECT r.symbol, r.bar_time, r.delivery_id, r.fetched_at, r.volume,
         {_nan_null('open')}, {_nan_null('high')}, {_nan_null('low')}, {_nan_null('close')},
         {_nan_null('dividends')}, {_nan_null('stock_splits')},
         coalesce(i.zone, 'UTC') AS zone,
         CAST(timezone(coalesce(i.zone, 'UTC'), r.bar_time) AS DATE) AS date
  FROM raw_bars r LEFT JOIN instruments i ON i.symbol = r.symbol
), ranked_bars AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, date ORDER BY fetched_at DESC, delivery_id DESC) AS rn
  FROM typed_bars
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
), bars AS (
  SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits, fetched_at
  FROM ranked_bars WHERE rn = 1
)"""

# Same-day returns on each symbol's own calendar.
RETURNS_CTE = """
rets AS (
  SELECT symbol, date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS returns
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
)"""

# Chronological 70/15/15 split of the bars with same-day returns.
SPLIT_CTE = """
split_rows AS (
  SELECT symbol, date, returns,
         CASE WHEN rn <= floor(n * 0.7::DOUBLE) THEN 'train'
              WHEN rn <= floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'val'
              ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
               count(*) OVER (PARTITION BY symbol) AS n FROM rets)
)"""

# Releases table and one release per series and publication day.
RELEASES_CTE = f"""
typed_releases AS (
  SELECT r.series_id, r.obs_date, r.realtime_start, CAST(r.realtime_start AS DATE) AS release_date,
         {_nan_null('value')}
  FROM macro_releases r
), releases AS (
  SELECT series_id, obs_date, release_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date, release_date
                                 ORDER BY realtime_start DESC) AS rn
    FROM typed_releases) WHERE rn = 1
), reduced AS (
  SELECT series_id, release_date, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, release_date ORDER BY obs_date DESC) AS rn
    FROM releases) WHERE rn = 1
)"""


def _with(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


INGEST_BARS = _with(CLEAN_BARS_CTE, select="SELECT * FROM bars")

SCAN_BARS = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits, delivery_id, fetched_at
FROM typed_bars WHERE date >= DATE '2017-01-01'""",
)

QUARANTINE_BARS = f"""
SELECT symbol, bar_time, delivery_id, fetched_at,
  CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
       WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
       WHEN high < low THEN 'high_below_low' END AS reason
FROM (SELECT r.symbol, r.bar_time, r.delivery_id, r.fetched_at,
             {_nan_null('open')}, {_nan_null('high')}, {_nan_null('low')}, {_nan_null('close')}
      FROM raw_bars r)
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
   OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR high < low
"""

TO_TRADING_DATE = _with(CLEAN_BARS_CTE, select="SELECT symbol, bar_time, zone, date AS trading_date FROM typed_bars")

SERIES_EXTENT = _with(
    CLEAN_BARS_CTE,
    select="SELECT symbol, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY symbol",
)

SIMPLE_RETURNS = _with(CLEAN_BARS_CTE, RETURNS_CTE, select="SELECT symbol, date, close, returns FROM rets")

NEXT_RETURN_TARGET = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, close,
  CASE WHEN close <> 0 THEN lead(close) OVER (PARTITION BY symbol ORDER BY date) / close - 1 END AS target
FROM bars""",
)

LOG_RETURNS = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, close,
  CASE WHEN p <> 0 AND close / p > 0 THEN ln(close / p) END AS log_return
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS p FROM bars)""",
)

LAG_FEATURES = _with(
    CLEAN_BARS_CTE,
    select="SELECT symbol, date, "
    + ", ".join(
        f"lag({c}) OVER w AS {c}" for c in ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
    )
    + " FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)",
)

FORWARD_FILL = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, close_qmx,
  last_value(close_qmx IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_qmx_filled
FROM (SELECT b.symbol, b.date, q.close AS close_qmx
      FROM bars b LEFT JOIN bars q ON q.symbol = '^QMX' AND q.date = b.date)""",
)

CALENDAR_FEATURES = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  CAST(day(date) AS INT) AS dayOfMonth, CAST(isodow(date) - 1 AS INT) AS dayOfWeek FROM bars""",
)

SEASONAL_FEATURES = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, CAST(dayofyear(date) AS INT) AS day_of_year, CAST(weekofyear(date) AS INT) AS iso_week,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (3, 4, 5) THEN 'spring'
       WHEN month(date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season FROM bars""",
)

CHRONOLOGICAL_SPLIT = _with(CLEAN_BARS_CTE, RETURNS_CTE, SPLIT_CTE, select="SELECT symbol, date, split FROM split_rows")

HEAD_PER_SYMBOL = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k FROM bars) WHERE k <= 95""",
)

HORIZON_RETURNS = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date,
  CASE WHEN p5 <> 0 AND close / p5 > 0 THEN ln(close / p5) END AS cum_log_return,
  CASE WHEN close <> 0 THEN n5 / close - 1 END AS target_h
FROM (SELECT *, lag(close, 5) OVER w AS p5, lead(close, 5) OVER w AS n5
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date))""",
)

DIRECTION_LABEL = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    select="SELECT symbol, date, returns, CAST(CASE WHEN returns > 0 THEN 1 WHEN returns <= 0 THEN 0 END AS INT) AS label FROM rets",
)

ROLLING_STATS = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date,
  CASE WHEN c = 20 THEN m END AS roll_mean, CASE WHEN c = 20 THEN v END AS roll_var,
  CASE WHEN c = 20 THEN lo END AS roll_min, CASE WHEN c = 20 THEN hi END AS roll_max
FROM (SELECT *, count(*) OVER w AS c, avg(close) OVER w AS m, var_samp(close) OVER w AS v,
             min(close) OVER w AS lo, max(close) OVER w AS hi
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))""",
)

EXPANDING_STATS = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, m AS running_mean, CASE WHEN m <> 0 THEN close / m END AS price_to_mean
FROM (SELECT *, avg(close) OVER (PARTITION BY symbol ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM bars)""",
)

STATIONARIZE = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS diff_close,
  ln(close) AS log_close, sqrt(close) AS sqrt_close FROM bars""",
)

IMPUTE_ROLLING = _with(
    CLEAN_BARS_CTE,
    select="""SELECT symbol, date, volume,
  coalesce(CAST(volume AS DOUBLE), avg(CAST(volume AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS volume_imputed FROM bars""",
)

RELATIVE_RETURNS = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    select="""SELECT r.symbol, r.date, r.returns, m.returns AS market_return, r.returns - m.returns AS excess_return
FROM rets r LEFT JOIN rets m ON m.symbol = '^QMX' AND m.date = r.date""",
)

ROLLING_CORRELATION = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    select="""SELECT symbol, date, CAST(n AS INT) AS n_pairs,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr_60
FROM (SELECT r.symbol, r.date,
        regr_count(r.returns, m.returns) OVER w AS n, regr_sxx(r.returns, m.returns) OVER w AS sxx,
        regr_syy(r.returns, m.returns) OVER w AS syy, regr_sxy(r.returns, m.returns) OVER w AS sxy
      FROM rets r LEFT JOIN rets m ON m.symbol = '^QMX' AND m.date = r.date
      WINDOW w AS (PARTITION BY r.symbol ORDER BY r.date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))""",
)

INGEST_RELEASES = _with(RELEASES_CTE, select="SELECT * FROM releases")

SCAN_RELEASES = _with(
    RELEASES_CTE,
    select="SELECT series_id, obs_date, release_date, value FROM typed_releases WHERE series_id IN ("
    + ", ".join(f"'{s}'" for s in NATIONAL_SERIES)
    + ") AND release_date <= DATE '2026-06-30'",
)

LATEST_PER_RELEASE = _with(RELEASES_CTE, select="SELECT series_id, release_date, obs_date, value FROM reduced")

TO_RELEASE_DATE = f"""
SELECT series_id, obs_date, CAST(realtime_start AS DATE) AS release_date,
  CAST(CAST(realtime_start AS DATE) AS TIMESTAMP) AS release_ts, strftime(obs_date, '%Y-%m-%d') AS obs_text,
  {_nan_null('value')}
FROM macro_releases r
"""


def _asof_macro_select(op: str) -> str:
    cols, joins = [], []
    for i, s in enumerate(NATIONAL_SERIES):
        suf = series_suffix(s)
        joins.append(
            f"ASOF LEFT JOIN (SELECT release_date, obs_date FROM reduced WHERE series_id = '{s}') d{i} "
            f"ON b.date {op} d{i}.release_date"
        )
        joins.append(
            f"ASOF LEFT JOIN (SELECT release_date, value FROM reduced WHERE series_id = '{s}' AND value IS NOT NULL) v{i} "
            f"ON b.date {op} v{i}.release_date"
        )
        cols += [f"d{i}.obs_date AS date_{suf}", f"v{i}.value AS value_{suf}"]
    return "SELECT b.symbol, b.date, " + ", ".join(cols) + " FROM bars b " + " ".join(joins)


ATTACH_MACRO_ASOF = _with(CLEAN_BARS_CTE, RELEASES_CTE, select=_asof_macro_select(">="))

ATTACH_MACRO_ASOF_STRICT = _with(CLEAN_BARS_CTE, RELEASES_CTE, select=_asof_macro_select(">"))


def _exact_macro_select() -> str:
    inner, outer = [], []
    for s in NATIONAL_SERIES:
        suf = series_suffix(s)
        inner.append(f"max(CASE WHEN series_id = '{s}' THEN obs_date END) AS date_{suf}")
        inner.append(f"max(CASE WHEN series_id = '{s}' THEN value END) AS value_{suf}")
        for c in (f"date_{suf}", f"value_{suf}"):
            outer.append(f"last_value({c} IGNORE NULLS) OVER w AS {c}")
    return (
        "SELECT symbol, date, " + ", ".join(outer) + " FROM (SELECT b.symbol, b.date, p.* EXCLUDE (release_date) "
        "FROM bars b LEFT JOIN (SELECT release_date, " + ", ".join(inner) + " FROM reduced GROUP BY release_date) p "
        "ON p.release_date = b.date) WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )


ATTACH_MACRO_EXACT = _with(CLEAN_BARS_CTE, RELEASES_CTE, select=_exact_macro_select())

MACRO_ASOF_LONG = _with(
    CLEAN_BARS_CTE,
    RELEASES_CTE,
    select="""SELECT g.series_id, g.date, d.obs_date, d.release_date, v.value
FROM (SELECT s.series_id, q.date FROM (SELECT DISTINCT series_id FROM macro_releases) s,
      (SELECT date FROM bars WHERE symbol = '^QMX') q) g
ASOF JOIN (SELECT * FROM reduced) d ON g.series_id = d.series_id AND g.date >= d.release_date
ASOF LEFT JOIN (SELECT * FROM reduced WHERE value IS NOT NULL) v ON g.series_id = v.series_id AND g.date >= v.release_date""",
)

TOMORROW_RETURN_WITH_MACRO = _with(
    CLEAN_BARS_CTE,
    RELEASES_CTE,
    select="""SELECT b.symbol, b.date, b.target, d.obs_date AS cpi_obs_date, v.value AS cpi_value
FROM (SELECT symbol, date,
        CASE WHEN close <> 0 THEN lead(close) OVER (PARTITION BY symbol ORDER BY date) / close - 1 END AS target
      FROM bars) b
ASOF LEFT JOIN (SELECT release_date, obs_date FROM reduced WHERE series_id = 'XCPI') d ON b.date >= d.release_date
ASOF LEFT JOIN (SELECT release_date, value FROM reduced WHERE series_id = 'XCPI' AND value IS NOT NULL) v
  ON b.date >= v.release_date""",
)

_DESCRIBED = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "returns"]

DESCRIBE_BARS = _with(
    CLEAN_BARS_CTE,
    """
described AS (
  SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, CAST(b.volume AS DOUBLE) AS volume,
         b.dividends, b.stock_splits, r.returns
  FROM bars b JOIN (SELECT symbol, date,
      CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS returns
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)) r USING (symbol, date)
)""",
    select="\nUNION ALL\n".join(
        f"""SELECT symbol, '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median,
  quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM described GROUP BY symbol"""
        for c in _DESCRIBED
    ),
)

GROUPED_PROFILE = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    select="""SELECT symbol, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, count(returns) AS n,
  min(returns) AS min_return, max(returns) AS max_return, avg(returns) AS mean_return, var_samp(returns) AS var_return
FROM rets GROUP BY ALL""",
)

HISTOGRAM = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    """
st AS (SELECT symbol, min(returns) AS lo, max(returns) AS hi, (max(returns) - min(returns)) / 20.0 AS w
       FROM rets WHERE returns IS NOT NULL GROUP BY symbol),
binned AS (SELECT r.symbol, CASE WHEN st.w = 0 THEN 1
                  ELSE least(20, 1 + CAST(floor((r.returns - st.lo) / st.w) AS INT)) END AS bin
           FROM rets r JOIN st USING (symbol) WHERE r.returns IS NOT NULL),
counts AS (SELECT symbol, bin, count(*) AS c FROM binned GROUP BY ALL)""",
    select="""SELECT st.symbol, CAST(g.bin AS INT) AS bin, st.lo + (g.bin - 1) * st.w AS lower, st.lo + g.bin * st.w AS upper,
  coalesce(c.c, 0) AS count
FROM st CROSS JOIN (SELECT range AS bin FROM range(1, 21)) g
LEFT JOIN counts c ON c.symbol = st.symbol AND c.bin = g.bin""",
)

QUANTILE_HISTOGRAM = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    select="""SELECT symbol, CAST(bin AS INT) AS bin, min(returns) AS lower, max(returns) AS upper, count(*) AS count
FROM (SELECT symbol, returns, ntile(10) OVER (PARTITION BY symbol ORDER BY returns, date) AS bin
      FROM rets WHERE returns IS NOT NULL) GROUP BY ALL""",
)

DISTRIBUTION_SHAPE = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    """
mom AS (SELECT symbol, count(*) AS n, avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4
        FROM (SELECT symbol, returns - avg(returns) OVER (PARTITION BY symbol) AS d
              FROM rets WHERE returns IS NOT NULL) GROUP BY symbol)""",
    select="""SELECT symbol, n,
  CASE WHEN n >= 3 AND m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
  CASE WHEN n >= 3 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis,
  CASE WHEN n >= 3 AND m2 > 0 THEN n / 6.0 * (pow(m3 / pow(m2, 1.5), 2) + pow(m4 / (m2 * m2) - 3, 2) / 4) END AS jarque_bera
FROM mom""",
)

ACF = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    """
x AS (SELECT symbol, date, returns - avg(returns) OVER (PARTITION BY symbol) AS d,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM rets WHERE returns IS NOT NULL),
lags AS (SELECT x.symbol, x.n, k.lag, x.d * lag(x.d, k.lag) OVER (PARTITION BY x.symbol, k.lag ORDER BY x.date) AS prod
         FROM x CROSS JOIN (SELECT CAST(range AS INT) AS lag FROM range(1, 21)) k),
den AS (SELECT symbol, sum(d * d) AS s FROM x GROUP BY symbol)""",
    select="""SELECT l.symbol, l.lag, l.n, CASE WHEN den.s <> 0 THEN coalesce(sum(l.prod), 0) / den.s END AS acf,
  1.96 / sqrt(l.n) AS band
FROM lags l JOIN den USING (symbol) WHERE l.lag < l.n GROUP BY l.symbol, l.lag, l.n, den.s""",
)

MEAN_RETURN = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    SPLIT_CTE,
    select="SELECT symbol, count(returns) AS n, avg(returns) AS mean_return FROM split_rows WHERE split = 'val' GROUP BY symbol",
)

MEAN_FORECAST = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    SPLIT_CTE,
    """
mu AS (SELECT symbol, avg(returns) AS m, max(date) AS last_train FROM split_rows WHERE split = 'train'
       GROUP BY symbol HAVING count(returns) > 0)""",
    select="""SELECT symbol, CAST(last_train + CAST(k AS INT) AS DATE) AS date, m AS returns
FROM mu CROSS JOIN (SELECT range AS k FROM range(1, 101)) g""",
)

CONFORMAL_INTERVALS = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    SPLIT_CTE,
    """
mu AS (SELECT symbol, avg(CASE WHEN split = 'train' THEN returns END) AS m FROM split_rows GROUP BY symbol),
scores AS (SELECT s.symbol, abs(s.returns - mu.m) AS score,
                  row_number() OVER (PARTITION BY s.symbol ORDER BY abs(s.returns - mu.m)) AS rk,
                  count(*) OVER (PARTITION BY s.symbol) AS n
           FROM split_rows s JOIN mu USING (symbol) WHERE s.split = 'val' AND s.returns IS NOT NULL),
q AS (SELECT symbol, max(CASE WHEN rk = ((n + 1) * 9 + 9) // 10 AND ((n + 1) * 9 + 9) // 10 <= n THEN score END) AS q
      FROM scores GROUP BY symbol)""",
    select="""SELECT s.symbol, s.date, mu.m AS prediction, mu.m - q.q AS lower, mu.m + q.q AS upper, s.returns AS actual
FROM split_rows s JOIN mu USING (symbol) LEFT JOIN q USING (symbol) WHERE s.split = 'test'""",
)

WALK_FORWARD = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    SPLIT_CTE,
    select="""SELECT symbol, date, split, returns AS actual, prediction FROM (
  SELECT *, avg(returns) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prediction
  FROM split_rows) WHERE split IN ('val', 'test')""",
)

FORECAST_REPORT_CTE = f"""
report AS (
  SELECT f.run_id, f.model_name, f.symbol, CAST(f.ds AS DATE) AS date,
         {_nan_null('returns', 'f')}, {_nan_null('returns_lower', 'f')}, {_nan_null('returns_upper', 'f')},
         s.returns AS actual
  FROM forecast_runs f JOIN split_rows s ON s.symbol = f.symbol AND s.date = CAST(f.ds AS DATE) AND s.split = 'val'
)"""

FORECAST_VALIDATION_REPORT = _with(CLEAN_BARS_CTE, RETURNS_CTE, SPLIT_CTE, FORECAST_REPORT_CTE, select="SELECT * FROM report")


def _metrics(by: str, coverage: bool = True, source: str = "report") -> str:
    cov = (
        ", avg(CASE WHEN returns_lower IS NOT NULL AND returns_upper IS NOT NULL THEN "
        "CASE WHEN returns_lower <= actual AND actual <= returns_upper THEN 1.0 ELSE 0.0 END END) AS coverage"
        if coverage
        else ""
    )
    return f"""SELECT {by}, count(*) AS n,
  avg(CASE WHEN abs(returns) + abs(actual) = 0 THEN 0.0 ELSE 2 * abs(returns - actual) / (abs(returns) + abs(actual)) END) AS smape,
  avg(abs(returns - actual)) AS mae, sqrt(avg((returns - actual) * (returns - actual))) AS rmse{cov}
FROM {source} WHERE returns IS NOT NULL AND actual IS NOT NULL GROUP BY {by}"""


FORECAST_METRICS = _with(
    CLEAN_BARS_CTE, RETURNS_CTE, SPLIT_CTE, FORECAST_REPORT_CTE, select=_metrics("run_id, model_name, symbol")
)

FORECAST_METRICS_BY_HORIZON = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    SPLIT_CTE,
    FORECAST_REPORT_CTE,
    """
stepped AS (SELECT r.*, CAST(r.date - s.first_day + 1 AS INT) AS step FROM report r
            JOIN (SELECT run_id, min(CAST(ds AS DATE)) AS first_day FROM forecast_runs GROUP BY run_id) s USING (run_id))""",
    select=_metrics("model_name, step", source="stepped"),
)

FORECAST_VS_BASELINE = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    SPLIT_CTE,
    FORECAST_REPORT_CTE,
    """
mu AS (SELECT symbol, avg(returns) AS mu FROM split_rows WHERE split = 'train' GROUP BY symbol)""",
    select="""SELECT run_id, model_name, symbol, count(*) AS n, avg(abs(returns - actual)) AS mae_model,
  avg(abs(mu - actual)) AS mae_baseline,
  CASE WHEN avg(abs(mu - actual)) <> 0 THEN 1 - avg(abs(returns - actual)) / avg(abs(mu - actual)) END AS skill
FROM report JOIN mu USING (symbol)
WHERE returns IS NOT NULL AND actual IS NOT NULL AND mu IS NOT NULL GROUP BY run_id, model_name, symbol""",
)

SELECT_BEST_MODEL = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    SPLIT_CTE,
    FORECAST_REPORT_CTE,
    f"""
pooled AS ({_metrics("symbol, model_name", coverage=False)})""",
    select="""SELECT symbol, model_name, n, smape, mae,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY smape, mae, model_name) AS INT) AS rank FROM pooled""",
)

_BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]

SCORE_TEST_SPLIT = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    SPLIT_CTE,
    """
lagged AS (SELECT b.symbol, b.date, """
    + ", ".join(f"lag(b.{c}) OVER w AS {c}" for c in _BAR_VALUES)
    + """ FROM bars b WINDOW w AS (PARTITION BY b.symbol ORDER BY b.date)),
test AS (SELECT l.*, s.returns FROM lagged l JOIN split_rows s USING (symbol, date) WHERE s.split = 'test'),
weights AS (SELECT model_id, """
    + ", ".join(f"max(CASE WHEN term = '{c}' THEN weight END) AS w_{c}" for c in ["intercept", *_BAR_VALUES])
    + """ FROM model_weights GROUP BY model_id)""",
    select="SELECT w.model_id, t.symbol, t.date, t.returns AS actual, coalesce(w.w_intercept, 0)"
    + "".join(f" + CASE WHEN w.w_{c} IS NULL THEN 0 ELSE w.w_{c} * t.{c} END" for c in _BAR_VALUES)
    + " AS predictions FROM test t CROSS JOIN weights w",
)


def _resample(unit: str) -> str:
    return _with(
        CLEAN_BARS_CTE,
        select=f"""SELECT symbol, CAST(date_trunc('{unit}', date) AS DATE) AS period_start, count(*) AS n_days,
  arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
  CAST(sum(volume) AS BIGINT) AS volume FROM bars GROUP BY ALL""",
    )


RESAMPLE_WEEKLY = _resample("week")
RESAMPLE_MONTHLY = _resample("month")

REGULARIZE_CALENDAR = _with(
    CLEAN_BARS_CTE,
    """
ext AS (SELECT b.symbol, min(b.date) AS lo, max(b.date) AS hi, any_value(i.exchange) AS exchange
        FROM bars b LEFT JOIN instruments i USING (symbol) GROUP BY b.symbol),
cal AS (SELECT e.symbol, CAST(d.generate_series AS DATE) AS date
        FROM ext e, generate_series(e.lo, e.hi, INTERVAL 1 DAY) d
        WHERE (e.exchange = 'CRY' OR isodow(d.generate_series) <= 5)
          AND NOT EXISTS (SELECT 1 FROM exchange_holidays h
                          WHERE h.exchange = e.exchange AND h.holiday_date = CAST(d.generate_series AS DATE))),
days AS (SELECT symbol, date FROM cal UNION SELECT symbol, date FROM bars)""",
    select="""SELECT d.symbol, d.date, b.date IS NULL AS is_filled, p.close, p.volume
FROM days d LEFT JOIN bars b USING (symbol, date)
ASOF LEFT JOIN bars p ON p.symbol = d.symbol AND d.date >= p.date""",
)

EVENT_DISTANCE = _with(
    CLEAN_BARS_CTE,
    """
ev AS (SELECT DISTINCT e.symbol, e.event_date, lower(trim(e.kind)) AS kind,
              CAST(timezone(coalesce(i.zone, 'UTC'), e.announced_at) AS DATE) AS announced
       FROM corporate_events e LEFT JOIN instruments i USING (symbol)
       WHERE lower(trim(e.kind)) IN ('earnings', 'dividend'))""",
    select="""SELECT b.symbol, b.date,
  CAST(b.date - (SELECT max(event_date) FROM ev WHERE ev.symbol = b.symbol AND kind = 'earnings' AND event_date <= b.date) AS INT) AS days_since_earnings,
  CAST((SELECT min(event_date) FROM ev WHERE ev.symbol = b.symbol AND kind = 'earnings' AND event_date >= b.date AND announced <= b.date) - b.date AS INT) AS days_until_earnings,
  CAST(b.date - (SELECT max(event_date) FROM ev WHERE ev.symbol = b.symbol AND kind = 'dividend' AND event_date <= b.date) AS INT) AS days_since_dividend,
  CAST((SELECT min(event_date) FROM ev WHERE ev.symbol = b.symbol AND kind = 'dividend' AND event_date >= b.date AND announced <= b.date) - b.date AS INT) AS days_until_dividend
FROM bars b""",
)

PERIOD_AVERAGE = _with(
    CLEAN_BARS_CTE,
    """
earn AS (SELECT DISTINCT symbol, event_date FROM corporate_events WHERE lower(trim(kind)) = 'earnings'),
periods AS (SELECT symbol, event_date AS period_end,
                   CAST(lag(event_date) OVER (PARTITION BY symbol ORDER BY event_date) + 1 AS DATE) AS period_start
            FROM earn)""",
    select="""SELECT p.symbol, p.period_end, p.period_start, count(q.close) AS n_days, avg(q.close) AS avg_close
FROM periods p LEFT JOIN bars q ON q.symbol = '^QMX' AND q.date BETWEEN p.period_start AND p.period_end
WHERE p.period_start IS NOT NULL GROUP BY p.symbol, p.period_end, p.period_start""",
)

ATTACH_PEERS = _with(
    CLEAN_BARS_CTE,
    """
peer AS (SELECT date, """
    + ", ".join(f"{c} AS {c}_qmx" for c in _BAR_VALUES)
    + """, CASE WHEN lag(close) OVER (ORDER BY date) <> 0 THEN close / lag(close) OVER (ORDER BY date) - 1 END AS returns_qmx
         FROM bars WHERE symbol = '^QMX')""",
    select="SELECT b.symbol, b.date, "
    + ", ".join(f"p.{c}_qmx" for c in _BAR_VALUES)
    + ", p.returns_qmx FROM bars b LEFT JOIN peer p USING (date)",
)

SEASONAL_DECOMPOSE = _with(
    CLEAN_BARS_CTE,
    """
t AS (SELECT symbol, date, close,
             CASE WHEN count(close) OVER c = 5 THEN avg(close) OVER c END AS trend,
             (row_number() OVER w - 1) % 5 AS phase
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date),
                       c AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
pm AS (SELECT symbol, phase, avg(close - trend) AS m FROM t GROUP BY symbol, phase),
full_pm AS (SELECT s.symbol, ph.phase, pm.m FROM (SELECT DISTINCT symbol FROM t) s
            CROSS JOIN (SELECT range AS phase FROM range(0, 5)) ph LEFT JOIN pm USING (symbol, phase)),
adj AS (SELECT symbol, phase, CASE WHEN count(m) OVER (PARTITION BY symbol) = 5
                                   THEN m - avg(m) OVER (PARTITION BY symbol) END AS seasonal FROM full_pm)""",
    select="""SELECT t.symbol, t.date, t.trend, a.seasonal, t.close - t.trend - a.seasonal AS residual
FROM t JOIN adj a ON a.symbol = t.symbol AND a.phase = t.phase""",
)


def _macro_names() -> list[str]:
    return [c for s in NATIONAL_SERIES for c in (f"date_{series_suffix(s)}", f"value_{series_suffix(s)}")]


_PEER_COLUMNS = [f"{c}_qmx" for c in _BAR_VALUES] + ["returns_qmx"]

FEATURES_CTE = f"""
macro AS ({_asof_macro_select(">=")}),
peer AS (SELECT date, {", ".join(f"{c} AS {c}_qmx" for c in _BAR_VALUES)},
         CASE WHEN lag(close) OVER (ORDER BY date) <> 0 THEN close / lag(close) OVER (ORDER BY date) - 1 END AS returns_qmx
         FROM bars WHERE symbol = '^QMX'),
features AS (
  SELECT b.symbol, b.date, {", ".join(f"b.{c}" for c in _BAR_VALUES)},
         CASE WHEN b.close <> 0 THEN lead(b.close) OVER (PARTITION BY b.symbol ORDER BY b.date) / b.close - 1 END AS returns,
         {", ".join(f"m.{c}" for c in _macro_names())}, {", ".join(f"p.{c}" for c in _PEER_COLUMNS)}
  FROM bars b JOIN macro m USING (symbol, date) LEFT JOIN peer p ON p.date = b.date
)"""

BUILD_FEATURE_TABLE = _with(CLEAN_BARS_CTE, RELEASES_CTE, FEATURES_CTE, select="SELECT * FROM features")

TRAINING_CTE = f"""
training AS (
  SELECT symbol, date, {", ".join(f"lag({c}) OVER w AS {c}" for c in _BAR_VALUES)},
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS returns,
         {", ".join(f"lag({c}) OVER w AS {c}" for c in _macro_names() + _PEER_COLUMNS)},
         CASE WHEN row_number() OVER w <= floor(count(*) OVER p * 0.7::DOUBLE) THEN 'train'
              WHEN row_number() OVER w <= floor(count(*) OVER p * 0.7::DOUBLE) + floor(count(*) OVER p * 0.15::DOUBLE) THEN 'val'
              ELSE 'test' END AS split
  FROM features WINDOW w AS (PARTITION BY symbol ORDER BY date), p AS (PARTITION BY symbol)
)"""

BUILD_TRAINING_TABLES = _with(CLEAN_BARS_CTE, RELEASES_CTE, FEATURES_CTE, TRAINING_CTE, select="SELECT * FROM training")

_CORRELATED = ["returns", "open", "close", "volume", "returns_qmx", "value_xinfl10", "value_xjobless", "value_xpolrate"]

CORRELATION_MATRIX = _with(
    CLEAN_BARS_CTE,
    RELEASES_CTE,
    FEATURES_CTE,
    TRAINING_CTE,
    select="\nUNION ALL\n".join(
        f"""SELECT symbol, '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n,
  CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
       THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr
FROM training GROUP BY symbol"""
        for i, a in enumerate(_CORRELATED)
        for b in _CORRELATED[i + 1:]
    ),
)

# Maintained incrementally or by a stream, the bars table ends equal to a full ingest.
BARS_INCREMENTAL_MERGE = INGEST_BARS
STREAM_BARS_INGEST = INGEST_BARS

SCORE_INCREMENTAL = _with(
    CLEAN_BARS_CTE,
    """
w AS (SELECT """
    + ", ".join(f"coalesce(max(CASE WHEN term = '{c}' THEN weight END), 0) AS w_{c}" for c in ["intercept", *_BAR_VALUES])
    + ", " + ", ".join(f"max(CASE WHEN term = '{c}' THEN 1 ELSE 0 END) AS u_{c}" for c in _BAR_VALUES)
    + """ FROM model_weights WHERE model_id = 'ridge_v1'),
prev AS (SELECT symbol, date, lag(date) OVER o AS prev_date, """
    + ", ".join(f"lag({c}) OVER o AS {c}" for c in _BAR_VALUES)
    + """ FROM bars WINDOW o AS (PARTITION BY symbol ORDER BY date))""",
    select="SELECT p.symbol, p.date, p.prev_date, w.w_intercept"
    + "".join(f" + CASE WHEN w.u_{c} = 1 THEN w.w_{c} * p.{c} ELSE 0 END" for c in _BAR_VALUES)
    + " AS predictions FROM prev p CROSS JOIN w WHERE p.prev_date IS NOT NULL",
)

MACRO_INDICATORS = _with(
    CLEAN_BARS_CTE,
    RELEASES_CTE,
    f"""
macro AS ({_asof_macro_select(">=")}),
days AS (SELECT date, value_xpolrate, value_xinfl10, value_xmort30, value_xmort15 FROM macro WHERE symbol = '^QMX'),
gdp AS (SELECT obs_date, release_date, value FROM releases WHERE series_id = 'XGDP-REAL'),
known AS (SELECT d.date, g.obs_date, arg_max_null(g.value, g.release_date) AS v
          FROM days d JOIN gdp g ON g.release_date <= d.date GROUP BY d.date, g.obs_date),
top3 AS (SELECT date, list(v ORDER BY obs_date DESC) AS vs, count(*) AS k,
                count(*) FILTER (WHERE v IS NOT NULL) AS k_ok
         FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY obs_date DESC) AS rn FROM known)
         WHERE rn <= 3 GROUP BY date)""",
    select="""SELECT d.date, d.value_xpolrate - d.value_xinfl10 AS real_rate, d.value_xmort30 - d.value_xmort15 AS mortgage_spread,
  CAST(CASE WHEN t.k = 3 AND t.k_ok = 3 THEN CASE WHEN t.vs[1] < t.vs[2] AND t.vs[2] < t.vs[3] THEN 1 ELSE 0 END END AS INT) AS recession
FROM days d LEFT JOIN top3 t USING (date)""",
)

ATTACH_FUNDAMENTALS = _with(
    CLEAN_BARS_CTE,
    """
rep AS (SELECT r.*, CAST(timezone(coalesce(i.zone, 'UTC'), r.filed_at) AS DATE) AS filed_date
        FROM company_reports r LEFT JOIN instruments i USING (symbol)),
spine AS (SELECT b.symbol, b.date, b.close FROM bars b WHERE b.symbol IN (SELECT symbol FROM rep)),
latest_version AS (
          SELECT s.symbol, s.date, r.period_end, r.eps, r.cash, r.rating,
                 row_number() OVER (PARTITION BY s.symbol, s.date, r.period_end ORDER BY r.filed_at DESC, r.report_id DESC) AS v
          FROM spine s JOIN rep r ON r.symbol = s.symbol AND r.filed_date <= s.date),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY period_end DESC) AS k
           FROM latest_version WHERE v = 1),
state AS (SELECT symbol, date,
                 CASE WHEN count(*) FILTER (WHERE k <= 4) = 4 AND count(eps) FILTER (WHERE k <= 4) = 4
                      THEN sum(eps) FILTER (WHERE k <= 4) END AS eps_ttm,
                 max(cash) FILTER (WHERE k = 1) AS cash, max(rating) FILTER (WHERE k = 1) AS rating
          FROM ranked GROUP BY symbol, date),
pe AS (SELECT s.symbol, s.date, st.eps_ttm, CASE WHEN st.eps_ttm > 0 THEN s.close / st.eps_ttm END AS pe_ttm,
              st.cash, st.rating
       FROM spine s LEFT JOIN state st USING (symbol, date))""",
    select="""SELECT symbol, date, eps_ttm, pe_ttm,
  CASE WHEN avg(pe_ttm) OVER (PARTITION BY date) <> 0 THEN pe_ttm / avg(pe_ttm) OVER (PARTITION BY date) END AS pe_relative,
  cash, rating FROM pe""",
)


def _ols2_select(table: str, y: str, a: str, b: str, keys: str, intercept: bool, dof: int) -> str:
    """Two-regressor least squares per group as SQL over centred (or raw) second moments."""
    if intercept:
        m = "covar_pop"
        s = {k: f"{m}({u}, {v})" for k, (u, v) in {
            "s11": (a, a), "s12": (a, b), "s22": (b, b), "t1": (a, y), "t2": (b, y), "syy": (y, y)}.items()}
    else:
        s = {k: f"avg({u} * {v})" for k, (u, v) in {
            "s11": (a, a), "s12": (a, b), "s22": (b, b), "t1": (a, y), "t2": (b, y), "syy": (y, y)}.items()}
    agg = ", ".join(f"{v} AS {k}" for k, v in s.items())
    return f"""
SELECT {keys}, n, b1, b1 / sqrt(greatest(n * (syy - b1 * t1 - b2 * t2), 0) / (n - {dof}) / n * s22 / det) AS t1_stat
FROM (SELECT *, CASE WHEN det > 1e-12 * s11 * s22 AND s11 > 0 AND s22 > 0 THEN (s22 * t1 - s12 * t2) / det END AS b1,
                CASE WHEN det > 1e-12 * s11 * s22 AND s11 > 0 AND s22 > 0 THEN (s11 * t2 - s12 * t1) / det END AS b2
      FROM (SELECT *, s11 * s22 - s12 * s12 AS det FROM (
            SELECT {keys}, count(*) AS n, {agg} FROM {table}
            WHERE {y} IS NOT NULL AND {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {keys})))"""


ADF_TEST = _with(
    CLEAN_BARS_CTE,
    """
y AS (SELECT symbol, date, ln(close) AS y, lag(ln(close)) OVER w AS y1,
             ln(close) - lag(ln(close)) OVER w AS dy FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
reg AS (SELECT *, lag(dy) OVER (PARTITION BY symbol ORDER BY date) AS dy1 FROM y),
fit AS (""" + _ols2_select("reg", "dy", "y1", "dy1", "symbol", True, 3) + ")",
    select="""SELECT s.symbol, coalesce(f.n, 0) AS n_obs, CASE WHEN f.n >= 10 THEN f.b1 END AS gamma,
  CASE WHEN f.n >= 10 THEN f.t1_stat END AS adf_stat
FROM (SELECT DISTINCT symbol FROM bars) s LEFT JOIN fit f USING (symbol)""",
)

COINTEGRATION = _with(
    CLEAN_BARS_CTE,
    """
pairs AS (SELECT b.symbol, b.date, ln(b.close) AS y, ln(q.close) AS x
          FROM bars b JOIN bars q ON q.symbol = '^QMX' AND q.date = b.date WHERE b.symbol <> '^QMX'),
step1 AS (SELECT symbol, count(*) AS n_common, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta
          FROM pairs GROUP BY symbol),
res AS (SELECT p.symbol, p.date, p.y - s.alpha - s.beta * p.x AS e FROM pairs p JOIN step1 s USING (symbol)),
d AS (SELECT symbol, date, lag(e) OVER w AS e1, e - lag(e) OVER w AS de FROM res WINDOW w AS (PARTITION BY symbol ORDER BY date)),
reg AS (SELECT *, lag(de) OVER (PARTITION BY symbol ORDER BY date) AS de1 FROM d),
fit AS (""" + _ols2_select("reg", "de", "e1", "de1", "symbol", False, 2) + ")",
    select="""SELECT s.symbol, s.n_common, CASE WHEN s.n_common >= 20 THEN s.alpha END AS alpha,
  CASE WHEN s.n_common >= 20 THEN s.beta END AS beta, CASE WHEN s.n_common >= 20 THEN f.t1_stat END AS eg_stat
FROM step1 s LEFT JOIN fit f USING (symbol)""",
)

HOLIDAY_EFFECTS = _with(
    CLEAN_BARS_CTE,
    RETURNS_CTE,
    """
flagged AS (
  SELECT i.exchange, r.returns,
         EXISTS (SELECT 1 FROM exchange_holidays h WHERE h.exchange = i.exchange AND h.holiday_date =
                 CASE WHEN isodow(r.date) = 1 THEN r.date - 3 ELSE r.date - 1 END) AS after_holiday
  FROM rets r JOIN instruments i USING (symbol) WHERE i.exchange IS NOT NULL
)""",
    select="""SELECT exchange, after_holiday, count(returns) AS n, avg(returns) AS mean_return, stddev_samp(returns) AS std_return
FROM flagged GROUP BY exchange, after_holiday""",
)

# Every version of each bar: one row per delivery time, kept where it differs from the one before.
BARS_HISTORY = _with(
    CLEAN_BARS_CTE,
    """
fetched AS (
  SELECT symbol, date, fetched_at, open, high, low, close, volume, dividends, stock_splits
  FROM typed_bars WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
  QUALIFY row_number() OVER (PARTITION BY symbol, date, fetched_at ORDER BY delivery_id DESC) = 1
), opened AS (
  SELECT * FROM fetched
  WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1
    OR (open, high, low, close) IS DISTINCT FROM (lag(open) OVER w, lag(high) OVER w, lag(low) OVER w, lag(close) OVER w)
    OR volume IS DISTINCT FROM lag(volume) OVER w OR dividends IS DISTINCT FROM lag(dividends) OVER w
    OR stock_splits IS DISTINCT FROM lag(stock_splits) OVER w
)""",
    select="""
SELECT symbol, date, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       open, high, low, close, volume, dividends, stock_splits
FROM opened WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at)""",
)

# Unadjusted monthly and quarterly series without their yearly pattern. Years around a period are joined, not framed.
SEASONALLY_ADJUST_MACRO = _with(
    RELEASES_CTE,
    """
observed AS (
  SELECT r.series_id, s.frequency, CASE s.frequency WHEN 'M' THEN 12 ELSE 4 END AS m, obs_date, value,
         CAST(date_trunc(CASE s.frequency WHEN 'M' THEN 'month' ELSE 'quarter' END, obs_date) AS DATE) AS period
  FROM releases r JOIN macro_series s USING (series_id)
  WHERE s.seasonal_adjustment = 'NSA' AND s.frequency IN ('M', 'Q') AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.series_id, period ORDER BY obs_date DESC, release_date DESC) = 1
), numbered AS (
  SELECT *, CAST(year(period) * m + (month(period) - 1) * m // 12 AS INTEGER) AS n FROM observed
), trends AS (
  SELECT a.series_id, a.n,
         sum(b.value * CASE WHEN abs(b.n - a.n) = a.m // 2 THEN 0.5 ELSE 1 END) / any_value(a.m) AS trend
  FROM numbered a JOIN numbered b ON b.series_id = a.series_id AND abs(b.n - a.n) <= a.m // 2
  GROUP BY a.series_id, a.n HAVING count(*) = any_value(a.m) + 1
), seasons AS (
  SELECT series_id, n % m AS season, any_value(m) AS m, avg(value - trend) AS mean
  FROM numbered JOIN trends USING (series_id, n) GROUP BY ALL
), pattern AS (
  SELECT series_id, season, mean - avg(mean) OVER (PARTITION BY series_id) AS seasonal
  FROM seasons QUALIFY count(*) OVER (PARTITION BY series_id) = m
)""",
    select="""
SELECT numbered.series_id, period, value, trend, seasonal, value - seasonal AS adjusted
FROM numbered LEFT JOIN trends USING (series_id, n) LEFT JOIN pattern ON pattern.series_id = numbered.series_id AND season = n % m""",
)
