"""Reference SQL (DuckDB dialect) stating what the bar-table and trade jobs return.

Each constant is a complete query over the stored tables registered as views under
their names (``daily_bars``, ``trades``, ``listings``, ``exchanges``). The tests run
them with DuckDB and compare with the Spark jobs; they are never used by the jobs.
"""

from __future__ import annotations

# Latest delivery per (ticker, date), NaN and infinite prices as null.
MERGED_BARS_CTE = """
merged AS (
  SELECT ticker, date,
         CASE WHEN isnan(open) OR isinf(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) OR isinf(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) OR isinf(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) OR isinf(close) THEN NULL ELSE close END AS close,
         volume
  FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC) = 1
)"""


def indicator_ctes(source: str) -> str:
    """CTEs ``ind`` (every bar of ``source`` with its eight indicators) over a
    relation with ticker, date, open, high, low, close, volume. The EMA is the
    recursive form with missing closes, as a recursive CTE over row numbers."""
    d10, d20, d50 = "(1 - 2.0 / 11)", "(1 - 2.0 / 21)", "(1 - 2.0 / 51)"

    def step(y: str, w: str, d: str, a: str) -> tuple[str, str]:
        value = (f"CASE WHEN r.{y} IS NULL THEN s.close WHEN s.close IS NULL THEN r.{y} "
                 f"ELSE ((r.{w} * {d}) * r.{y} + {a} * s.close) / ((r.{w} * {d}) + {a}) END")
        weight = f"CASE WHEN r.{y} IS NULL OR s.close IS NOT NULL THEN 1.0 ELSE r.{w} * {d} END"
        return value, weight

    parts = []
    for n, d in ((10, d10), (20, d20), (50, d50)):
        v, w = step(f"y{n}", f"w{n}", d, f"(2.0 / {n + 1})")
        parts.append(f"{v} AS y{n}, {w} AS w{n}")
    recursive = ",\n    ".join(parts)
    return f"""
seq AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM {source}
),
ema_rec AS (
  SELECT ticker, rn, close AS y10, 1.0::DOUBLE AS w10, close AS y20, 1.0::DOUBLE AS w20,
         close AS y50, 1.0::DOUBLE AS w50
  FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.ticker, s.rn,
    {recursive}
  FROM ema_rec r JOIN seq s ON s.ticker = r.ticker AND s.rn = r.rn + 1
),
carried AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_prev,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
  FROM seq
  WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
returns AS (
  SELECT *, CASE WHEN p_prev <> 0 THEN p / p_prev - 1 END AS daily_return FROM carried
),
vol AS (
  SELECT *,
    CASE WHEN count(daily_return) OVER w = 20 THEN stddev_samp(daily_return) OVER w END AS volatility_20
  FROM returns
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
ind AS (
  SELECT v.ticker, v.date, v.open, v.high, v.low, v.close, v.volume,
         v.sma_10, v.sma_20, v.sma_50, e.y10 AS ema_10, e.y20 AS ema_20, e.y50 AS ema_50,
         v.daily_return, v.volatility_20
  FROM vol v JOIN ema_rec e ON e.ticker = v.ticker AND e.rn = v.rn
)"""


FEATURE_COLUMNS = "ticker, date, sma_10, sma_20, sma_50, ema_10, ema_20, ema_50, daily_return, volatility_20"

INDICATORS_FROM_STORED_BARS = f"WITH RECURSIVE {MERGED_BARS_CTE},{indicator_ctes('merged')}\n"

BAR_UPSERT_LATEST_SQL = """
SELECT ticker, date, open, high, low, close, volume, loaded_at FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC) = 1
"""

NORMALIZE_MISSING_PRICES_SQL = """
SELECT ticker, date,
       CASE WHEN isnan(open) OR isinf(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) OR isinf(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) OR isinf(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) OR isinf(close) THEN NULL ELSE close END AS close,
       volume, loaded_at
FROM daily_bars
"""

BAR_QUALITY_REPORT_SQL = """
SELECT ticker, count(*) AS n_rows, count(DISTINCT date) AS days,
       count(*) - count(DISTINCT date) AS repeated_rows,
       count(*) FILTER (WHERE close IS NULL) AS null_close,
       count(*) FILTER (WHERE isnan(close)) AS nan_close,
       count(*) FILTER (WHERE close = 0) AS zero_close,
       count(*) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL AND NOT isnan(high)
                          AND NOT isnan(low) AND high < low) AS high_below_low,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       min(date) AS first_date, max(date) AS last_date
FROM daily_bars GROUP BY ticker
"""

CHRONOLOGICAL_ORDER_SQL = f"""
WITH {MERGED_BARS_CTE}
SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS position FROM merged
"""

SMA_SQL = INDICATORS_FROM_STORED_BARS + "SELECT ticker, date, sma_10, sma_20, sma_50 FROM ind"
EMA_SQL = INDICATORS_FROM_STORED_BARS + "SELECT ticker, date, ema_10, ema_20, ema_50 FROM ind"
DAILY_RETURN_SQL = INDICATORS_FROM_STORED_BARS + "SELECT ticker, date, daily_return FROM ind"
VOLATILITY_SQL = INDICATORS_FROM_STORED_BARS + "SELECT ticker, date, volatility_20 FROM ind"
INDICATORS_SQL = INDICATORS_FROM_STORED_BARS + "SELECT * FROM ind"
TECHNICAL_FEATURES_SQL = INDICATORS_FROM_STORED_BARS + f"SELECT {FEATURE_COLUMNS} FROM ind WHERE sma_50 IS NOT NULL"

LATEST_FEATURE_ROWS_SQL = INDICATORS_FROM_STORED_BARS + f"""
SELECT {FEATURE_COLUMNS} FROM ind WHERE sma_50 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

LOAD_COUNTS_SQL = INDICATORS_FROM_STORED_BARS + """,
feat AS (SELECT ticker, count(*) AS n FROM ind WHERE sma_50 IS NOT NULL GROUP BY ticker),
bars AS (SELECT ticker, count(*) AS n FROM daily_bars GROUP BY ticker)
SELECT ticker, 'ohlcv' AS stored_table, n AS n_rows FROM bars
UNION ALL
SELECT b.ticker, 'technical_features', coalesce(f.n, 0) FROM bars b LEFT JOIN feat f USING (ticker)
"""

FEATURES_JOIN_BARS_SQL = INDICATORS_FROM_STORED_BARS + f"""
SELECT f.ticker, f.date, f.sma_10, f.sma_20, f.sma_50, f.ema_10, f.ema_20, f.ema_50,
       f.daily_return, f.volatility_20, b.open, b.high, b.low, b.close, b.volume
FROM (SELECT {FEATURE_COLUMNS} FROM ind WHERE sma_50 IS NOT NULL) f
JOIN daily_bars b ON b.ticker = f.ticker AND b.date = f.date
"""

# Feature rows with their merged close, labeled by the next joined row.
LABELED_CTES = """,
joined AS (SELECT * FROM ind WHERE sma_50 IS NOT NULL),
labeled AS (
  SELECT *, coalesce(lead(close) OVER (PARTITION BY ticker ORDER BY date) > close, false)::INT AS target,
         lead(1) OVER (PARTITION BY ticker ORDER BY date) IS NOT NULL AS has_next
  FROM joined
),
training AS (
  SELECT ticker, date, sma_10, sma_20, sma_50, ema_10, ema_20, ema_50, daily_return, volatility_20, target
  FROM labeled
  WHERE has_next AND sma_10 IS NOT NULL AND sma_20 IS NOT NULL AND sma_50 IS NOT NULL
    AND ema_10 IS NOT NULL AND ema_20 IS NOT NULL AND ema_50 IS NOT NULL
    AND daily_return IS NOT NULL AND volatility_20 IS NOT NULL
    AND NOT isinf(daily_return) AND NOT isinf(volatility_20)
),
positioned AS (
  SELECT *, row_number() OVER (ORDER BY ticker, date) AS position, count(*) OVER () AS total FROM training
),
pos_split AS (
  SELECT *, CASE WHEN position <= floor(0.8 * total) THEN 'train' ELSE 'test' END AS split FROM positioned
),
stand_in AS (
  SELECT *, (daily_return < 0)::INT AS prediction FROM pos_split WHERE split = 'test'
)"""

TRAINING_FROM_STORED_BARS = INDICATORS_FROM_STORED_BARS + LABELED_CTES + "\n"

DIRECTION_LABEL_SQL = TRAINING_FROM_STORED_BARS + "SELECT ticker, date, close, target FROM labeled"
DROP_LAST_BAR_SQL = TRAINING_FROM_STORED_BARS + "SELECT ticker, date, target FROM labeled WHERE has_next"
COMPLETE_CASES_SQL = TRAINING_FROM_STORED_BARS + "SELECT ticker, date, target FROM training"
TRAINING_SET_SQL = TRAINING_FROM_STORED_BARS + "SELECT * FROM training"
PANEL_ORDER_SQL = TRAINING_FROM_STORED_BARS + "SELECT ticker, date, position FROM positioned"
SPLIT_POSITIONAL_SQL = TRAINING_FROM_STORED_BARS + "SELECT ticker, date, split FROM pos_split"

SPLIT_CHRONOLOGICAL_SQL = TRAINING_FROM_STORED_BARS + """,
per_date AS (SELECT date, count(*) AS n FROM training GROUP BY date),
cum AS (
  SELECT date, sum(n) OVER (ORDER BY date) AS upto, sum(n) OVER () AS total FROM per_date
)
SELECT t.ticker, t.date, CASE WHEN c.upto <= floor(0.8 * c.total) THEN 'train' ELSE 'test' END AS split
FROM training t JOIN cum c USING (date)
"""

SPLIT_SUMMARY_SQL = TRAINING_FROM_STORED_BARS + """
SELECT split, ticker, count(*) AS n_rows, sum(target)::BIGINT AS positives,
       min(date) AS first_date, max(date) AS last_date
FROM pos_split GROUP BY split, ticker
"""

_COUNTS = """
  count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
  count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
  count(*) AS n"""

ACCURACY_SQL = TRAINING_FROM_STORED_BARS + f"""
SELECT n, (tp + tn)::DOUBLE / n AS accuracy FROM (SELECT {_COUNTS} FROM stand_in)
"""

PRECISION_SQL = TRAINING_FROM_STORED_BARS + f"""
SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision
FROM (SELECT {_COUNTS} FROM stand_in)
"""

RECALL_SQL = TRAINING_FROM_STORED_BARS + f"""
SELECT CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
FROM (SELECT {_COUNTS} FROM stand_in)
"""

CONFUSION_MATRIX_SQL = TRAINING_FROM_STORED_BARS + f""",
c AS (SELECT {_COUNTS} FROM stand_in)
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM c UNION ALL
SELECT 0, 1, fp FROM c UNION ALL
SELECT 1, 0, fn FROM c UNION ALL
SELECT 1, 1, tp FROM c
"""


def _report(group: str) -> str:
    return f"""
SELECT {group}, (tp + tn)::DOUBLE / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       tn, fp, fn, tp
FROM (SELECT {group}, {_COUNTS} FROM (SELECT 'fixed_rule' AS model, * FROM stand_in) GROUP BY {group})
"""


EVALUATION_REPORT_SQL = TRAINING_FROM_STORED_BARS + _report("model")
PER_TICKER_METRICS_SQL = TRAINING_FROM_STORED_BARS + _report("ticker")

TRADE_DEDUP_SQL = """
SELECT trade_id, ticker, trade_ts, price, size, venue, received_at
FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
"""

# Kept trades with their local trading day, one per trade_id.
TRADE_DAYS_CTE = f"""
trade_days AS (
  SELECT t.ticker, CAST(timezone(e.timezone, t.trade_ts) AS DATE) AS day,
         t.trade_id, t.trade_ts, t.price, t.size
  FROM ({TRADE_DEDUP_SQL}) t
  JOIN listings l ON l.ticker = t.ticker
  JOIN exchanges e ON e.exchange_id = l.exchange_id
  WHERE t.price IS NOT NULL AND t.size IS NOT NULL
)"""

_BARS_FROM_TRADE_DAYS = """
SELECT ticker, day AS date,
       arg_min(price, (trade_ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ts, trade_id)) AS close, sum(size)::BIGINT AS volume
FROM trade_days
WHERE day > DATE '2026-06-30' - INTERVAL 60 MONTH AND day <= DATE '2026-06-30'
GROUP BY ticker, day
"""

PRICE_HISTORY_SQL = f"WITH {TRADE_DAYS_CTE}" + _BARS_FROM_TRADE_DAYS

# Daily bars over the whole trade feed: every ticker, every day.
ALL_DAILY_BARS_SQL = f"WITH {TRADE_DAYS_CTE}" + """
SELECT ticker, day AS date,
       arg_min(price, (trade_ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ts, trade_id)) AS close, sum(size)::BIGINT AS volume
FROM trade_days
GROUP BY ticker, day
"""

END_TO_END_FROM_TRADES_SQL = (
    f"WITH RECURSIVE {TRADE_DAYS_CTE},\nprice_bars AS ({_BARS_FROM_TRADE_DAYS}),"
    + indicator_ctes("price_bars")
    + f"\nSELECT {FEATURE_COLUMNS} FROM ind WHERE sma_50 IS NOT NULL"
)

RAW_CSV_ROUNDTRIP_SQL = f"SELECT *, 0.0::DOUBLE AS dividends, 0.0::DOUBLE AS stock_splits FROM ({PRICE_HISTORY_SQL})"

FEATURE_TABLE_APPEND_SQL = f"""
SELECT ticker, n_rows AS rows_appended, 2 * n_rows AS rows_stored
FROM ({LOAD_COUNTS_SQL}) WHERE stored_table = 'technical_features'
"""

_PRESENT = {c: f"CASE WHEN isfinite({{side}}.{c}) THEN {{side}}.{c} END" for c in ("open", "high", "low", "close")}
_PRESENT["volume"] = "{side}.volume"
_FILLED = ", ".join(f"coalesce({v.format(side='s')}, {v.format(side='t')}) AS {c}" for c, v in _PRESENT.items())
_TAKEN = " OR ".join(f"({v.format(side='s')} IS NULL AND {v.format(side='t')} IS NOT NULL)" for v in _PRESENT.values())

# Stored bars with missing days and values filled from the daily bars of the trade feed.
REPAIR_BARS_SQL = f"""
SELECT ticker, date, {_FILLED},
       CASE WHEN s.loaded_at IS NULL THEN 'trades' WHEN {_TAKEN} THEN 'mixed' ELSE 'stored' END AS source
FROM ({BAR_UPSERT_LATEST_SQL}) s FULL JOIN ({PRICE_HISTORY_SQL}) t USING (ticker, date)
"""
