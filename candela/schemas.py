"""Schemas and column lists shared by every job.

Every table is read with a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ["ticker", "date"]
PRICES = ["open", "high", "low", "close"]
BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]

# The eight model features, in the order they are stored and assembled.
FEATURES = [
    "sma_10",
    "sma_20",
    "sma_50",
    "ema_10",
    "ema_20",
    "ema_50",
    "daily_return",
    "volatility_20",
]

# Window lengths and spans of the indicators.
SMA_WINDOWS = (10, 20, 50)
EMA_SPANS = (10, 20, 50)
VOLATILITY_WINDOW = 20

# Provider header of a landed raw price file.
PROVIDER_HEADER = ["Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]

# Normalized columns a raw price file may carry, in the order the union table lists them.
RAW_COLUMNS = [
    "date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "dividends",
    "stock_splits",
    "capital_gains",
]
CORPORATE_ACTIONS = ["dividends", "stock_splits"]
CLEAN_PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "capital_gains"]
CLEAN_COLUMNS = [
    "ticker",
    "index",
    "date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "capital_gains",
]

DAILY_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

OHLCV = T.StructType([f for f in DAILY_BARS.fields if f.name != "loaded_at"])

TRADES = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("exchange_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

EXCHANGES = T.StructType(
    [
        T.StructField("exchange_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

RAW_PRICE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TECHNICAL_FEATURES = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
)

# What later bars of a ticker need to know of earlier ones; ``gap`` counts the bars since its last known close.
INDICATOR_STATE = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in ["close", "daily_return", *(f"ema_{s}" for s in EMA_SPANS)]]
    + [T.StructField("gap", T.IntegerType())]
)

# Feature rows with the direction of the next one; null while there is none.
LABELED_FEATURES = T.StructType(
    [*TECHNICAL_FEATURES.fields, T.StructField("close", T.DoubleType()), T.StructField("target", T.IntegerType())]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

# Feature rows with their prediction, null where a feature is missing, and their outcome as above.
PREDICTION_OUTCOMES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("target", T.IntegerType()),
    ]
)

PREDICTION_METRICS = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in ("predictions", "pending", "positives")]
    + [T.StructField(c, T.DoubleType()) for c in ("accuracy", "precision", "recall")]
    + [T.StructField(c, T.LongType()) for c in ("tn", "fp", "fn", "tp")]
)

TABLE_SCHEMAS = {
    "daily_bars": DAILY_BARS,
    "trades": TRADES,
    "listings": LISTINGS,
    "exchanges": EXCHANGES,
    "raw_price_lines": RAW_PRICE_LINES,
}
