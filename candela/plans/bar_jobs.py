"""Jobs over the stored bar table. Each takes a session and the folder holding the
tables (``<tables_dir>/<name>.parquet``) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import indicators as I
from candela.session import run_dir
from candela.sources.bar_store import rows_per_ticker, write_sorted
from candela.sources.tables import read_table


def stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def bar_upsert_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated deliveries into one current row per (ticker, date) and store it.

    The merged table is written sorted by its key, then read back.
    """
    out = out_dir or run_dir(spark, "bar_upsert_latest")
    write_sorted(B.latest_bars(stored_bars(spark, tables_dir)), out, mode="overwrite")
    return spark.read.schema(stored_bars(spark, tables_dir).schema).parquet(out)


def normalize_missing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.normalize_missing_prices(stored_bars(spark, tables_dir))


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bar_quality_report(stored_bars(spark, tables_dir))


def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = B.latest_bars(stored_bars(spark, tables_dir).select("ticker", "date", "loaded_at"), values=())
    return B.chronological_positions(merged).select("ticker", "date", "position")


def ohlcv_scan(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's stored bars, oldest first. Without a ticker, the smallest stored one is read."""
    bars = stored_bars(spark, tables_dir)
    if ticker is None:
        ticker = bars.agg(F.min("ticker")).first()[0]
    return B.ohlcv_scan(bars, ticker)


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per ticker in the bar table and in the feature table built from it (0 when none)."""
    stored = stored_bars(spark, tables_dir)
    features = I.technical_features(I.indicators(B.current_bars(stored)))
    return ticker_load_counts(stored, features)


def ticker_load_counts(stored: DataFrame, features: DataFrame) -> DataFrame:
    bar_counts = rows_per_ticker(stored, "ohlcv").select("ticker", F.col("n_rows").alias("bars"))
    feature_counts = rows_per_ticker(features, "technical_features").select(
        "ticker", F.col("n_rows").alias("features")
    )
    both = bar_counts.join(feature_counts, "ticker", "left")
    return both.select(
        "ticker",
        F.expr("stack(2, 'ohlcv', bars, 'technical_features', coalesce(features, 0L))").alias(
            "stored_table", "n_rows"
        ),
    )
