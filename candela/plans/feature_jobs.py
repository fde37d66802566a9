"""Indicator jobs over the stored bar table.

All of them start from the merged series: the latest delivery per (ticker, date),
NaN prices as null (``bars.current_bars``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import bars as B
from candela.operators import indicators as I
from candela.operators.statistics import return_percentiles
from candela.schemas import FEATURES
from candela.session import run_dir
from candela.sources.bar_store import append_features, read_features, rows_per_ticker, stored_report
from candela.sources.partitioned_table import exists
from candela.sources.tables import read_table


def current_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.current_bars(read_table(spark, tables_dir, "daily_bars"))


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = current_series(spark, tables_dir).select("ticker", "date", "close")
    return I.with_sma(bars).select("ticker", "date", "sma_10", "sma_20", "sma_50")


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = current_series(spark, tables_dir).select("ticker", "date", "close")
    return I.with_ema(bars).select("ticker", "date", "ema_10", "ema_20", "ema_50")


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = current_series(spark, tables_dir).select("ticker", "date", "close")
    return I.with_daily_return(bars).select("ticker", "date", "daily_return")


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = current_series(spark, tables_dir).select("ticker", "date", "close")
    return I.with_volatility(I.with_daily_return(bars)).select("ticker", "date", "volatility_20")


def indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = I.indicators(current_series(spark, tables_dir))
    return rows.select("ticker", "date", "open", "high", "low", "close", "volume", *FEATURES)


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature rows (past warm-up) computed from the stored bars, not yet written."""
    return I.technical_features(I.indicators(current_series(spark, tables_dir)))


def build_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        mode: str = "overwrite") -> tuple[DataFrame, DataFrame]:
    """Compute and store the feature table; return (stored rows, stored report of rows per ticker)."""
    out = out_dir or run_dir(spark, "technical_features")
    append_features(feature_rows(spark, tables_dir), out, mode=mode)
    stored = read_features(spark, out)
    return stored, stored_report(rows_per_ticker(stored, "technical_features"), out)


def technical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_feature_table(spark, tables_dir)[0]


def append_feature_load(spark: SparkSession, tables_dir: str, features_path: str) -> DataFrame:
    """Append the feature rows of all tickers in one job, without conflict handling.

    Returns the load's stored report: ``ticker, rows_appended, rows_stored`` for every
    ticker with a bar, 0 where it has no feature row.
    """
    rows = feature_rows(spark, tables_dir)
    before = read_features(spark, features_path) if exists(spark, features_path) else rows.limit(0)
    # Counted now: Spark takes two reads of one path for equal, whatever was added between.
    counted = [rows_per_ticker(before, "before").checkpoint()]
    append_features(rows, features_path)
    counted.append(rows_per_ticker(read_features(spark, features_path), "after"))
    tickers = read_table(spark, tables_dir, "daily_bars").select(
        "ticker", F.lit("none").alias("stored_table"), F.lit(0).alias("n_rows")
    )
    after, earlier = [
        F.coalesce(F.sum(F.when(F.col("stored_table") == t, F.col("n_rows"))), F.lit(0)) for t in ("after", "before")
    ]
    report = counted[0].unionByName(counted[1]).unionByName(tickers.distinct()).groupBy("ticker").agg(
        (after - earlier).alias("rows_appended"), after.alias("rows_stored")
    )
    return stored_report(report, features_path)


def feature_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the features twice into a new table; the report of the second load."""
    path = run_dir(spark, "feature-appends")
    append_feature_load(spark, tables_dir, path)
    return append_feature_load(spark, tables_dir, path)


def latest_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.latest_feature_rows(feature_rows(spark, tables_dir))


def return_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_percentiles(daily_return(spark, tables_dir), value="daily_return")
