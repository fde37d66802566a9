"""Operators over the stored daily-bar table.

A stored bar table may hold several deliveries of one (ticker, day): reruns of a
load, revised bars and exact copies. ``latest_bars`` merges them into the current
bar, and every indicator works on that merged series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import finite_or_null
from candela.schemas import PRICES

BAR_VALUES = ["open", "high", "low", "close", "volume"]


def latest_bars(bars: DataFrame, keys: tuple[str, ...] = ("ticker", "date"),
                version: str = "loaded_at", values: tuple[str, ...] = tuple(BAR_VALUES)) -> DataFrame:
    """One row per key: the delivery with the greatest ``version``.

    Rows sharing key and version are equal, so taking each value with ``max_by`` picks
    one consistent row. Every buffer is a fixed-width value, so Spark plans a hash
    aggregate with a map-side partial: repeated deliveries collapse before the shuffle,
    and a key delivered very many times still reaches its reducer as one row per map task.
    Values are kept as stored (null, NaN and 0 included). Idempotent.
    """
    aggs = [F.max_by(c, version).alias(c) for c in values] + [F.max(version).alias(version)]
    return bars.groupBy(*keys).agg(*aggs).select(*keys, *values, version)


def normalize_missing_prices(bars: DataFrame, prices: tuple[str, ...] = tuple(PRICES)) -> DataFrame:
    """NaN and infinite prices become null; row count and all other columns unchanged."""
    return bars.select(*[finite_or_null(F.col(c)).alias(c) if c in prices else F.col(c) for c in bars.columns])


def current_bars(stored: DataFrame) -> DataFrame:
    """The bar series the indicators use: latest delivery per (ticker, date), NaN as null."""
    return normalize_missing_prices(latest_bars(stored)).drop("loaded_at")


def _present(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per-ticker data-quality counts over the stored rows, repeats included.

    One aggregate pass with a map-side partial; ``days`` is an exact distinct count.
    """
    report = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("date").alias("days"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(F.isnan("close")).alias("nan_close"),
        F.count_if(F.col("close") == 0).alias("zero_close"),
        F.count_if(_present("high") & _present("low") & (F.col("high") < F.col("low"))).alias("high_below_low"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return report.select(
        "ticker", "n_rows", "days", (F.col("n_rows") - F.col("days")).alias("repeated_rows"),
        "null_close", "nan_close", "zero_close", "high_below_low", "null_volume", "first_date", "last_date",
    )


def chronological_positions(bars: DataFrame, partition: str = "ticker", order: str = "date",
                            name: str = "position") -> DataFrame:
    """1-based position of each row in date order within its ticker (bars, not days).

    A merged daily series holds at most one row per calendar day, so one ticker's
    window is bounded by the calendar, not by the data volume.
    """
    w = Window.partitionBy(partition).orderBy(order)
    return bars.withColumn(name, F.row_number().over(w).cast("bigint"))


def ohlcv_scan(bars: DataFrame, ticker: str) -> DataFrame:
    """One ticker's stored rows (repeats kept), oldest first, with a 1-based position.

    The equality predicate is pushed into the parquet scan. Rows of one day take
    consecutive positions in any order.
    """
    one = bars.filter(F.col("ticker") == F.lit(ticker)).select("ticker", "date", *BAR_VALUES)
    w = Window.partitionBy("ticker").orderBy("date")
    return one.select(F.row_number().over(w).cast("bigint").alias("position"), "date", *BAR_VALUES)
