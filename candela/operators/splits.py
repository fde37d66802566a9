"""Train/test splits of the labeled rows.

A global row position needs a total order over all rows; a window without a
partition would pull every row into one task. Instead rows are counted per group
(ticker or date), the small count table is accumulated, and the offsets are joined
back. The count table has one row per ticker or trading day, so it is bounded by the
universe and the calendar, not by the data; adaptive execution broadcasts it when
its measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_RATIO = 0.8


def _cumulative_counts(labeled: DataFrame, key: str) -> DataFrame:
    """Per ``key``: its row count, rows in all earlier keys, and the overall total."""
    counts = labeled.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.orderBy(key)
    return counts.select(
        key,
        "n",
        F.coalesce(F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )


def train_rows(total, ratio: float):
    """``floor(total * ratio)`` in double precision."""
    return F.floor(F.lit(float(ratio)) * total.cast("double"))


def with_panel_position(labeled: DataFrame, name: str = "position") -> DataFrame:
    """1-based position in (ticker, date) order across all tickers, plus the total count.

    Tickers compare by code point. Offsets come from the per-ticker count table; the
    rank within a ticker is a window partitioned by ticker.
    """
    offsets = _cumulative_counts(labeled, "ticker").select("ticker", "before", "total")
    w = Window.partitionBy("ticker").orderBy("date")
    joined = labeled.join(offsets, "ticker", "inner")
    return joined.withColumn(name, (F.col("before") + F.row_number().over(w)).cast("bigint"))


def split_positional(labeled: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """The first ``floor(ratio * N)`` rows in (ticker, date) order train; the rest test.

    Early tickers train entirely and the last ones test over dates already seen in
    training: this is the product's original, leaky split, kept for compatibility.
    """
    positioned = with_panel_position(labeled)
    split = F.when(F.col("position") <= train_rows(F.col("total"), ratio), "train").otherwise("test")
    return positioned.withColumn("split", split).drop("before", "total")


def split_chronological(labeled: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Leak-free split by date, one boundary D shared by all tickers.

    D is the latest date whose cumulative row count (all tickers, dates up to D) is at
    most ``floor(ratio * N)``. Cumulative counts rise with the date, so a date trains
    exactly when its own cumulative count is within the bound; no scalar is needed.
    If no date qualifies, every row tests.
    """
    per_date = _cumulative_counts(labeled, "date")
    flags = per_date.select(
        "date",
        F.when(F.col("before") + F.col("n") <= train_rows(F.col("total"), ratio), "train")
        .otherwise("test")
        .alias("split"),
    )
    return labeled.join(flags, "date", "inner")


def split_chronological_approx(labeled: DataFrame, ratio: float = TRAIN_RATIO,
                               accuracy: int = 10_000) -> DataFrame:
    """Date split at an approximate ``ratio`` quantile of the dates, in one aggregate pass.

    The boundary is a scalar subquery over a bounded quantile sketch: no per-date table
    and no ordered window. Rank error is at most ``N / accuracy`` plus one day's rows.
    """
    boundary = labeled.agg(F.percentile_approx("date", float(ratio), accuracy)).scalar()
    return labeled.withColumn("split", F.when(F.col("date") <= boundary, "train").otherwise("test"))


def walk_forward_periods(labeled: DataFrame, periods: int) -> DataFrame:
    """Every row with its test ``period``: 1 to ``periods``, or 0 for the dates before them.

    The periods are consecutive and cover as many dates each as fit ``periods + 1`` times into
    all dates; the remaining, oldest dates only train. The date table has a row per trading day.
    """
    dates = labeled.select("date").distinct()
    days = dates.count()
    length = days // (periods + 1)
    if length == 0:
        raise ValueError(f"{days} dates are too few for {periods} test periods")
    place = F.row_number().over(Window.orderBy("date")) - 1 - (days - periods * length)
    numbered = dates.withColumn("period", F.greatest(F.floor(place / length) + 1, F.lit(0)).cast("int"))
    return labeled.join(numbered, "date")
