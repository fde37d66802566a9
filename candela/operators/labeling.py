"""From feature rows to the model-ready training set.

Order matters and follows the product: join features with their bars, label each
row by the next joined row, drop each ticker's last row, then drop incomplete rows.
Dropping incomplete rows earlier would change the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import finite_or_null
from candela.schemas import FEATURES

# Column holding the close of the next feature row of the same ticker.
NEXT_CLOSE = "next_close"


def join_features_with_bars(features: DataFrame, bars: DataFrame,
                            bar_columns: tuple[str, ...] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    """Inner equi-join on (ticker, date): every feature column, then the bar's columns.

    Duplicate keys on either side multiply. Both sides grow with the data, so no
    broadcast is forced; adaptive execution picks the strategy from runtime sizes.
    """
    right = bars.select("ticker", "date", *bar_columns)
    return features.join(right, ["ticker", "date"], "inner")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_next_feature_close(rows: DataFrame, value: str = "close", marker: str = "sma_50",
                            name: str = NEXT_CLOSE) -> DataFrame:
    """Close of the next row of the same ticker, in date order, whose ``marker`` is present.

    Over every bar, before the warm-up filter, this is the next *feature* row's close: a
    feature row's close is always present, since ``sma_50`` needs 50 present closes. It
    lets labeling run in the indicators' own window stage, ahead of the exponential
    averages' grouped map, so the labeled rows need no second exchange by ticker.
    ``lead ... IGNORE NULLS`` scans forward once per partition.
    """
    nxt = F.expr(
        f"lead(CASE WHEN {_quoted(marker)} IS NOT NULL THEN {_quoted(value)} END, 1) IGNORE NULLS "
        f"OVER (PARTITION BY ticker ORDER BY date)"
    )
    return rows.withColumn(name, nxt)


def label_by_next_close(rows: DataFrame, value: str = "close", name: str = "target",
                        trim: bool = False) -> DataFrame:
    """``target`` from a ``next_close`` column: 1 when strictly higher than ``value``, else 0.

    With ``trim``, rows without a next close (each ticker's last row) are dropped.
    """
    higher = F.col(NEXT_CLOSE) > F.col(value)
    labeled = rows.withColumn(name, F.coalesce(higher, F.lit(False)).cast("int"))
    return labeled.filter(F.col(NEXT_CLOSE).isNotNull()) if trim else labeled


def with_direction_label_and_trim(joined: DataFrame, value: str = "close") -> DataFrame:
    """Label and drop each ticker's last row in one Window operator.

    The last row is the one without a successor; ``lead`` of a constant finds it.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    higher = F.lead(value).over(w) > F.col(value)
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    labeled = joined.select(
        "*", F.coalesce(higher, F.lit(False)).cast("int").alias("target"), has_next.alias("_has_next")
    )
    return labeled.filter("_has_next").drop("_has_next")


def complete_cases(labeled: DataFrame, features=FEATURES) -> DataFrame:
    """Rows whose features are all present; NaN or infinite features count as missing."""
    cleaned = labeled.select(
        *[finite_or_null(F.col(c)).alias(c) if c in features else F.col(c) for c in labeled.columns]
    )
    return cleaned.dropna(subset=list(features))


def training_set(joined: DataFrame, features=FEATURES) -> DataFrame:
    """Keys, the features in fixed order and the 0/1 target. Keys never enter a model.

    Rows that carry ``next_close`` (from ``with_next_feature_close``) are labeled from it;
    other rows are labeled by a window over the joined rows themselves.
    """
    if NEXT_CLOSE in joined.columns:
        trimmed = label_by_next_close(joined, trim=True)
    else:
        trimmed = with_direction_label_and_trim(joined)
    labeled = complete_cases(trimmed, features)
    return labeled.select("ticker", "date", *features, "target")
