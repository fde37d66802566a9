"""Incremental maintenance of the technical feature table.

The feature table is stored in segments, one parquet partition ``since=<first date>``
per load, with the feature rows dated from its ``since`` up to its ``until`` bound. Beside
the table, each load leaves the indicator state at its ``until``: per ticker the last 49
bars and the running averages. The next load starts there and reads only newer bars.
Because every indicator looks only backward, rows already stored are never recomputed or
changed by later bars.

Rerunning a load replaces exactly its own segment (dynamic partition overwrite), so a
load that stopped half-way and is run again leaves no missing or doubled rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import bars as B
from candela.operators import indicators as I
from candela.schemas import INDICATOR_STATE, TECHNICAL_FEATURES
from candela.session import checkpoint_dir, run_dir
from candela.sources.partitioned_table import exists
from candela.sources.tables import read_table

SEGMENT = "since"
STATE_BOUND = "until"
FIRST_SEGMENT = "start"
DEFAULT_CUTOFF = dt.date(2026, 1, 1)


def _write_partition(rows: DataFrame, folder: str, column: str, value: str) -> None:
    """Write (or rewrite) one partition of a table; the others are left as they are."""
    (
        rows.withColumn(column, F.lit(value))
        .repartition("ticker")
        .sortWithinPartitions("ticker", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(folder)
    )


def stored_state(spark: SparkSession, table_dir: str, day: dt.date) -> DataFrame | None:
    """The indicator state before ``day``, if a load that ended there has stored it."""
    folder = f"{_state_dir(table_dir)}/{STATE_BOUND}={day.isoformat()}"
    return spark.read.schema(INDICATOR_STATE).parquet(folder) if exists(spark, folder) else None


def _state_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}-state"


def read_feature_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType(list(TECHNICAL_FEATURES.fields) + [T.StructField(SEGMENT, T.StringType())])
    return spark.read.schema(schema).parquet(table_dir).drop(SEGMENT)


def load_features(stored_bars: DataFrame, table_dir: str, since: dt.date | None = None,
                  until: dt.date | None = None) -> None:
    """One load: the feature rows of [since, until) appended as their own segment.

    With the state that the load before it left, only bars from ``since`` on are read.
    Without one, whole histories are. A load with an ``until`` leaves the state there.
    """
    spark = stored_bars.sparkSession
    state = stored_state(spark, table_dir, since) if since else None
    bars = stored_bars.filter(F.col("date") < F.lit(until)) if until else stored_bars
    if state is not None:
        bars = bars.filter(F.col("date") >= F.lit(since))
    checkpoint_dir(spark)
    rows = I.indicators_after(state, B.current_bars(bars)).checkpoint()
    features = I.technical_features(rows.filter("not known"))
    if since:
        features = features.filter(F.col("date") >= F.lit(since))
    if until:
        _write_partition(I.indicator_state(rows), _state_dir(table_dir), STATE_BOUND, until.isoformat())
    _write_partition(features, table_dir, SEGMENT, since.isoformat() if since else FIRST_SEGMENT)


def incremental_feature_update(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF,
                               table_dir: str | None = None) -> DataFrame:
    """A first load from the bars dated before ``cutoff``, then a second load that adds the
    bars from ``cutoff`` on and appends only the feature rows dated ``cutoff`` or later."""
    out = table_dir or run_dir(spark, "incremental_features")
    bars = read_table(spark, tables_dir, "daily_bars")
    load_features(bars, out, since=None, until=cutoff)
    load_features(bars, out, since=cutoff, until=None)
    return read_feature_segments(spark, out)
