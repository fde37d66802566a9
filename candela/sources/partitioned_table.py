"""Keyed parquet tables partitioned by month, updated by replacing whole partitions.

Streaming and incremental jobs upsert rows into such a table: each update reads only
the month partitions it touches, merges, and replaces exactly those partitions
(dynamic partition overwrite). A daily load touches one or two months; a late or
revised bar adds its own month.

Updates are staged per epoch: the merged partitions are first written completely to
``_staging/epoch=<id>``, then copied over the table's partitions. Reading and replacing
the same partitions in one job is not possible, and staging also makes a replay safe:
if a run stops and the same epoch is replayed, a complete staging folder is re-applied
as it is, and an incomplete one is recomputed from the table. Every merge in this
package is idempotent (merging the same rows twice changes nothing), so the table
never loses or doubles rows across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "month"


def month_of(date_col: str = "date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn(PARTITION, month_of(date_col))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def remove_path(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def with_partition_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(PARTITION, T.StringType())])


def read_partitions(spark: SparkSession, table_dir: str, schema: T.StructType,
                    months: list[str] | None = None) -> DataFrame:
    """Rows of the table with their ``month`` (optionally only some months).

    The month list is a literal filter on the partition column, so only those folders
    are listed and read. An absent table reads as empty.
    """
    full = with_partition_field(schema)
    if not exists(spark, table_dir):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(table_dir)
    if months is not None:
        df = df.filter(F.col(PARTITION).isin(months))
    return df


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The whole table with the columns of ``schema`` (the month column dropped)."""
    return read_partitions(spark, table_dir, schema).drop(PARTITION)


def distinct_months(df: DataFrame, date_col: str = "date") -> list[str]:
    """Distinct months of ``df``; their number is bounded by the calendar span, not the rows."""
    return sorted(r[0] for r in df.select(month_of(date_col).alias(PARTITION)).distinct().collect())


def _order(rows: DataFrame) -> list[str]:
    return [c for c in (PARTITION, "ticker", "date") if c in rows.columns]


def commit_epoch(spark: SparkSession, table_dir: str, staging: str,
                 merged_partitions: Callable[[], DataFrame], months: list[str] | None = None) -> None:
    """Stage the merged partitions of one epoch, then replace them in the table.

    ``merged_partitions`` returns the full new content of every partition the epoch
    touches (with the ``month`` column). It is only called when no complete staging
    exists for this epoch. A staging folder this call wrote is removed after the copy; a
    replay that finds none recomputes the merge from the updated table, with the same
    result. One left by a stopped run is re-applied and kept.

    ``months`` names every month the epoch replaces. A month in it without any merged
    row is emptied: dynamic partition overwrite only replaces months that receive rows,
    so such a month is overwritten with an empty file instead.
    """
    staging = f"{staging.rstrip('/')}/merged"
    wrote = not exists(spark, f"{staging}/_SUCCESS")
    if wrote:
        merged = merged_partitions()
        merged.sortWithinPartitions(*_order(merged)).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    (
        staged.hint("rebalance", PARTITION)  # a busy month is split over several tasks and files
        .sortWithinPartitions(*_order(staged))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(table_dir)
    )
    if months:
        present = {r[0] for r in staged.select(PARTITION).distinct().collect()}
        columns = [f for f in staged.schema.fields if f.name != PARTITION]
        for month in sorted(set(months) - present):
            empty = spark.createDataFrame([], T.StructType(columns))
            empty.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{PARTITION}={month}")
    if wrote:
        remove_path(spark, staging)
