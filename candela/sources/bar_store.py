"""Stored tables: the bar table (``ohlcv``) and the technical feature table.

Parquet is the default store. Rows are sorted by (ticker, date) within each file so
that parquet row-group statistics let a one-ticker scan skip most of a table.

Appends are plain inserts without conflict handling (a rerun duplicates rows);
``mode="overwrite"`` replaces the table. A file-based overwrite deletes the old
files before the new ones are committed; ``overwrite_atomically`` writes a new
version folder and switches to it only after the write succeeded.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.schemas import BAR_COLUMNS, FEATURES, OHLCV, TECHNICAL_FEATURES

POINTERS = "_versions"


def write_sorted(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as parquet in one job, rows sorted by (ticker, date) within each file."""
    df.sortWithinPartitions("ticker", "date").write.mode(mode).parquet(path)


def append_bars(bars: DataFrame, path: str, mode: str = "append") -> None:
    write_sorted(bars.select(*BAR_COLUMNS), path, mode)


def append_features(features: DataFrame, path: str, mode: str = "append") -> None:
    write_sorted(features.select("ticker", "date", *FEATURES), path, mode)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OHLCV).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TECHNICAL_FEATURES).parquet(path)


def rows_per_ticker(table: DataFrame, stored_table: str) -> DataFrame:
    """Rows stored per ticker, labelled with the table's name."""
    return table.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "ticker", F.lit(stored_table).alias("stored_table"), "n_rows"
    )


def stored_report(counts: DataFrame, table_path: str) -> DataFrame:
    """The report of one load, written beside its table and read from there."""
    folder = f"{table_path.rstrip('/')}-loads/{time.time_ns():020d}-{uuid.uuid4().hex}"
    counts.write.parquet(folder)
    return counts.sparkSession.read.schema(counts.schema).parquet(folder)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def overwrite_atomically(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Replace a table's contents so that a stopped run leaves the old or the new rows, never a mix.

    Rows go to a fresh version folder. Only after that write has committed is a new
    pointer file added under ``_versions/``: written under a temporary name, then renamed
    to a name that sorts after every earlier pointer (renaming to a new name is atomic on
    HDFS-like stores). Readers follow the last pointer. Nothing is deleted: earlier
    versions stay for readers still using them.
    """
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex}"
    write_sorted(df, f"{table_dir.rstrip('/')}/{version}", mode="errorifexists")
    fs, base, jvm = _hadoop_fs(spark, table_dir)
    pointers = jvm.org.apache.hadoop.fs.Path(base, POINTERS)
    fs.mkdirs(pointers)
    tmp = jvm.org.apache.hadoop.fs.Path(pointers, f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(pointers, version)):
        raise RuntimeError(f"could not publish version {version} of {table_dir}")
    return current_version_path(spark, table_dir)


def current_version_path(spark: SparkSession, table_dir: str) -> str:
    """Folder of the table's current version: the one named by the last pointer."""
    fs, base, jvm = _hadoop_fs(spark, table_dir)
    names = [
        status.getPath().getName()
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(base, POINTERS))
        if status.getPath().getName().startswith("v-")
    ]
    if not names:
        raise FileNotFoundError(f"{table_dir} has no published version")
    return f"{table_dir.rstrip('/')}/{max(names)}"
