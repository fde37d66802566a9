"""Jobs over landed price files: clean, load and rebuild.

``raw_dir`` holds one raw provider CSV file per ticker (``TICKER.csv``, or Spark's
``ticker=TICKER/`` folders); ``clean_dir`` receives one clean CSV file per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import cleaning as C
from candela.operators import indicators as I
from candela.operators.bars import normalize_missing_prices
from candela.schemas import BAR_COLUMNS, CLEAN_COLUMNS, RAW_COLUMNS
from candela.sources.bar_store import (
    append_bars,
    append_features,
    current_version_path,
    overwrite_atomically,
    read_bars,
    read_features,
    rows_per_ticker,
    stored_report,
)
from candela.sources.csv_files import (
    columns_of_layouts,
    discover_columns,
    header_layouts,
    read_positioned_lines,
    write_text_files_by_ticker,
)


def raw_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_positioned_lines(spark, raw_dir)


def union_tickers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.union_table(raw_lines(spark, raw_dir))


def source_ordinal(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.source_ordinal(raw_lines(spark, raw_dir))


def normalize_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.normalize_columns(raw_lines(spark, raw_dir))


def require_date_column(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.require_date_column(raw_lines(spark, raw_dir)).select("ticker", "column_names", "has_date")


def parse_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.parse_dates(raw_lines(spark, raw_dir))


def drop_invalid_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.drop_invalid_dates(raw_lines(spark, raw_dir))


def drop_corporate_actions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.drop_corporate_actions(raw_lines(spark, raw_dir))


def read_clean_files(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Clean files with every column typed by its header name, whatever each file's order."""
    lines = read_positioned_lines(spark, clean_dir)
    columns = discover_columns(lines, known=CLEAN_COLUMNS[1:])
    return C.typed_clean_table(lines, columns)


def write_clean_files(spark: SparkSession, raw_dir: str, clean_dir: str) -> None:
    """Clean every raw file into ``clean_dir/ticker=<ticker>/``: one headered CSV per
    ticker, rows sorted by date, no extra index column. Earlier clean files of the same
    tickers are replaced; other tickers' files stay. Fails, naming the columns, before
    writing anything if a raw file lacks a date column."""
    lines = raw_lines(spark, raw_dir)
    layouts = header_layouts(lines)
    C.require_date_in_layouts(layouts)
    columns = columns_of_layouts(layouts, known=RAW_COLUMNS)
    write_text_files_by_ticker(C.clean_file_lines(C.clean_rows(lines, columns), lines), clean_dir)


def clean_bars(spark: SparkSession, raw_dir: str, clean_dir: str) -> DataFrame:
    """Write the clean files and return their rows."""
    write_clean_files(spark, raw_dir, clean_dir)
    return read_clean_files(spark, clean_dir).select(*CLEAN_COLUMNS)


def clean_csv_scan(spark: SparkSession, clean_dir: str) -> DataFrame:
    return read_clean_files(spark, clean_dir).select(*CLEAN_COLUMNS)


def load_bars(spark: SparkSession, clean_dir: str, bars_path: str, mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Append every clean row to the bar table in one job, without deduplication.

    Returns (the bar table as stored, the stored report of rows loaded per ticker in this run).
    """
    rows = read_clean_files(spark, clean_dir).select(*BAR_COLUMNS)
    append_bars(rows, bars_path, mode=mode)
    return read_bars(spark, bars_path), stored_report(rows_per_ticker(rows, "ohlcv"), bars_path)


def reload_bars_overwrite(spark: SparkSession, clean_dir: str, table_dir: str, runs: int = 2) -> DataFrame:
    """Load the clean files ``runs`` times, each run replacing the table's contents.

    Each run writes a complete new version and only then switches the table to it, so a
    stopped run leaves the previous contents or the new ones, never a mix.
    """
    rows = read_clean_files(spark, clean_dir).select(*BAR_COLUMNS)
    for _ in range(runs):
        overwrite_atomically(spark, rows, table_dir)
    return read_bars(spark, current_version_path(spark, table_dir))


def merged_clean_bars(clean: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the clean row with the smallest raw index, NaN prices as null."""
    values = ["open", "high", "low", "close", "volume"]
    return normalize_missing_prices(clean.groupBy("ticker", "date").agg(*[F.min_by(c, "index").alias(c) for c in values]))


def rebuild_all_from_raw(spark: SparkSession, raw_dir: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean, load and compute indicators end to end into fresh tables below ``work_dir``.

    Returns (the stored feature table, the stored report of rows per ticker in both tables).
    """
    clean_dir, bars_path, features_path = (f"{work_dir}/{n}" for n in ("clean", "ohlcv", "technical_features"))
    write_clean_files(spark, raw_dir, clean_dir)
    clean = read_clean_files(spark, clean_dir)
    append_bars(clean.select(*BAR_COLUMNS), bars_path, mode="overwrite")
    features = I.technical_features(I.indicators(merged_clean_bars(clean)))
    append_features(features, features_path, mode="overwrite")
    stored = read_features(spark, features_path)
    counts = rows_per_ticker(read_bars(spark, bars_path), "ohlcv").unionByName(
        rows_per_ticker(stored, "technical_features")
    )
    return stored, stored_report(counts, features_path)
