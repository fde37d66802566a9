"""Parquet table scans with declared schemas.

Column pruning and filter pushdown are left to Catalyst: callers select and filter
the returned DataFrame and the parquet scan receives only what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
