"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candela.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared folder and read from there."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
