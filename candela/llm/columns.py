"""Column expressions shared by the corpus operators.

Everything here runs inside Spark's own expressions; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet`` with the columns its files declare."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    The optimizer may copy an expression into the lambdas that refer to it, which would
    split a text again for each of its words. A lambda variable cannot be copied.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words between white space, in order; an empty array for a null text."""
    pieces = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.array_remove(pieces, "")


def word_count(text: Column) -> Column:
    """The number of words between white space; 0 for a null text."""
    return F.size(words(text)).cast("long")


def utf8_size(text: Column) -> Column:
    """Bytes of the text in UTF-8; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def carried(docs: DataFrame, *needed: str) -> DataFrame:
    """``needed`` columns beside the whole row as ``_row``, safe from columns added later."""
    return docs.select(F.struct("*").alias("_row"), *needed)


def free_name(rows: DataFrame, name: str) -> str:
    """``name`` behind as many underscores as no column of ``rows`` has."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
