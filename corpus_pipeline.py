"""Corpus preparation in five stages, each reading what the one before it wrote.

Quality rules drop junk documents and bad lines, near copies shrink to one document each,
benchmark passages are cut out, sources are mixed to their target weights, and the result
is placed into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.llm import decontamination, jaccard_join, line_quality, slot_sharding, source_mixing
from candela.llm.columns import read_corpus
from candela.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the line-first quality rules, without their failed lines."""
    return line_quality.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose five-word shingles are at least 80 % alike."""
    return jaccard_join.without_near_duplicates(docs)


def decontamination_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in the benchmark's items."""
    return decontamination.decontaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target weight calls for."""
    return source_mixing.mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their slot and shard."""
    return slot_sharding.sharded_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", decontamination_of_benchmarks),
    ("source_mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; every stage's rows are written as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
