"""Mix sources to target weights by weighted fair queueing.

Every document gets a place in its source's shuffled order. Its virtual finish time is the
words its source has sent by then, divided by the source's target; sources thus advance in
step with their targets. The mix is all copies in order of finish time, cut where the
budget is used up. A source whose target exceeds its size repeats, up to ``max_epochs``
times; what it cannot take goes to the others by weight.

Running sums are taken in two levels, first over hash ranges and then inside each, so a
source with a third of all rows is spread over many tasks. Only ids and sizes are shuffled,
not texts.

Defined cases: a null text has size 0; documents of size 0 are never taken; a null source
is a source of its own, last in order; equal rows are interchangeable and each keeps its
own place; an empty table gives an empty mix. Reruns give the same mix for the same seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.columns import carried, read_corpus, word_count
from candela.session import run_dir

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 17
RANGE_ROWS = 50_000  # rows of a hash range or finish-time range, about; each is sorted in one task


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target``, one row per source of ``sizes`` (source, size).

    Weights repeat over the sources in code-point order, null last. Targets share
    ``share`` of all sizes by weight; one that would exceed ``max_epochs`` times its
    source stops there and the rest is shared again. That ends at a common level: sorted
    by limit per weight, the first sources stop and all others take level times weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    by_limit = Window.orderBy("per_weight", "source")
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
    ranked = limited.withColumn("per_weight", F.col("limit") / F.col("weight")).withColumns({
        "budget": F.sum("source_size").over(whole) * F.lit(float(share)),
        "limits": F.sum("limit").over(by_limit),
        "heavier": F.sum("weight").over(whole) - F.sum("weight").over(by_limit),
    })
    stops = F.col("limits") + F.col("per_weight") * F.col("heavier") <= F.col("budget")
    left = F.col("budget") - F.coalesce(F.sum(F.when(stops, F.col("limit"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~stops, F.col("weight"))).over(whole)
    target = F.when(stops, F.col("limit")).otherwise(F.least(left / open_weight * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_size", target.alias("target"))


def _running_total(rows: DataFrame, keys: list[str], order: list[Column | str], size: str, name: str) -> DataFrame:
    """``name``: the sum of ``size`` up to each row, by ``keys`` and then ``_range, *order``.

    Sums per range are small; their running total gives each range its start, and only the
    rows of one range are sorted together.
    """
    ranges = rows.groupBy(*keys, "_range").agg(F.sum(size).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_at"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    matched = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_range") == F.col("_at")]
    summed = rows.withColumn("_inside", F.sum(size).over(inside)).join(starts, matched)
    return summed.withColumn(name, F.col("_start") + F.col("_inside")).drop(
        "_start", "_inside", "_at", *[f"_{k}" for k in keys]
    )


def virtual_times(sizes: DataFrame, targets: DataFrame, ranges: int, max_epochs: int = MAX_EPOCHS,
                  seed: int = SEED) -> DataFrame:
    """A row per document copy that may enter the mix, with its virtual ``finish`` time.

    Time 1 is where a source has sent its target; the copy that crosses it still counts.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = sizes.filter("size > 0").withColumn("_key", key).withColumn(
        "_range", F.floor((F.col("_key") / F.lit(2.0**64) + 0.5) * ranges)  # in the order of the keys
    )
    summed = _running_total(placed, ["source"], ["_key", "doc_id", "size", "row"], "size", "sent")
    shares = targets.filter("target > 0").withColumnRenamed("source", "_source")
    known = summed.join(shares, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_range", "_key")
    copies = known.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))).withColumn(
        "_sent", F.col("epoch") * F.col("source_size") + F.col("sent")
    )
    started = F.col("_sent") - F.col("size") < F.col("target")
    return copies.filter(started).withColumn("finish", F.col("_sent") / F.col("target")).drop("_sent", "sent")


def mixed(sizes: DataFrame, targets: DataFrame, budget: int, ranges: int, max_epochs: int = MAX_EPOCHS,
          seed: int = SEED) -> DataFrame:
    """All copies in the mix with their ``finish`` time and ``used``, the budget used by then.

    Copies are ordered by finish time over all sources and cut where the budget ends.
    """
    timed = virtual_times(sizes, targets, ranges, max_epochs, seed).withColumn("_range", F.floor(F.col("finish") * ranges))
    order = ["finish", "source", "doc_id", "size", "epoch", "row"]
    return _running_total(timed, [], order, "size", "used").filter(F.col("used") <= F.lit(budget)).drop("_range")


def with_copies(docs: DataFrame, share: float = 1.0, weights: tuple[int, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """All rows of ``doc_id, source, size`` and more with ``source_size, target`` and ``copies``.

    ``copies`` says how often the mix takes the row. The rows are written once, each with a
    number of its own: the order is found from ids and sizes alone, and equal rows still get
    their own copies.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mix-rows")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    sizes = rows.select("row", "doc_id", "source", "size")
    budget, count = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    targets = source_targets(sizes, weights, share, max_epochs)
    taken = mixed(sizes, targets, round(budget * share), count // RANGE_ROWS + 1, max_epochs, seed).groupBy("row").agg(
        F.count(F.lit(1)).cast("int").alias("copies")
    )
    shares = targets.withColumnRenamed("source", "_of")
    joined = rows.join(shares, F.col("source").eqNullSafe(F.col("_of")), "left").join(taken, "row", "left")
    return joined.withColumn("copies", F.coalesce("copies", F.lit(0))).drop("_of", "row")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix in the input's columns: each document as often as the mix takes it."""
    sized = carried(docs, "doc_id", "source", "text").withColumn("size", word_count(F.col("text"))).drop("text")
    counted = with_copies(sized, **options).filter("copies > 0")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
