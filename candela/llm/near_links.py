"""Components of similar sets from candidate buckets, without all pairs of a bucket.

Sets that share a bucket may be similar. Comparing all of them with each other would cost
the square of a bucket, so first every member is compared with one hub of the bucket only.
In a group of near copies that already joins most. Then only members of different
components that meet in a bucket are still compared, in blocks. That settles every remaining
candidate: two sets in one component need no further comparison to be known as connected.

Sets are packed arrays of sorted 64-bit hashes, or anything smaller that ``unpack`` turns
into such arrays where they are compared; similarity is exact on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.storage import stored

BLOCK_SETS = 128  # sets compared at once with as many others
FEW_PAIRS = 12  # so few are compared one by one

Unpack = Callable[[pa.Array], list[np.ndarray]]


def packed_hashes(items: pa.Array) -> list[np.ndarray]:
    """The sets of a column of packed hashes."""
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in items]


def _shared_count(x: np.ndarray, y: np.ndarray) -> int:
    """Intersection size of two sets."""
    return int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int, unpack: Unpack = packed_hashes) -> DataFrame:
    """The pairs (a, b) whose sets' intersection is at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(unpack(batch.column("items_a")), unpack(batch.column("items_b"))):
                shared = _shared_count(x, y)
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda s: sets.select(F.col("key").alias(s), F.col("items").alias(f"items_{s}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    if unpack is packed_hashes:  # here the bytes tell the sizes of the sets
        joined = joined.filter(
            (F.octet_length("items_a") * 100 >= F.octet_length("items_b") * percent)
            & (F.octet_length("items_b") * 100 >= F.octet_length("items_a") * percent)
        )
    return joined.select("a", "b", "items_a", "items_b").mapInArrow(compare, "a long, b long")


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection size of every set on the left with every one on the right."""
    if len(left) * len(right) <= FEW_PAIRS:
        return np.array([[_shared_count(x, y) for y in right] for x in left])
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(s) for s in x])) for x in (left, right)]
    common = np.intersect1d(np.unique(sides[0][0]), np.unique(sides[1][0]), assume_unique=True)
    places = []
    for items, owner in sides:
        at = np.minimum(np.searchsorted(common, items), max(len(common) - 1, 0))
        found = common[at] == items if len(common) else np.zeros(len(items), bool)
        places.append((at[found], owner[found]))
    counts = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, len(common), 4096):
        holds = []
        for (at, owner), n in zip(places, counts.shape):
            inside = (at >= begin) & (at < begin + 4096)
            table = np.zeros((n, 4096), np.float32)
            table[owner[inside], at[inside] - begin] = 1
            holds.append(table)
        counts += holds[0] @ holds[1].T
    return counts


def _unpacked_blocks(column: pa.ListArray, unpack: Unpack) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The sets of every block with their components; small blocks are unpacked together."""
    ends = np.cumsum(column.value_lengths().to_numpy())
    starts = np.concatenate([[0], ends[:-1]])
    together = starts // (2 * BLOCK_SETS)
    for rows in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(together)) + 1):
        values = column.slice(rows[0], len(rows)).flatten()
        sets, components = unpack(values.field("items")), values.field("component").to_numpy()
        for begin, end in zip(starts[rows] - starts[rows[0]], ends[rows] - starts[rows[0]]):
            yield sets[begin:end], components[begin:end]


def links_between_components(rest: DataFrame, sets: DataFrame, percent: int, unpack: Unpack = packed_hashes) -> DataFrame:
    """Pairs of components (a, b) that a similar pair of open keys connects.

    Components that meet in a bucket form a family. Its keys are dealt into blocks, apart
    for its largest component and for all others. A block of the others is compared with
    every block of the family at once, so rows count blocks and not pairs, and the largest
    component is never compared with itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            if not batch.num_rows:
                continue
            for (a, ca), (b, cb) in zip(*[_unpacked_blocks(batch.column(s), unpack) for s in ("left", "right")]):
                na, nb = (np.array([len(v) for v in x]) for x in (a, b))
                shared = _shared_counts(a, b)
                similar = 100 * shared >= percent * (na[:, None] + nb[None, :] - shared)
                i, j = np.nonzero(similar & (ca[:, None] != cb[None, :]))
                found.append(np.unique(np.column_stack([ca[i], cb[j]]), axis=0))
            pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    families = connected_components(rest.select(F.col("component").alias("a"), F.col("largest").alias("b")))
    keys = rest.select("key", "component").distinct().join(
        families.select(F.col("node").alias("component"), F.col("component").alias("family")), "component"
    )
    sizes = keys.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    tops = sizes.groupBy("family").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("total"))
    major = F.col("component") == F.col("top.component")
    count = F.when(major, F.col("top.n")).otherwise(F.col("total") - F.col("top.n"))
    dealt = keys.join(tops, "family").select(
        "family", "key", "component", major.alias("major"),
        F.pmod(F.xxhash64("key"), F.ceil(count / BLOCK_SETS)).alias("part"),
    )
    blocks = stored(
        dealt.join(sets, "key").groupBy("family", "major", "part")
        .agg(F.collect_list(F.struct("component", "items")).alias("block"), F.min("component").alias("low"),
             F.max("component").alias("high")), "set-blocks",
    )
    others = blocks.filter("not major").select(
        "family", F.col("part").alias("own"), F.col("block").alias("left"), F.col("low").alias("own_low"),
        F.col("high").alias("own_high"),
    )
    # Two blocks of one and the same component have nothing to connect.
    met = others.join(blocks.withColumnRenamed("block", "right"), "family").filter(
        "(major or part >= own) and least(low, own_low) != greatest(high, own_high)"
    )
    return met.select("left", "right").mapInArrow(compare, "a long, b long").distinct()


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that still hold several components, with their component."""
    known = components.select(F.col("node").alias("key"), "component")
    rows = members.join(known, "key", "left").withColumn("component", F.coalesce("component", "key"))
    parts = rows.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("parts")
    ).filter("parts > 1")
    return rows.join(mixed.select("bucket", F.col("top.component").alias("largest")), "bucket")


def shared_buckets(members: DataFrame) -> DataFrame:
    """The members (bucket, key) of buckets that more than one key is in."""
    same = Window.partitionBy("bucket")
    return members.withColumns({"low": F.min("key").over(same), "high": F.max("key").over(same)}).filter(
        "low != high"
    ).select("bucket", "key")


def linked_components(members: DataFrame, sets_of, percent: int = 80, unpack: Unpack = packed_hashes) -> DataFrame:
    """``node, component`` of all keys similar to another that shares a bucket with them.

    ``members`` has ``bucket, key`` (long); ``sets_of(keys)`` gives ``key, items`` for a
    frame of keys. Keys without a link have no row.
    """
    members = stored(members.select("bucket", "key").distinct(), "buckets")
    # The smallest key is the hub, so that links mostly form the stars that components end as.
    hubs = members.groupBy("bucket").agg(F.min("key").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stars = stored(
        members.join(hubs, "bucket").filter("key != a").select("a", F.col("key").alias("b")).distinct(), "star-pairs"
    )
    named = stars.select(F.col("a").alias("key")).union(stars.select("b")).distinct()
    sets = stored(sets_of(named), "candidate-sets")
    links = stored(similar_pairs(stars, sets, percent, unpack), "star-links")
    components = connected_components(links)

    rest = stored(_labelled(members, components), "open-buckets")
    more = stored(links_between_components(rest, sets, percent, unpack), "cross-links")
    if more.isEmpty():
        return components
    joined = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(more.unionByName(joined))
