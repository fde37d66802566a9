"""Prefix trie of conversations by whole-sequence collapse.

Identical conversations become one weighted sequence with a list of those that end there.
A sequence that is a proper prefix of another is no leaf; an anti-join tells them apart.
Every distinct sequence then adds its weight to each of its prefixes, the trie's nodes.

A node is owned by the sequence with the smallest conversation among those that pass it.
Since each node has one owner, sums over distinct nodes of a subtree become sums over the
sequences that pass its top: what a sequence owns below. So every step is an aggregate or a
join whose rows grow with the turns of distinct sequences, never with pairs of nodes.

A prefix is known by two 64-bit hashes, each the exclusive-or of hashes of position, role
and text; texts themselves are not shuffled.

Input: one row per conversation, ``conv_id, turns``, with ``turns`` an array of
``role, text`` in order. Defined cases: null turns are an empty conversation, which ends at
the root; a null role or text is empty; repeated rows are members of their own; a null
``conv_id`` comes before all others and is left out of lists of ends. Without conversations
there is no node. A conversation must fit in a row. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.storage import stored

NODE = ["node_a", "node_b"]
SEQUENCE = ["sequence_a", "sequence_b"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _steps(turns: Column) -> Column:
    """For the root and every turn: what it adds to the prefix hashes, and its code points."""
    def step(turn: Column, place: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.struct(
            F.xxhash64(place, role, text).alias("a"), F.xxhash64(role, text, place).alias("b"),
            F.char_length(text).cast("long").alias("chars"),
        )

    none = F.lit(0).cast("long")
    root = F.array(F.struct(none.alias("a"), none.alias("b"), none.alias("chars")))
    return F.when(turns.isNull(), root).otherwise(F.concat(root, F.transform(turns, step)))


def sequence_members(conversations: DataFrame) -> DataFrame:
    """Every conversation with its steps and the key of its whole sequence."""
    def folded(part: str) -> Column:
        return F.aggregate("steps", F.lit(0).cast("long"), lambda key, step: key.bitwiseXOR(step[part]))

    return conversations.select("conv_id", _steps(F.col("turns")).alias("steps")).select(
        folded("a").alias("sequence_a"), folded("b").alias("sequence_b"), "conv_id", "steps"
    )


def weighted_paths(members: DataFrame) -> DataFrame:
    """One row per distinct sequence and prefix of it, with the sequence's weight.

    ``first`` is the sequence's smallest conversation, ``length`` its number of turns and
    ``chars`` the size of the prefix's last text.
    """
    sequences = members.groupBy(SEQUENCE).agg(
        F.count(F.lit(1)).alias("weight"), F.min(F.struct(F.col("conv_id").isNotNull(), "conv_id"))["conv_id"].alias("first"),
        F.first("steps").alias("steps"),
    )
    so_far = Window.partitionBy(SEQUENCE).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return sequences.select(
        *SEQUENCE, "weight", "first", (F.size("steps") - 1).alias("length"), F.posexplode("steps").alias("depth", "step")
    ).select(
        *SEQUENCE, "weight", "first", "length", "depth", F.col("step.chars").alias("chars"),
        F.bit_xor("step.a").over(so_far).alias("node_a"), F.bit_xor("step.b").over(so_far).alias("node_b"),
    )


def leaf_sequences(paths: DataFrame) -> DataFrame:
    """Keys of the sequences that are no proper prefix of another one."""
    proper = paths.filter("depth < length").select(*NODE).distinct()
    return paths.filter("depth = length").join(proper, NODE, "left_anti").select(*SEQUENCE)


def end_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's conversations, in ascending order and joined by commas.

    Ids stream through the digest, so a sequence that very many conversations share needs
    no memory for its list.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, digest = None, None

        def row(key, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"node_a": [key[0]], "node_b": [key[1]], "ends_sha256": [digest.hexdigest()]},
                pa.schema([("node_a", pa.int64()), ("node_b", pa.int64()), ("ends_sha256", pa.string())]),
            )

        for batch in batches:
            a, b, ids = (column.to_pylist() for column in batch.columns)
            start = 0
            for i in range(1, len(a) + 1):
                if i < len(a) and a[i] == a[start] and b[i] == b[start]:
                    continue
                said = ",".join(map(str, ids[start:i])).encode()
                if (a[start], b[start]) == open_key:
                    digest.update(b"," + said)
                else:
                    if open_key is not None:
                        yield row(open_key, digest)
                    open_key, digest = (a[start], b[start]), hashlib.sha256(said)
                start = i
        if open_key is not None:
            yield row(open_key, digest)

    ends = members.filter("conv_id is not null").select(*SEQUENCE, "conv_id")
    dealt = ends.repartition(*SEQUENCE).sortWithinPartitions(*SEQUENCE, "conv_id")
    return dealt.mapInArrow(digests, "node_a long, node_b long, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every node of the trie with its place, its members and sums over its subtree.

    ``conv_id`` is the smallest member, ``n_convs`` the members, ``n_children`` the children,
    ``n_leaves`` the childless nodes in the subtree, and ``saved_tokens`` the code points that
    need not be computed again when members share the subtree's prefixes.
    """
    members = stored(sequence_members(conversations), "trie-members")
    paths = stored(weighted_paths(members), "trie-paths")
    rank = F.struct(F.col("first").isNotNull().alias("known"), "first", *SEQUENCE)
    # Stored, so that the join reads plain exchanges, whose hot keys Spark can split.
    owners = stored(paths.groupBy(NODE).agg(F.min(rank).alias("owner")), "trie-owners")
    leaves = leaf_sequences(paths).withColumn("leaf", F.lit(1))
    known = paths.join(owners, NODE).join(leaves, SEQUENCE, "left").withColumn("owned", (rank == F.col("owner")).cast("int"))

    path = Window.partitionBy(SEQUENCE).orderBy("depth")
    below = path.rowsBetween(0, Window.unboundedFollowing)
    placed = known.select(
        *NODE, "depth", "weight", "leaf", F.col("owner.first").alias("conv_id"),
        F.lag("owner.first").over(path).alias("parent"),
        F.lead("owned").over(path).alias("child"),
        (F.col("weight") * F.sum("chars").over(below) - F.sum(F.col("chars") * F.col("owned")).over(below)).alias("saved"),
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    nodes = placed.groupBy(*NODE, "depth", "conv_id").agg(
        F.max("parent").alias("parent_conv_id"), total("weight").alias("n_convs"), total("child").alias("n_children"),
        total("leaf").alias("n_leaves"), total("saved").alias("saved_tokens"),
    )
    return nodes.join(end_digests(members), NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
