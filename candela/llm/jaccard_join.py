"""N-gram Jaccard join by prefixes of token combinations.

A document is the set of its distinct five-word shingles; two documents link when the
intersection is at least 80 % of the union. Then each lacks at most a fifth of the other's
shingles, so they must share one of the first few in any common order: rarest first, a
prefix mostly holds shingles that no other document has, which match nothing. Rare shingles
are indexed alone. Frequent ones would fill huge buckets, so the prefix is extended and
pairs of them are indexed instead. Candidates are verified on the whole sets.

Equal sets are one class from the start. Long documents take part with a hash sample of
their shingles (about 64 to 160), drawn alike in all documents; the allowed number of
missing shingles is then a tail bound that a link breaks with probability below 1e-12.

Defined cases: a null or empty text has no shingles, links with nothing and is its own
component; with fewer than five words the whole sequence is the only shingle; repeated rows
and copies share a component; a null id stays null unless a linked document has one. Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from candela.llm.columns import carried, read_corpus
from candela.llm.near_links import linked_components
from candela.llm.storage import stored
from candela.llm.tokens import mixed, shingle_sets

WIDTH = 5
PERCENT = 80
FULL_SIZE = 128      # sets up to this size take part whole
RARE = 32            # shingles in more sets than this are indexed in pairs
GROUPS = 3           # frequent shingles pair up within so many hash groups
TAIL = 27.7          # -ln(1e-12)


def set_key(items: np.ndarray) -> int:
    """A 64-bit key of a set of hashes; 0 for the empty set."""
    if not len(items):
        return 0
    total = np.array([mixed(items + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(items))])
    return int(mixed(total).view(np.int64)[0]) or 1


def level_of(size: int) -> int:
    """Sampling level: the set takes part with one in 2^level of its shingles."""
    return max(0, int(np.ceil(np.log2(size / FULL_SIZE)))) if size > FULL_SIZE else 0


def levels(size: int) -> set[int]:
    """A pair meets at the level of its smaller set, which has at least 80 % of the size."""
    return {level_of(size), level_of(-(-size * PERCENT // 100))}


def allowed_missing(size: int, level: int) -> int:
    """How many sampled shingles a linked document may lack."""
    most = size * (100 - PERCENT) // 100
    if level == 0:
        return most
    rate = 0.5**level
    spread = most * rate * (1 - rate)
    return min(most, int(most * rate + TAIL / 3 + np.sqrt(TAIL * TAIL / 9 + 2 * TAIL * spread)))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text_hash, n_shingles, key`` of every row."""
    for batch in batches:
        keys, sizes = [], []
        for items in shingle_sets(batch.column("text"), WIDTH):
            keys.append(set_key(items))
            sizes.append(len(items))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
            ["doc_id", "text_hash", "n_shingles", "key"],
        )


def _sampled_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shingle, key, size, level, sampled`` of every set, once per input partition."""
    seen: set[int] = set()
    for batch in batches:
        parts: list[tuple] = []
        for items in shingle_sets(batch.column("text"), WIDTH):
            key, size = set_key(items), len(items)
            if size < 4 or key in seen:  # smaller sets link only with equal ones
                continue
            seen.add(key)
            for level in levels(size):
                drawn = items[(items & np.uint64((1 << level) - 1)) == 0] if level else items
                parts.append((mixed(drawn + np.uint64(level)).view(np.int64), key, size, level))
        if parts:
            counts = [len(p[0]) for p in parts]
            column = lambda i, kind: pa.array(np.repeat(np.array([p[i] for p in parts], kind), counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([p[0] for p in parts])), column(1, np.int64),
                 pa.array(np.repeat(np.array([p[2] * 64 + p[3] for p in parts], np.int64), counts)),
                 pa.array(np.repeat(np.array(counts, np.int32), counts))],
                ["shingle", "key", "size_level", "sampled"],
            )


def prefix_signatures(shingles: np.ndarray, counts: np.ndarray, needed: int) -> np.ndarray:
    """Signatures of a set's shared shingles, so that ``needed - 1`` losses leave one.

    Rare shingles come first, each a signature. A loss can break all pairs that a frequent
    shingle is in, so within a hash group all but one shingle count, and the prefix grows
    by one for each group in use.
    """
    order = np.lexsort((shingles, counts))
    shingles, frequent = shingles[order], counts[order] > RARE
    alone = shingles[~frequent][:needed]
    if len(alone) >= needed:
        return alone
    often = shingles[frequent]
    group = often.view(np.uint64) % np.uint64(GROUPS)
    first = np.zeros(len(often), bool)
    first[np.unique(group, return_index=True)[1]] = True
    used = int(np.searchsorted(np.cumsum(~first), needed - len(alone))) + 1
    often, group = often[:used].view(np.uint64), group[:used]
    pairs = [alone]
    for g in range(GROUPS):
        own = np.sort(often[group == g])
        i, j = np.triu_indices(len(own), 1)
        pairs.append(mixed(own[i] * np.uint64(0x9E3779B97F4A7C15) + own[j]).view(np.int64))
    return np.concatenate(pairs)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, buckets = [], []
        for row in batch.to_pylist():
            size, level = divmod(row["size_level"], 64)
            shared = np.array([(x["shingle"], x["sets"]) for x in row["shared"]], np.int64).reshape(-1, 2)
            alone = row["sampled"] - len(shared)
            needed = allowed_missing(size, level) + 1 - alone
            if needed > 0:
                found = prefix_signatures(shared[:, 0].copy(), shared[:, 1], needed)
                keys.append(np.full(len(found), row["key"], np.int64))
                buckets.append(found)
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(buckets)), pa.array(np.concatenate(keys))], ["bucket", "key"]
            )


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(set_key(items), items.tobytes()) for items in shingle_sets(batch.column("text"), WIDTH)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in sets], pa.int64()), pa.array([x for _, x in sets], pa.binary())], ["key", "items"]
        )


def candidate_buckets(texts: DataFrame) -> DataFrame:
    """``bucket, key``: sets with a common bucket may link; linked sets have one."""
    shingles = texts.select("text").mapInArrow(
        _sampled_shingles, "shingle long, key long, size_level long, sampled int"
    )
    same = Window.partitionBy("shingle")
    shared = shingles.withColumns({
        "low": F.min("key").over(same), "high": F.max("key").over(same), "sets": F.count(F.lit(1)).over(same),
    }).filter("low != high")
    by_set = shared.groupBy("key", "size_level").agg(
        F.max("sampled").alias("sampled"), F.collect_set(F.struct("shingle", "sets")).alias("shared")
    )
    return by_set.mapInArrow(_signature_rows, "bucket long, key long")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, key`` of every row, stored."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return stored(
        texts.mapInArrow(_set_rows, f"doc_id {id_type}, text_hash long, n_shingles long, key long"), "shingle-sets"
    )


def _set_components(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``key, first_id, component`` of every distinct set that is not empty."""
    texts = docs.select("doc_id", "text")
    classes = sets.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))

    def sets_of(keys: DataFrame) -> DataFrame:
        owners = classes.join(keys, "key").select(F.col("first_id").alias("doc_id"))
        named = texts.join(owners, "doc_id", "left_semi").unionByName(texts.filter("doc_id is null"))
        packed = named.select("text").mapInArrow(_packed_sets, "key long, items binary")
        return packed.join(keys, "key", "left_semi").dropDuplicates(["key"])

    found = linked_components(candidate_buckets(texts), sets_of, PERCENT)
    return classes.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (doc_id, text)."""
    sets = _shingle_sets(docs)
    grouped = _set_components(docs, sets)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("key", "component_id")
    return sets.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, in all its columns.

    A row is known by its id and text, so of rows that share an id only copies go. Rows
    without an id come last in their component; texts without words are all kept, but of
    rows that repeat both id and text, one is.
    """
    sets = _shingle_sets(docs)
    members = sets.join(_set_components(docs, sets).select("key", "component"), "key")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = members.groupBy("component").agg(F.min(row).alias("row")).select("row.*")
    wordless = sets.filter("n_shingles = 0").select(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    chosen = kept.unionByName(wordless).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    rows = carried(docs, "doc_id", "text").select("_row", "doc_id", F.xxhash64("text").alias("text_hash"))
    found = rows.join(chosen, rows["doc_id"].eqNullSafe(chosen["_id"]) & (rows["text_hash"] == chosen["_hash"]), "left_semi")
    return found.dropDuplicates(["doc_id", "text_hash"]).select("_row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(read_corpus(spark, tables_dir, "documents"))
