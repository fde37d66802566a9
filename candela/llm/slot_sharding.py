"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Each record hashes into one of ``slots`` virtual slots, for good. The bytes of every slot
are summed, and a small map says which shard holds which slot. Growing data or a changed
number of shards only edits that map: slots that still fit stay where they are, the others
move to the emptiest shards. Versions of the map are kept side by side as Parquet.

The map has at most ``slots`` rows whatever the data's size, so it may be broadcast and
assigned in one fold. Records hash by id and text together: equal texts and repeated ids
spread over the slots, and no source or key can fill one.

Defined cases: a null text counts no bytes, a null id hashes like any value, and every row
weighs one byte more than its text, so empty rows are spread too. Repeated rows are equal
in every way and share a slot. An empty table gives an empty map and no rows. Other columns
pass through; ``slot``, ``shard`` and ``size`` replace input columns of those names.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.columns import read_corpus, utf8_size
from candela.session import run_dir

SLOTS = 4096
SHARDS = 16


def virtual_slot(key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(slots)).cast("long")


def slot_sizes(records: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, bytes`` of every slot with a record, and its gapless number ``slot``."""
    sizes = records.groupBy(virtual_slot(key, text, slots).alias("virtual_slot")).agg(
        F.sum(utf8_size(F.col(text)) + 1).alias("bytes")
    )
    numbered = Window.orderBy("virtual_slot")  # at most `slots` rows
    return sizes.withColumn("slot", (F.row_number().over(numbered) - 1).cast("long"))


def rebalanced(sizes: DataFrame, shards: int = SHARDS, current: DataFrame | None = None) -> DataFrame:
    """The next slot-to-shard map: ``virtual_slot, slot, bytes, shard, version``.

    Slots go by falling size. One with a shard in ``current`` (the previous map) stays
    there while that shard is within its fair share; any other goes to the shard with the
    fewest bytes so far. Without ``current`` all slots are placed anew.
    """
    if current is None:
        known = sizes.withColumns({"held_by": F.lit(None).cast("int"), "last_version": F.lit(0)})
    else:
        version = current.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        held = current.select("virtual_slot", F.col("shard").alias("held_by"))
        known = sizes.join(held, "virtual_slot", "left").withColumn("last_version", F.lit(version))
    entry = F.struct(
        F.when(F.col("held_by") < shards, F.lit(0)).otherwise(1).alias("moves"),
        (-F.col("bytes")).alias("order"), "virtual_slot", "slot", "bytes", "held_by", "last_version",
    )
    gathered = known.agg(F.sort_array(F.collect_list(entry)).alias("entries"), F.sum("bytes").alias("total"))
    fair = F.col("total") / shards

    def place(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        emptiest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        stays = (slot["moves"] == 0) & (F.get(loads, slot["held_by"]) + slot["bytes"] <= state["fair"])
        shard = F.when(stays, slot["held_by"]).otherwise(emptiest)
        return F.struct(
            F.transform(loads, lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(state["placed"], F.array(shard)).alias("placed"),
            state["fair"].alias("fair"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<int>").alias("placed"),
        fair.alias("fair"),
    )
    placed = gathered.select(
        F.explode(F.arrays_zip("entries", F.aggregate("entries", start, place, lambda s: s["placed"]).alias("shard")))
        .alias("x")
    )
    return placed.select(
        "x.entries.virtual_slot", "x.entries.slot", "x.entries.bytes", "x.shard",
        (F.col("x.entries.last_version") + 1).cast("int").alias("version"),
    )


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version of the map to the versions stored in ``folder``."""
    slot_map.coalesce(1).write.mode("append").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map; the newest unless ``version`` names one."""
    stored = spark.read.parquet(folder)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.filter(F.col("version") == F.lit(version))


def stored_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest map in ``folder``, or None if it holds none yet."""
    try:
        return load_map(spark, folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def placed_records(records: DataFrame, slot_map: DataFrame, key: str = "doc_id", text: str = "text",
                   slots: int = SLOTS) -> DataFrame:
    """Every record with its ``size``, ``slot`` and ``shard``."""
    places = slot_map.select(F.col("virtual_slot").alias("_slot"), "slot", "shard")
    sized = records.drop("slot", "shard").withColumns({
        "size": utf8_size(F.col(text)) + 1, "_slot": virtual_slot(key, text, slots),
    })
    return sized.join(F.broadcast(places), "_slot").drop("_slot")


def sharded_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS,
                      folder: str | None = None) -> DataFrame:
    """Place all documents under a new version of the map in ``folder`` (default: a fresh one)."""
    spark = docs.sparkSession
    current = stored_map(spark, folder) if folder else None
    folder = folder or run_dir(spark, "slot-map")
    save_map(rebalanced(slot_sizes(docs, slots=slots), shards, current), folder)
    return placed_records(docs, load_map(spark, folder), slots=slots)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shards hold nearly equal bytes."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return sharded_documents(docs).select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
