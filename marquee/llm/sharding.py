"""Sharding over fixed virtual slots, with a versioned slot-to-shard map.

Every record hashes into one of a fixed number of slots, and whole slots are dealt to
shards so that the shards' bytes come out near equal. The map of slots is a small
written table; changing loads or a changed number of shards edit it and move only the
slots that must move. Everything is DataFrame operations.

Copies of a text share a slot, and so a shard. Only a group of copies that outweighs an
equal share of all bytes for one shard is spread over slots by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 8192
RECORD_OVERHEAD = 8
"""Bytes that a record takes besides its text."""


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, text_key`` of each record; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )


def assign_slots(records: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """``records`` (``doc_id, size, text_crc32, text_key``) with their ``virtual_slot`` and
    ``cell``.

    A cell is a part of a slot that is numbered by itself. It is 0 except for groups of
    copies heavier than an average slot, whose records are spread over as many cells as the
    group has such weights. These groups number fewer than ``slots``, which bounds the table
    that lists them.
    """
    copies = records.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    total = records.agg(F.sum("size").alias("total"))
    heavy = copies.join(F.broadcast(total), F.col("bytes") * slots > F.col("total")).select(
        "text_key",
        F.ceil(F.col("bytes") * slots / F.col("total")).alias("cells"),
        (F.col("bytes") * shards > F.col("total")).alias("spread"),
    )
    own = F.xxhash64("text_key", "doc_id")
    key = F.when(F.col("spread"), own).otherwise(F.col("text_key"))
    cell = F.when(F.col("spread"), 0).otherwise(F.pmod(own, F.col("cells")))
    return (
        records.join(F.broadcast(heavy), "text_key", "left")
        .withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))
        .withColumn("cell", F.coalesce(cell, F.lit(0)))
        .drop("cells", "spread", "text_key")
    )


def slot_loads(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, bytes, records`` for every slot, empty ones included."""
    used = records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("records")
    )
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").na.fill(0, ["bytes", "records"])


def new_slot_map(loads: DataFrame, shards: int) -> DataFrame:
    """``version, virtual_slot, shard`` for the slots of ``loads``, as version 1."""
    empty = loads.sparkSession.range(1).select(F.array_repeat(F.lit(0).cast("long"), shards).alias("start"))
    return _dealt(loads, empty).select(F.lit(1).alias("version"), "virtual_slot", "shard")


def rebalanced_slot_map(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map`` for new loads or another number of shards.

    Each shard keeps its heaviest slots up to an equal share of all bytes, and only the
    others are dealt again. A slot without a load counts as empty.
    """
    now = slot_map.join(loads, "virtual_slot", "left").na.fill(0, ["bytes"])
    fair = F.sum("bytes").over(Window.partitionBy()) / shards
    own = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    now = now.withColumn("fair", fair).withColumn(
        "stays", (F.col("shard") < shards) & (F.sum("bytes").over(own) <= F.col("fair"))
    )
    stays = now.where("stays")
    kept = stays.groupBy("shard").agg(F.sum("bytes").alias("kept"))
    start = (
        loads.sparkSession.range(shards)
        .join(kept, F.col("id") == F.col("shard"), "left")
        .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("kept", F.lit(0)).alias("kept")))).alias("s"))
        .select(F.col("s.kept").alias("start"))
    )
    dealt = _dealt(now.where(~F.col("stays")), start)
    version = slot_map.agg((F.max("version") + 1).alias("version"))
    slots = stays.select("virtual_slot", "shard").unionByName(dealt)
    return slots.crossJoin(F.broadcast(version)).select("version", "virtual_slot", "shard")


def _dealt(slots: DataFrame, start: DataFrame) -> DataFrame:
    """``virtual_slot, shard``: slots by falling bytes, each to the shard that is lightest by
    then. ``start`` has one row with the shards' bytes so far. The fold runs over one
    array of slots, whose number is fixed."""
    slot = F.struct((-F.col("bytes")).alias("less"), F.col("virtual_slot"))
    state = F.struct(F.col("start").alias("loads"), F.array().cast("array<int>").alias("chosen"))

    def give(state, slot):
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        loads = F.transform(
            state["loads"], lambda load, k: F.when(k == lightest, load - slot["less"]).otherwise(load)
        )
        return F.struct(loads.alias("loads"), F.concat(state["chosen"], F.array(lightest)).alias("chosen"))

    return (
        slots.agg(F.array_sort(F.collect_list(slot)).alias("slots"))
        .crossJoin(start)
        .withColumn("shards", F.aggregate("slots", state, give, lambda state: state["chosen"]))
        .select(F.explode(F.arrays_zip(F.col("slots.virtual_slot").alias("virtual_slot"), F.col("shards").alias("shard"))).alias("dealt"))
        .select("dealt.virtual_slot", "dealt.shard")
    )


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` and ``slot``, the row's place in its shard from 0
    without gaps. A cell's rows are numbered after those of the shard's earlier cells,
    so that only the rows of one cell are ever sorted together."""
    cells = records.groupBy("virtual_slot", "cell").agg(F.count("*").alias("records"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "cell")
    starts = slot_map.join(cells, "virtual_slot").select(
        "virtual_slot", "cell", "shard", (F.sum("records").over(earlier) - F.col("records")).alias("start")
    )
    inside = Window.partitionBy("virtual_slot", "cell").orderBy("doc_id", "text_crc32", "size")
    # At most two cells for each slot.
    return (
        records.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), ["virtual_slot", "cell"])
        .withColumn("slot", (F.col("start") + F.col("place")).cast("long"))
        .drop("start", "place", "cell")
    )
