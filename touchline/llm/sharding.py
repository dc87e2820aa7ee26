"""Shard records by size through fixed virtual slots and a versioned slot-to-shard map.

Every record hashes into one of a few thousand slots, for good. Only the small
map from slots to shards ever changes: it is packed by the bytes that each slot
holds, and a rebalance edits as few of its entries as it can and stores the
result as the next version. Old versions stay readable.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import scratch_path
from touchline.sources.writers import VersionedTable

SLOTS = 8192
RECORD_BYTES = 16  # what a record costs besides its text
MAP_SCHEMA = "slot int, shard int"


def pack_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Assign every slot to a shard, the largest first, each to the shard with the fewest bytes so far."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = loads[0]
        placed[slot] = shard
        heapq.heapreplace(loads, (load + sizes.get(slot, 0), shard))
    return placed


def rebalance_slots(placed: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """Edit a map until no shard is over the mean by more than ``tolerance``, moving few slots.

    Slots of shards that no longer exist move first. Then the fullest shard
    gives the emptiest one the slot that comes closest to evening them out;
    this ends when no single move helps.
    """
    placed = dict(placed)
    loads = dict.fromkeys(range(shards), 0)
    held: dict[int, set[int]] = {s: set() for s in range(shards)}
    homeless = []
    for slot, shard in placed.items():
        if shard in loads:
            loads[shard] += sizes.get(slot, 0)
            held[shard].add(slot)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        if placed[slot] in loads:
            loads[placed[slot]] -= sizes.get(slot, 0)
            held[placed[slot]].discard(slot)
        placed[slot] = to
        loads[to] += sizes.get(slot, 0)
        held[to].add(slot)

    for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        move(slot, min(loads, key=lambda s: (loads[s], s)))
    mean = sum(loads.values()) / shards
    while True:
        full, empty = max(loads, key=lambda s: (loads[s], -s)), min(loads, key=lambda s: (loads[s], s))
        gap = loads[full] - loads[empty]
        useful = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if loads[full] <= mean * (1 + tolerance) or not useful:
            return placed
        move(min(useful, key=lambda s: (abs(sizes[s] - gap / 2), s)), empty)


def slot_of(key: str, slots: int = SLOTS):
    """The fixed slot of a record key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def current_map(spark: SparkSession, maps: VersionedTable, sizes: dict[int, int], shards: int,
                slots: int = SLOTS) -> DataFrame:
    """The newest slot map, packed anew if there is none yet and rebalanced if the sizes ask for it."""
    stored = maps.read()
    if stored is None:
        placed, before = pack_slots(sizes, shards, slots), None
    else:
        before = {r["slot"]: r["shard"] for r in stored.collect()}  # one row a slot
        placed = rebalance_slots(before, sizes, shards)
    if placed != before:
        maps.commit(spark.createDataFrame(sorted(placed.items()), MAP_SCHEMA).coalesce(1))
    return maps.read()


def shard_by_bytes(docs: DataFrame, shards: int = 40, slots: int = SLOTS, map_dir: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every record in one of ``shards`` shards of nearly equal bytes.

    Returns one row per input row: ``id_col``, size (UTF-8 bytes of the text
    plus 16; a null text has no bytes), text_crc32 (unsigned; 0 for a null
    text), shard, slot (the record's place in its shard, from 0 without gaps,
    by virtual slot and id) and virtual_slot. ``map_dir`` keeps the versioned
    slot map from run to run; without it each run starts a new one. Rows with
    equal or null ids share a virtual slot and still get places of their own.
    A shard can exceed the others by about one slot, so a single text larger
    than a fair share stands out. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "record-sizes")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_BYTES
    (docs.select(F.col(id_col).alias("id"), size.alias("size"), F.coalesce(F.crc32(text_col), F.lit(0)).alias("text_crc32"),
                 slot_of(id_col, slots).alias("virtual_slot")).write.parquet(path))
    records = spark.read.parquet(path)
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")).collect()
    maps = VersionedTable(spark, map_dir or scratch_path(spark, "slot-map"))
    slot_map = current_map(spark, maps, {r["virtual_slot"]: r["bytes"] for r in held}, shards, slots)

    counts = {r["virtual_slot"]: r["records"] for r in held}
    starts, filled = [], dict.fromkeys(range(shards), 0)
    for r in sorted(slot_map.collect()):
        starts.append((r["slot"], r["shard"], filled[r["shard"]]))
        filled[r["shard"]] += counts.get(r["slot"], 0)
    placed = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    in_slot = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    return (records.withColumn("place", F.row_number().over(in_slot) - 1)
            .join(F.broadcast(placed), "virtual_slot")  # one row a slot
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("slot"), "virtual_slot"))
