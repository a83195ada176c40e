"""Shard documents through a fixed set of virtual slots.

Each record is hashed by text to a stable slot, so identical texts are co-located. A small,
versioned map assigns slots to shards so that shard sizes in bytes are nearly equal. When the data
or the number of shards changes, the map is updated incrementally rather than rebuilt, and only the
reassigned slots change shard.
"""

import heapq
import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.storage.location import Location
from stallbook.storage.scratch import materialize

# Positions are computed in this many stripes, split across shards, so no task sorts a whole shard.
_TOTAL_STRIPES = 1 << 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    `scattered` lists the hashes of skewed texts, whose duplicates alone would overfill a shard.
    These are salted with `doc_id` to spread them over all slots. Each version adds fewer than
    `shards` such hashes.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    def slot(self, text_hash: Column) -> Column:
        """Return the virtual slot for a record."""
        salted = F.when(text_hash.isin(self.scattered), F.xxhash64(text_hash, "doc_id"))
        return F.pmod(
            F.coalesce(salted, text_hash), F.lit(len(self.shard_of_slot))
        ).cast("int")

    def shard(self, slot: Column) -> Column:
        """Return the shard for a virtual slot."""
        return F.get(F.expr(f"array({', '.join(map(str, self.shard_of_slot))})"), slot)


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 for null), plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def load_slot_map(spark: SparkSession, path: str) -> SlotMap | None:
    """Load the latest slot map version under `path`, or return None if there is none."""
    latest = Location(spark, path).last("slot-map-*.json")
    return latest and SlotMap(**json.loads(latest.read_text()))


def rebalance(
    docs: DataFrame, path: str, shards: int, slots: int = 4096, tolerance: float = 0.01
) -> SlotMap:
    """Rebalance the slot map under `path` for `docs`, creating it with `slots` slots if missing.

    Slots move until shards differ by at most `tolerance` of their mean size, or no move helps.
    A new version is written only if the map changed. With no documents, slots are assigned
    round-robin.
    """
    spark = docs.sparkSession
    stored = load_slot_map(spark, path) or SlotMap(0, 0, [shards] * slots, [])
    if not 0 < shards <= len(stored.shard_of_slot):
        raise ValueError(
            f"shards must be from 1 to {len(stored.shard_of_slot)}, not {shards}"
        )
    records = materialize(
        docs.select("doc_id", _text_hash().alias("hash"), record_size().alias("size")),
        "records",
    )
    skewed_hashes = sorted(
        {*stored.scattered, *_find_skewed_text_hashes(records, shards)}
    )
    updated = replace(stored, shards=shards, scattered=skewed_hashes)

    slot_bytes = np.zeros(len(stored.shard_of_slot), np.int64)
    for slot, size in (
        records.groupBy(updated.slot(F.col("hash"))).sum("size").collect()
    ):
        slot_bytes[slot] = size
    assignment = assign_slots(slot_bytes, stored.shard_of_slot, shards, tolerance)
    updated = replace(updated, shard_of_slot=assignment)
    if updated != stored:
        updated = replace(updated, version=stored.version + 1)
        filename = f"slot-map-{updated.version:08}.json"
        Location(spark, path).create_file(filename, json.dumps(asdict(updated)))
    return updated


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's `virtual_slot`, `shard`, and contiguous zero-based `position` in the shard.

    Rows are ordered by a hash of id and text, which spreads out duplicate texts as well as rows
    with duplicate or null ids. Null text is treated as empty. Exact duplicate rows are all kept,
    at consecutive positions.
    """
    slot = slot_map.slot(_text_hash())
    sort_key = F.xxhash64("doc_id", _text_hash())
    num_stripes = max(_TOTAL_STRIPES // slot_map.shards, 1)
    added = ("virtual_slot", "shard", "position")
    # Alias the input columns to avoid collisions with working columns, while allowing pruning.
    aliases = {f"own_{index}": name for index, name in enumerate(docs.columns)}
    sharded = docs.select(
        "*", slot, slot_map.shard(slot), F.pmod(sort_key, F.lit(num_stripes)), sort_key
    ).toDF(*aliases, "virtual_slot", "shard", "stripe", "place")

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe"))
    stripe_offsets = (
        sharded.groupBy("shard", "stripe")
        .count()
        .select("shard", "stripe", (running_count - F.col("count")).alias("start"))
    )
    row_in_stripe = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("place")
    )
    doc_cols = [
        F.col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in added
    ]
    return (
        sharded.join(F.broadcast(stripe_offsets), ["shard", "stripe"])
        .withColumn("position", F.col("start") + row_in_stripe - 1)
        .select(*doc_cols, *added)
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the rows as Parquet to a new directory, with one `shard=N` partition per shard."""
    assign_shards(docs, slot_map).write.partitionBy("shard").parquet(path)


def assign_slots(
    slot_bytes: np.ndarray, previous: list[int], shards: int, tolerance: float
) -> list[int]:
    """Rebalance a slot assignment. Slots whose previous shard is >= `shards` are reassigned."""
    assignment = np.array(previous)
    unassigned = assignment >= shards
    loads = np.zeros(shards, np.int64)
    np.add.at(loads, assignment[~unassigned], slot_bytes[~unassigned])

    load_heap = sorted(zip(loads.tolist(), range(shards), strict=True))
    for slot in sorted(np.flatnonzero(unassigned), key=lambda slot: -slot_bytes[slot]):
        if not slot_bytes[slot]:
            assignment[slot] = slot % shards
            continue
        assignment[slot] = shard = load_heap[0][1]
        loads[shard] += slot_bytes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while (imbalance := loads.max() - loads.min()) > tolerance * loads.mean():
        largest, smallest = loads.argmax(), loads.argmin()
        movable = np.flatnonzero(
            (assignment == largest) & (slot_bytes > 0) & (slot_bytes < imbalance)
        )
        if not len(movable):
            break
        target_bytes = min(
            loads[largest] - loads.mean(), loads.mean() - loads[smallest]
        )
        slot = movable[np.abs(slot_bytes[movable] - target_bytes).argmin()]
        assignment[slot] = smallest
        loads[largest] -= slot_bytes[slot]
        loads[smallest] += slot_bytes[slot]
    return assignment.tolist()


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _find_skewed_text_hashes(records: DataFrame, shards: int) -> list[int]:
    """Return hashes of texts (fewer than `shards`) whose duplicates exceed the mean shard size."""
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    oversized = groups.filter(
        (F.col("size") > total_bytes / shards) & (F.col("copies") > 1)
    )
    return [group.hash for group in oversized.collect()]
