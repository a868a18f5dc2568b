"""Places documents on shards through a lookup table that the shards fill in turn.

Each shard prefers the slots of a prime-sized table in an order of its own, derived from
its name. The shards take turns, each claiming the first free slot of its order, until
the table is full. So all shards own equally many slots (within one), every process
builds the same table from the same names, and if a shard leaves, most slots keep theirs.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.tables import load

SLOTS = 65_537  # a prime, so that every step width visits all slots


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard that owns each slot. ``slots`` must be a prime, best over a hundred times the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("needs different shard names, at least one and at most one for each slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    owners: list = [None] * slots
    orders = []
    for shard in shards:
        first, step = (int.from_bytes(blake2b(f"{part}:{shard}".encode(), digest_size=8).digest()) for part in ("first", "step"))
        orders.append([shard, first % slots, step % (slots - 1) + 1])
    for claim in range(slots):
        order = orders[claim % len(orders)]
        shard, at, step = order
        while owners[at] is not None:
            at = (at + step) % slots
        owners[at], order[1] = shard, at
    return owners


def sharded(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Every row of ``docs`` with the ``shard`` of its key; equal keys, so also all null ones, share a shard.

    The table of slots has a fixed size and is broadcast, so rows are placed where they are.
    A column ``shard`` is replaced.
    """
    table = docs.sparkSession.createDataFrame(list(enumerate(slot_owners(shards, slots))), "_slot long, shard string")
    slotted = docs.drop("shard", "_slot").withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    return slotted.join(F.broadcast(table), "_slot").drop("_slot")


def sharding_job(spark: SparkSession, root: str, shards: int = 64) -> DataFrame:
    """The shard of every document."""
    return sharded(load(spark, root, "documents").select("doc_id", "source"), [f"shard-{i:05}" for i in range(shards)])
