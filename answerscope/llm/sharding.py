"""Documents dealt to shards through a lookup table that the shards fill in turn.

Every shard has its own order of preference over the slots of a prime-sized
table. Shards take turns, each claiming the first free slot of its order, until
the table is full. A key's hash names a slot, the slot names the shard. All
shards get nearly the same number of slots, and when a shard comes or goes,
few slots of the others change hands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.sources.tables import read_table

SLOTS = 65537  # a prime well above 100 times the number of shards


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the place of its shard in ``shards``.

    The table depends on the names and not on their order. Names must be
    unique and not more than there are slots, and ``slots`` must be prime.
    """
    if not _is_prime(slots) or not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("sharding needs a prime number of slots and one to as many unique shard names")
    orders = []
    for place in sorted(range(len(shards)), key=shards.__getitem__):
        digest = hashlib.sha256(shards[place].encode()).digest()
        orders.append([place, int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while free:
        for order in orders[:free]:
            place, slot, step = order
            while table[slot] >= 0:
                slot = (slot + step) % slots
            table[slot] = place
            order[1] = (slot + step) % slots
            free -= 1
    return table


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row by the hash of its ``key`` column.

    Equal keys share a slot; null keys all take the slot of an empty hash. The
    table has ``slots`` rows at any input size, so it is sent to all tasks and
    no row is shuffled. Columns named slot or shard are replaced.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[place]) for slot, place in enumerate(fill_table(shards, slots))], "slot int, shard string")
    dealt = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    joined = dealt.join(F.broadcast(table), "slot")
    return joined.select(*[c for c in dealt.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, root: str, n_shards: int = 256) -> DataFrame:
    """The shard of every one of the ``documents``, dealt by doc_id, with its size in bytes."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return assign_shards(sized, "doc_id", [f"shard-{k:05}" for k in range(n_shards)])
