"""Sharding by a permutation-filled lookup table.

Every shard orders the slots of a table of prime size in its own way, and the shards take
turns claiming the next free slot of their order until the table is full. A document's key
hashes to a slot, and the slot names the shard: constant-time placement, near-even shares,
and few documents move when a shard is added or removed. The table has ``TABLE_SIZE`` rows
whatever the input holds, so it is broadcast; documents are placed where they are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tables import read

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """For each slot the number of the shard that owns it. ``size`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct and no more than the slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = np.full(size, -1, np.int32)
    free = size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """One row per document: its key, ``slot``, ``shard`` and ``shard_name``.

    Equal keys go to the same shard; null keys share a slot. An empty table gives an
    empty result. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    owner = lookup_table(shards, size)
    rows = [(slot, int(shard), shards[shard]) for slot, shard in enumerate(owner)]
    table = spark.createDataFrame(rows, "slot int, shard int, shard_name string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    return docs.select(F.col(key), slot.alias("slot")).join(F.broadcast(table), "slot").select(
        key, "slot", "shard", "shard_name")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every row of the ``documents`` table of ``folder``."""
    return assign_shards(read(spark, folder, "documents"))
