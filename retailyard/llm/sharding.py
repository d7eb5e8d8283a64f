"""Shards of near-equal size from groups that must stay whole.

Karmarkar-Karp differencing: every group starts as a partial partition of its
own, and the two partial partitions with the largest spread are combined again
and again, the largest part of one with the smallest of the other.  Groups are
first combined in blocks, one task each; what remains of a block is one partial
partition, and these are combined in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.tables import stored, table
from retailyard.operators.keys import assign_keys

SHARDS = 16
BLOCK_GROUPS = 20_000
SLOT_BUCKETS = 256


def difference(partitions: Sequence[Sequence[int]]) -> list[list[int]]:
    """The shard of every part of every partial partition, so that shard totals are near equal.

    Each partial partition lists the sizes of its parts; all lists have one
    length, the number of shards.  No two parts of one list share a shard.
    """
    count = len(partitions[0]) if partitions else 0
    heap, merged = [], []
    for i, sizes in enumerate(partitions):
        order = sorted(range(count), key=lambda j: -sizes[j])
        sums = [sizes[j] for j in order]
        heap.append((sums[-1] - sums[0], i, sums, order))
    heapq.heapify(heap)
    orders = {i: order for _, i, _, order in heap}
    while len(heap) > 1:
        _, a, left, _ = heapq.heappop(heap)
        _, b, right, _ = heap[0]
        sums = [x + y for x, y in zip(left, reversed(right))]
        order = sorted(range(count), key=lambda j: -sums[j])
        sums = [sums[j] for j in order]
        name = len(partitions) + len(merged)
        merged.append((a, b))
        orders[name] = order
        heapq.heapreplace(heap, (sums[-1] - sums[0], name, sums, order))
    # From the last merge back to the first: which shard each ranked part went to.
    shards = {len(partitions) + len(merged) - 1: list(range(count))} if partitions else {}
    for name in range(len(partitions) + len(merged) - 1, len(partitions) - 1, -1):
        a, b = merged[name - len(partitions)]
        own, placed = shards.pop(name), [0] * count
        for rank, j in enumerate(orders[name]):
            placed[j] = own[rank]
        shards[a], shards[b] = placed, placed[::-1]
    out = []
    for i in range(len(partitions)):
        placed = [0] * count
        for rank, j in enumerate(orders[i]):
            placed[j] = shards[i][rank]
        out.append(placed)
    return out


def assign_shards(groups: DataFrame, shards: int = SHARDS, block: int = BLOCK_GROUPS) -> DataFrame:
    """``group`` and ``shard`` for distinct ``group`` texts with their ``size``.

    A group larger than a fair share fills a shard alone as far as the others
    allow.  About ``block`` groups meet in one task; per block, one total for
    each shard goes to the driver.
    """
    spark = groups.sparkSession
    groups = groups.select("group", "size")
    blocks = -(-groups.count() // block) or 1

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "group"], ascending=[False, True])
        parts = difference([[size] + [0] * (shards - 1) for size in rows["size"].tolist()])
        return rows.assign(part=[p[0] for p in parts])

    parts = stored(groups.withColumn("block", F.pmod(F.xxhash64("group"), F.lit(blocks))).groupBy("block")
                   .applyInPandas(split, "group string, size long, block long, part int"), "shard-parts")
    totals: dict[int, list[int]] = {}
    for r in parts.groupBy("block", "part").agg(F.sum("size").alias("size")).orderBy("block", "part").collect():
        totals.setdefault(r.block, [0] * shards)[r.part] = r["size"]
    moves = [(b, part, shard) for b, placed in zip(totals, difference(list(totals.values())))
             for part, shard in enumerate(placed)]
    moved = spark.createDataFrame(moves, "block long, part int, shard int")
    return parts.join(F.broadcast(moved), ["block", "part"]).select("group", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``docs`` into a shard so that shard sizes in bytes are near equal.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one; a null text
    has none), ``text_crc32``, ``law``, ``shard``, ``slot`` (the row's number
    in its shard, from 0) and ``grown_shard`` (null: this law lets rows move
    when shards are added).  Rows of equal text form a group and stay
    together, null texts likewise.  Repeated rows each get a slot.  Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.coalesce(F.md5("text"), F.lit("null")).alias("group")), "shard-rows")
    placed = assign_shards(rows.groupBy("group").agg(F.sum("size").alias("size")), shards)
    rows = stored(rows.join(placed, "group").drop("group"), "sharded")
    numbered = assign_keys(rows, "slot", ["doc_id"], buckets=SLOT_BUCKETS, leading="shard")
    before, starts = 1, []
    for shard, n in sorted(tuple(r) for r in rows.groupBy("shard").count().collect()):
        starts.append((shard, before))
        before += n
    first = rows.sparkSession.createDataFrame(starts, "shard int, first long")
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("slot") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table in 16 shards of near-equal bytes."""
    return shard_documents(table(spark, folder, "documents"))
