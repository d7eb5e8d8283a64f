"""Shards: balance, whole groups, gapless slots."""

import random
import zlib
from collections import defaultdict

import pytest

from retailyard.llm.sharding import assign_shards, difference, document_shards, shard_documents

SCHEMA = "doc_id long, text string, size string, shard string"


def totals(partitions, placed, shards):
    out = [0] * shards
    for sizes, where in zip(partitions, placed):
        assert sorted(where) == list(range(shards))
        for size, shard in zip(sizes, where):
            out[shard] += size
    return out


@pytest.mark.parametrize("shards", [1, 2, 5, 16])
def test_differencing_balances(shards):
    rng = random.Random(shards)
    parts = [[rng.randint(1, 5_000)] + [0] * (shards - 1) for _ in range(2_000)]
    sums = totals(parts, difference(parts), shards)
    assert max(sums) - min(sums) <= 20
    assert difference([]) == []


def test_two_way_example():
    # The textbook case: 8, 7, 6, 5, 4 differences down to 2.
    sums = totals(p := [[n, 0] for n in (8, 7, 6, 5, 4)], difference(p), 2)
    assert sorted(sums) == [14, 16]


def test_blocks_give_near_equal_shards(spark):
    rng = random.Random(3)
    sizes = {str(i): rng.randint(1, 1_000) for i in range(3_000)}
    got = dict(assign_shards(spark.createDataFrame(list(sizes.items()), "group string, size long"), 16, 200).collect())
    sums = defaultdict(int)
    for group, shard in got.items():
        sums[shard] += sizes[group]
    assert got.keys() == sizes.keys() and len(sums) == 16
    assert max(sums.values()) - min(sums.values()) <= 50


def test_documents_with_odd_rows(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text é {i}" * (i % 7), "x", "y") for i in range(300)]
    rows += [(None, "no id", None, None), (301, None, None, None), (302, None, None, None), (5, rows[5][1], "x", "y"),
             (303, "long" * 200_000, None, None)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in got) == sorted(
        (str(d), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, *_ in rows)
    text = {d: t for d, t, *_ in rows}
    home, slots = defaultdict(set), defaultdict(list)
    for r in got:
        home[text[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        assert (r.law, r.grown_shard) == ("bytes", None)
    assert all(len(s) == 1 for s in home.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, small):
    got = document_shards(spark, small)
    assert got.count() == spark.read.parquet(f"{small}/documents.parquet").count()
