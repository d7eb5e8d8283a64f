"""Exact top-k against a brute-force sort."""

import math
import random

from retailyard.llm import search
from retailyard.llm.search import nearest_vectors, top_k, whole_vectors


def brute(vectors, queries, k):
    out = set()
    for q in queries:
        pairs = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(pairs[:k])}
    return out


def test_ties_blocks_and_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    rng = random.Random(2)
    vectors = {i: [rng.randint(-40, 40) for _ in range(8)] for i in range(200)}
    vectors |= {i: [3, 1, 4, 1, 5, 9, 2, 6] for i in range(300, 420)} | {500: [], 501: [10**6] * 8, 502: [-(10**6)] * 8}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    queries = [i for i in vectors if i % 20 == 0]
    got = top_k(df.where("vec_id % 20 = 0"), df, 5)
    assert {tuple(r) for r in got.collect()} == brute(vectors, queries, 5)
    few = df.where("vec_id < 3")
    assert {tuple(r) for r in top_k(few, few, 5).collect()} == brute({i: vectors[i] for i in range(3)}, range(3), 5)
    assert top_k(few.where("vec_id = 0"), few.where("vec_id = 0"), 5).count() == 0
    assert top_k(few.where("false"), few, 5).count() == 0


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.001], "a"), (2, None, "a"), (3, [None, 1.0], "a"), (4, [math.nan, 1.0], "a"),
            (5, [math.inf, 1.0], "a"), (None, [1.0, 1.0], "a"), (1, [0.5, -0.001], "a"), (6, [], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    assert {r.vec_id: r.vector for r in whole_vectors(df).collect()} == {1: [128, -1], 6: []}


def test_whole_table_equals_brute_force(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows}
    got = {tuple(r) for r in nearest_vectors(spark, small).collect()}
    assert got == brute(vectors, [i for i in vectors if i % 50 == 0], 5)
