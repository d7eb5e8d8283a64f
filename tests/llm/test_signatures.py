"""Spot signatures against a plain version, and the edit they are compared with."""

import hashlib
import random
import re
from itertools import islice

from pyspark.sql import functions as F

from retailyard.llm import signatures
from retailyard.llm.signatures import ANCHORS, chains, compare_edits, document_fingerprints, likeness

SCHEMA = "doc_id long, text string, chains string, bucket string"


def slow_chains(text):
    words = re.findall(r"[^\W\d_]+", text.lower())
    out = set()
    for i, w in enumerate(words):
        rest = list(islice((x for x in islice(words, i + 1, i + 50) if x not in ANCHORS), 2))
        if w in ANCHORS and len(rest) == 2:
            out.add(" " + " ".join(rest))
    return out or {text}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_every_row_against_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(signatures, "BUCKET_ROWS", 7)
    rng = random.Random(4)
    word = lambda: rng.choice(ANCHORS[:25]) if rng.random() < 0.4 else "".join(rng.choices("abcdé", k=rng.randint(3, 7)))
    texts = {i * i: " ".join(word() for _ in range(rng.randint(0, 90))) for i in range(80)}
    texts |= {7: None, 8: "", 10: "x", 11: "😀é" * 5, 12: "The end, of SOME (thing) or 5 other!", 13: "the word " * 5_000}
    texts[15] = texts[16]
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in texts.items()], SCHEMA)
    got = {r.doc_id: r for r in compare_edits(docs).collect()}
    order = sorted(texts)
    assert sorted(got) == order
    for d, after in zip(order, order[1:] + order[:1]):
        text, following = texts[d] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        r = got[d]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(r.near_edited - jaccard(slow_chains(text), slow_chains(edited))) < 0.05
        assert abs(r.near_next - jaccard(slow_chains(text), slow_chains(following))) < 0.05
        assert len(r.fingerprint.split()) == len(slow_chains(text))
    assert got[15].fingerprint == got[16].fingerprint


def test_one_row_repeats_and_empty_table(spark):
    one = spark.createDataFrame([(1, "the same words here", "", "")], SCHEMA)
    assert [(r.near_next, r.n_chars) for r in compare_edits(one).collect()] == [(1.0, 19)]
    assert compare_edits(one.union(one).union(one.withColumn("doc_id", F.lit(None).cast("long")))).count() == 3
    assert compare_edits(one.where("false")).count() == 0


def test_pruning_only_drops_what_cannot_be_alike(spark):
    sets = [list(range(n)) for n in (1, 2, 9, 10, 11, 50, 99, 100)]
    df = spark.createDataFrame([(a, b) for a in sets for b in sets], "a array<int>, b array<int>")
    for r in df.select("a", "b", likeness(F.col("a"), F.col("b"), 0.5).alias("near")).collect():
        true = jaccard(set(r.a), set(r.b))
        assert abs(r.near - (true if true >= 0.5 else 0)) < 1e-9


def test_no_python_in_the_plan(spark, small):
    plan = document_fingerprints(spark, small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
    assert document_fingerprints(spark, small).count() == spark.read.parquet(f"{small}/documents.parquet").count()
