"""Shared passages against a brute-force search for equal runs of 50 words."""

import random
from collections import defaultdict

from retailyard.llm.passages import cut_repeats, document_passages, shared_passages, without_words

SCHEMA = "doc_id long, text string, at string, key string, n_chars long"


def prose(rng, n):
    return ["".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(n)]


def brute(texts):
    """Words in a run of 50 that another document has, and those that a smaller id has."""
    runs = defaultdict(set)
    for d, t in texts.items():
        words = (t or "").split()
        for i in range(len(words) - 49):
            runs[tuple(words[i:i + 50])].add((d, i))
    out = {False: set(), True: set()}
    for places in runs.values():
        low = min(places)[0]
        if low < max(places)[0]:
            for d, i in places:
                out[d > low] |= {(d, i + j) for j in range(50)}
    return out


def test_equal_to_brute_force(spark):
    rng = random.Random(11)
    passages = [prose(rng, n) for n in (49, 50, 51, 70, 120, 400)]
    texts = {}
    for i in range(90):
        words = prose(rng, rng.randint(0, 80)) + passages[i % 6] + prose(rng, rng.randint(0, 80))
        if i % 5 == 0:
            words += passages[(i + 1) % 6]
        texts[i * 7 % 101] = " ".join(words)
    texts |= {200: " ".join(prose(rng, 300)), 201: None, 202: "", 203: "word " * 30_000, 204: texts[0], 205: "few words"}
    docs = spark.createDataFrame([(d, t, "x", None, 1) for d, t in texts.items()] + [(None, texts[0], None, None, None)],
                                 SCHEMA)
    got = {False: set(), True: set()}
    for r in shared_passages(docs).collect():
        got[r.repeated] |= {(r.doc_id, i) for i in range(r.first, r.last)}
    want = brute(texts)
    assert got[True] == want[True]
    assert got[False] | got[True] == want[False] | want[True]
    kept = {r.doc_id: r for r in cut_repeats(spark, docs, "").collect()}
    assert set(texts) - set(kept) <= {204} | {d for d in texts if 200 > d}
    left = {d: r.text for d, r in kept.items() if d is not None}
    assert not brute(left)[True]
    assert left[200] == texts[200] and left[203] == texts[203] and left[201] is None and kept[None].text == texts[0]


def test_copies_are_repeats_when_the_smallest_document_has_a_fragment(spark):
    rng = random.Random(12)
    texts = {}
    for p in range(12):
        passage = prose(rng, 50)
        for i in range(20):
            part = passage[2:47] if i == 0 else passage
            texts[i * 100 + p] = " ".join(prose(rng, 30) + part + prose(rng, 30))
    docs = spark.createDataFrame([(d, t, "x", None, 1) for d, t in texts.items()], SCHEMA)
    got = {False: set(), True: set()}
    for r in shared_passages(docs).collect():
        got[r.repeated] |= {(r.doc_id, i) for i in range(r.first, r.last)}
    want = brute(texts)
    assert got[True] == want[True]
    assert got[False] | got[True] == want[False] | want[True]


def test_cutting_keeps_the_rest_exactly():
    assert without_words(b" a  b\nc d ", [(1, 3)]) == b" a  d "
    assert without_words(b"a b c d", [(2, 4), (0, 1), (2, 3)]) == b"b "


def test_empty_and_whole_table(spark, small):
    empty = spark.createDataFrame([], SCHEMA)
    assert shared_passages(empty).count() == 0 and cut_repeats(spark, empty, "").count() == 0
    assert document_passages(spark, small).count() > 0


def test_a_doc_id_with_several_texts(spark):
    rng = random.Random(13)
    shared = " ".join(prose(rng, 60))
    rows = [(1, shared), (2, f"{shared} more"), (2, None), (3, "other words"), (3, f"begin {shared}"), (3, "")]
    docs = spark.createDataFrame([(d, t, "x", None, 1) for d, t in rows], SCHEMA)
    assert {r.doc_id for r in shared_passages(docs).collect()} == {1, 2, 3}
    kept = [(r.doc_id, r.text) for r in cut_repeats(spark, docs, "").collect()]
    # A null text beside another one counts for nothing; two different texts stay as they are.
    assert sorted(kept, key=str) == sorted([(1, shared), (2, "more"), (2, None), *rows[3:]], key=str)
