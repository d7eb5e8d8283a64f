"""SimHash groups against a brute-force version over all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from retailyard.llm.graph import components
from retailyard.llm.simhash import (document_groups, drop_near_duplicates, fingerprint, links,
                                    near_duplicate_groups)

SCHEMA = "doc_id long, text string, print string, node string"


def slow_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest id reachable over fingerprints at most 4 bits apart."""
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    rows, text = [], ""
    for i in range(120):
        if i % 4 == 0:
            text = " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(rng.randint(1, 300)))
        else:
            words = text.split(" ")
            words[rng.randrange(len(words))] = "Changed"
            text = " ".join(words)
        rows.append((i * 3 + 1, text, "x", "y"))
    rows += [(900, None, None, None), (901, "", "", ""), (902, " \t\n", None, None),
             (903, " Ünï ÇODE A b", None, None), (904, "long " * 50_000, None, None)]
    got = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {d: slow_print(t) for d, t, *_ in rows}
    assert {d: r.fingerprint for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: r.component_id for d, r in got.items()} == slow_groups(prints)


def test_links_find_every_near_pair(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(20)} | {0, 2**64 - 1}
    for v in list(values):
        for _ in range(12):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = [(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(sorted(values))]
    df = spark.createDataFrame(signed, "node long, print long")
    for distance in (0, 1, 3, 4, 6):
        want = {frozenset((a, b)) for a, x in signed for b, y in signed
                if a < b and ((x ^ y) & (2**64 - 1)).bit_count() <= distance}
        assert {frozenset(r) for r in links(df, distance).collect()} == want


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)}


def test_rows_without_id_repeats_and_empty_tables(spark):
    rows = [(None, "same words here again", "a", "b"), (5, "same words here again", "a", "b"),
            (5, "same words here again", "a", "b"), (9, "same words here again", None, None),
            (None, "quite another text, alone", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_groups(docs)
    assert sorted(map(str, (r.component_id for r in got.collect()))) == ["5", "5", "5", "5", "None"]
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["5", "5", "None", "None"]
    assert near_duplicate_groups(docs.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("text", [b"", b"one", b"a b c", b"a b c d", b"A B c d e"])
def test_short_texts(text):
    assert fingerprint(text) == slow_print(text.decode())


def test_whole_table_is_returned(spark, small):
    got = document_groups(spark, small)
    assert got.count() == spark.read.parquet(f"{small}/documents.parquet").count()
