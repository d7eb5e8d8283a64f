"""Content-defined chunks: exact cover, resistance to insertions, planted passages."""

import random

from retailyard.llm.chunks import cuts, document_passages, shared_passages

SCHEMA = "doc_id long, text string, start string, digest string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 9))) for _ in range(n))


def pieces(text):
    ends = cuts(text)
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def test_chunks_cover_the_text_and_survive_insertions():
    rng = random.Random(8)
    text = prose(rng, 2_000).encode()
    assert b"".join(pieces(text)) == text
    assert all(p.decode() for p in pieces(text))
    before, after = set(pieces(text)), set(pieces(text[:5_000] + b"inserted" + text[5_000:]))
    assert len(before - after) <= 3
    assert max(map(len, pieces(b"a" * 10_000))) <= 1024
    assert pieces(b"x") == [b"x"]


def test_planted_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(9)
    passages = [prose(rng, 55) for _ in range(40)]
    rows = [(i, f"{prose(rng, 60)} {passages[i % 40]} {prose(rng, 60)}", "x", "y") for i in range(120)]
    rows += [(i, prose(rng, 300), None, None) for i in range(200, 260)]
    rows += [(300, None, None, None), (301, "", None, None), (None, rows[0][1], None, None),
             (302, "within one text " * 20_000, None, None)]
    got = shared_passages(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()
    found = {r.doc_id for r in got}
    assert found <= set(range(120)) and len(found) >= 116
    repeated = {r.doc_id for r in got if r.repeated}
    assert min(repeated) >= 40 and len(repeated) >= 70
    text = {d: (t or "").encode() for d, t, *_ in rows}
    for r in got:
        shared = text[r.doc_id][r.start:r.start + r.bytes]
        assert shared in text[r.first_doc_id] and len(shared) == r.bytes


def test_passages_of_few_whole_chunks_are_found(spark):
    rng = random.Random(10)
    passages = [prose(rng, 51) for _ in range(1_500)]
    rows = [(i, f"{prose(rng, 20)} {passages[i % 1_500]} {prose(rng, 20)}", "x", "y") for i in range(3_000)]
    got = shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r.doc_id for r in got}) >= 2_994
    assert len({r.doc_id for r in got if r.repeated}) >= 1_497
    text = {d: t.encode() for d, t, *_ in rows}
    for r in got:
        shared = text[r.doc_id][r.start:r.start + r.bytes]
        assert shared.decode() and shared in text[r.first_doc_id] and len(shared) == r.bytes


def test_empty_and_whole_table(spark, small):
    assert shared_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert document_passages(spark, small).count() > 0
