"""Token alignments against a plain count over whole texts."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailyard.llm import alignment
from retailyard.llm.alignment import (LEFT_FILE, RIGHT_FILE, aligned_tokens, alignment_scores, compress,
                                      document_alignments, expand, visible_bytes)

ODD = ["", " ", "a", "one two  three   four\n\n five \n six\t seven  eight ", "▁ mark", "<s> </s> <unk> <0x41> <|endoftext|>x",
       "中文 😀 é é \x00 \x1c x", "x" * 3_000, "it's we'll 12345 $%&/", "\r\n", "word " * 20_000, "naïve café　 wide", "a\x1c b\x85 c"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, LEFT_FILE), os.path.join(folder, RIGHT_FILE)


def plain(texts, files):
    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    code = visible_bytes()
    out, holders = [], Counter()
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(code[c] for c in left.id_to_token(i))) for i in left.encode(f" {text}", add_special_tokens=False).ids]
            b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                  else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text)]
            if all(b"".join(x for _, x in side) == f" {text}".encode() for side in (a, b)):
                ends = [list(accumulate(len(x) for _, x in side)) for side in (a, b)]
                cuts = sorted(set(ends[0]) & set(ends[1]))
                groups = [([], []) for _ in cuts]
                for side in (0, 1):
                    for (i, _), g in zip((a, b)[side], np.searchsorted(cuts, ends[side])):
                        groups[g][side].append(i)
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        holders.update(set(links))
        out.append((groups, links))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    rows = []
    for groups, links in out:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(holders[p] == highest[p[0]] for p in links), sum(holders[p] for p in links),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


def test_whole_table(spark, small, files):
    rows = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").collect()
    wanted = sorted((r.doc_id, *p) for r, p in zip(rows, plain([r.text for r in rows], files)))
    assert sorted(map(tuple, document_alignments(spark, small).collect())) == wanted


def test_odd_texts_and_small_blocks(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 50)
    texts = ODD + [None, "one two three", "one two three", "two one"]
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    got = sorted(map(str, (tuple(r)[1:] for r in alignment_scores(docs, *files).collect())))
    assert got == sorted(map(str, plain(texts, files)))
    assert alignment_scores(docs.where("false"), *files).count() == 0
    groups = [r.groups for r in aligned_tokens(docs, *files).collect()]
    assert sorted(hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups) == sorted(p[-1] for p in plain(texts, files))


def test_bitmaps_come_back():
    rng = np.random.default_rng(2)
    for size in (1, 7, 300):
        sets = [np.flatnonzero(rng.random(size) < share) for share in (0.01, 0.5, 1, 0.05, 1)]
        sets = [s if len(s) else np.array([0]) for s in sets]
        starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
        packed = compress(starts, np.concatenate(sets), size)
        number, place = expand(packed["counts"], packed["places"], packed["bits"], size)
        assert sorted(zip(number, place)) == [(i, p) for i, s in enumerate(sets) for p in s]
