"""Token files: exact round trips, and the ids of whole texts."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from retailyard.llm import token_files
from retailyard.llm.token_files import END_ID, Words, pack, read_ids, token_places, tokenizer_path, unpack, write_ids

ODD = ["", " ", "a<|endoftext|>b <|startoftext|>", "don't we'll, x's.", "étude क़ क़ क़,", "İ, Σ. İstanbul! ﬁ",
       "a\x1cb \x1c", "a b   c", "...  ,,a. b,,c,", "1234,5 x²", "x" * 3_000, "中文，字。 \x00 😀!", "\r\n\t ", "ª º, ª.", "one, two " * 30_000,
       "A<|ENDOFTEXT|> B<|endoftext|> end|> it's%%% É*** e\u0301. x' y'. z'%", "\x0b\x0c!a\x0b?"]


def test_numbers_of_every_length_come_back():
    rng = np.random.default_rng(1)
    for count in (0, 1, 3, 4, 5, 10_001):
        numbers = (rng.integers(0, 1 << 32, count) >> rng.integers(0, 32, count)).astype(np.uint32)
        control, data = pack(numbers)
        assert len(control) == -(-count // 4)
        assert (unpack(control, data, count) == numbers).all()


def test_words_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
    with open(tokenizer_path(), encoding="utf-8") as file:
        words = Words(file.read())
    for texts in (ODD, ODD[::-1], ODD[3:5]):
        whole = words.tokenizer.encode_batch(texts, add_special_tokens=False)
        ids, sizes = words.encode(pa.array(texts), END_ID)
        assert [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])] == [e.ids + [END_ID] for e in whole]


def expected(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    return [(d, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for (d, _), s, i in zip(rows, starts, ids)]


def test_whole_table(spark, small):
    rows = sorted(tuple(r) for r in spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").collect())
    assert sorted(map(tuple, token_places(spark, small).collect())) == expected(rows)


def test_odd_rows_and_no_rows(spark):
    rows = [(i * 10**12, text, "x") for i, text in enumerate(ODD)] + [(None, "none", None), (5, None, None), (7, "twice", None)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, start string").repartition(5)
    got = sorted(map(tuple, read_ids(write_ids(docs, tokenizer_path())).selectExpr("start", "doc_id", "n_tokens", "crc32(ids)").collect()))
    wanted = expected(sorted([r[:2] for r in rows + rows[-1:]], key=lambda r: (r[0] is not None, r[0])))
    assert got == [(s, d, n, c) for d, s, n, c in wanted]
    assert read_ids(write_ids(docs.where("false"), tokenizer_path())).count() == 0
