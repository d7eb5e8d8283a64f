"""Parity with the sentencepiece library, and exact round trips."""

import os

import numpy as np
from sentencepiece import SentencePieceProcessor

from retailyard.llm.pieces import Pieces, encode, encode_documents, model_path

ODD = ["", " ", "  two  blanks ", "▁ marks ▁▁", "tab\tand\nline\r\n", "é é 中文 😀 \x00 \x7f", "<s> </s> <unk> <0x41>",
       "x" * 5_000, "a b " * 20_000, "   ", "Ünïcödé wörds, 1234567!"]


def test_same_ids_as_the_original(small):
    with open(model_path(), "rb") as file:
        pieces = Pieces(file.read())
    original = SentencePieceProcessor(model_file=model_path())
    encoded, agrees, restored = pieces.encode(ODD)
    ids = [np.frombuffer(e, np.int32).tolist() for e in encoded]
    assert ids == original.encode(ODD)
    assert all(agrees)
    assert restored == ["▁" not in t for t in ODD]
    assert [pieces.decode(i) for i in ids] == [t.replace("▁", " ") for t in ODD]


def test_whole_table_and_odd_rows(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    original = SentencePieceProcessor(model_file=model_path())
    text = {r.doc_id: r.text for r in docs.collect()}
    got = encode_documents(spark, small).collect()
    assert len(got) == len(text)
    assert all(r.ids == original.encode(text[r.doc_id]) and r.agrees and r.restored and r.n_ids == len(r.ids) for r in got)
    rows = spark.createDataFrame([(1, None, "x"), (1, "", None), (None, "one", None)], "doc_id long, text string, ids string")
    assert sorted(((str(r.doc_id), r.ids is None, r.n_ids, r.restored) for r in encode(rows, model_path()).collect()), key=str) == [
        ("1", False, 0, True), ("1", True, 0, None), ("None", False, 1, True)]
    assert encode(rows.where("false"), model_path()).count() == 0
