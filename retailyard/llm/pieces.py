"""SentencePiece models run by the tokenizers library.

The model file's protobuf gives the pieces with their scores, the normaliser
and the byte fallback; from these an equal tokenizer is built, for unigram as
for BPE models.  No piece goes on past a word's end, so texts are put together
from the ids of their words.  New words are encoded many at a time, by the
tokenizers library in multithreaded batches and by the sentencepiece library,
and the results are compared.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers

from retailyard.llm.tables import portions, table
from retailyard.llm.words import KnownWords

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 50_000
#: Bytes of text encoded at a time; their words take many times as much memory.
PORTION = 1_000_000
BATCH_WORDS = 2_000
WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class Pieces:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        kinds = spec.SentencePiece
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.by_word = not any(MARK in p.piece.lstrip(MARK) for p in spec.pieces)
        self.tokenizer = Tokenizer(self._model(spec))
        steps = []
        if spec.normalizer_spec.precompiled_charsmap:
            steps.append(normalizers.Precompiled(spec.normalizer_spec.precompiled_charsmap))
        if spec.normalizer_spec.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.texts = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else b"" if p.type == kinds.CONTROL
                      else " \N{DOUBLE QUESTION MARK} ".encode() if p.type == kinds.UNKNOWN
                      else p.piece.replace(MARK, " ").encode() for p in spec.pieces]
        self.original = SentencePieceProcessor(model_proto=model)
        #: Bytes that each piece takes up in a text whose blanks are marked.
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in spec.pieces])
        self.known = KnownWords(CACHED_WORDS)
        #: Words that the libraries encode differently, and words that decoding doesn't give back.
        self.differing: set[str] = set()
        self.lost: set[str] = set()

    @staticmethod
    def _model(spec) -> models.Model:
        unknown, fallback = spec.trainer_spec.unk_id, spec.trainer_spec.byte_fallback
        if spec.trainer_spec.model_type == spec.trainer_spec.UNIGRAM:
            return models.Unigram([(p.piece, p.score) for p in spec.pieces], unknown, fallback)
        ids = {p.piece: i for i, p in enumerate(spec.pieces)}
        # A better score means an earlier merge; equal results merge in the order of their parts.
        merges = sorted((-p.score, ids[p.piece[:i]], ids[p.piece[i:]], p.piece[:i], p.piece[i:])
                        for p in spec.pieces if p.type == spec.SentencePiece.NORMAL
                        for i in range(1, len(p.piece)) if p.piece[:i] in ids and p.piece[i:] in ids)
        return models.BPE(ids, [m[3:] for m in merges], unk_token=spec.pieces[unknown].piece, fuse_unk=True,
                          byte_fallback=fallback)

    def _words(self, text: str) -> list[str]:
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        if not text:
            return []
        marked = (MARK if self.prefix else "") + text.replace(" ", MARK)
        if not self.by_word:
            return [marked]
        return WORDS.findall(marked)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[bool]]:
        """Ids of each text as 32-bit numbers, and for each text two flags.

        The first tells whether the sentencepiece library gives the same ids for
        all its words, the second whether decoding gives the text back.
        """
        split = [self._words(t) for t in texts]
        self.known.make_room()
        new = list(self.known.missing(chain.from_iterable(split)))
        self._learn([new[at:at + BATCH_WORDS] for at in range(0, len(new), BATCH_WORDS)])
        ids = self.known.recent.__getitem__
        kept = [MARK not in t and (not self.normalizer or self.normalizer.normalize_str(t) == t) for t in texts]
        return ([b"".join(map(ids, words)) for words in split],
                [not self.differing or self.differing.isdisjoint(words) for words in split],
                [k and (not self.lost or self.lost.isdisjoint(words)) for k, words in zip(kept, split)])

    def _learn(self, groups: list[list[str]]) -> None:
        """Encode each group of words as one text; words that this can't tell apart are encoded by themselves."""
        texts = ["".join(words) for words in groups]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        same = self.original.encode([(t[1:] if self.prefix and t[0] == MARK else t).replace(MARK, " ") for t in texts],
                                    num_threads=1)
        for words, text, found, other in zip(groups, texts, encoded, same):
            ids = np.array(found.ids, np.int32)
            pieces, ends = np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in words])
            last = np.searchsorted(pieces, ends)
            restored = self.decode(found.ids) == text.removeprefix(MARK if self.prefix else "").replace(MARK, " ")
            if len(words) > 1 and not (restored and found.ids == other and last[-1] < len(ids) and (pieces[last] == ends).all()):
                self._learn([[w] for w in words])
                continue
            if len(words) == 1:
                if found.ids != other and text != MARK:     # a blank at the end, which is no text alone
                    self.differing.add(text)
                if not restored:
                    self.lost.add(text)
                self.known.recent[text] = ids.tobytes()
                continue
            data = ids.tobytes()
            cuts = (4 * last + 4).tolist()
            self.known.recent.update(zip(words, (data[a:b] for a, b in zip([0, *cuts], cuts))))

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefix else text


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids``, ``agrees`` and ``restored`` of every row's whole text.

    ``agrees``: the sentencepiece library encodes all words of the text alike.
    ``restored``: decoding the ids gives the text back.  A null text has null
    ids, none of them, and both flags null; an empty one has an empty list.
    ``model`` is the path of a .model file on the driver, which hands it to
    the executors.  Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            pieces = Pieces(file.read())
        for batch in batches:
            for part in portions(batch, PORTION):
                texts = part.column("text")
                null = texts.is_null().to_numpy(zero_copy_only=False)
                ids, agrees, restored = pieces.encode([t or "" for t in texts.to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.append(null, False)),
                                                 np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array(np.diff(ends), pa.int32()),
                     pa.array(np.array(agrees), mask=null), pa.array(np.array(restored), mask=null)],
                    ["doc_id", "ids", "n_ids", "agrees", "restored"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, ids array<int>, n_ids int, agrees boolean, restored boolean")


def model_path() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of the whole ``documents`` table."""
    return encode(table(spark, folder, "documents"), model_path())


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode(docs, model_path())
