"""Token ids of whole texts in compact binary files.

Ids are replaced by their rank, the most frequent of a block first, and a rank
takes one to four whole bytes.  How many is told by two bits each, kept apart in
control bytes, so that a table turns a control byte into the lengths of four
ranks at once and numpy reads a block without a loop.

A file is a sequence of blocks that can be read by themselves.  Each has a head
(numbers of documents, ranks, ids and rank bytes), the doc_ids, the number of
ids of each document, the id of each rank, the control bytes and the rank bytes.
Files, blocks and documents follow in the order of doc_id.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from retailyard.llm.tables import portions, stored, table
from retailyard.session import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Words whose ids are kept, beside those of the texts at hand.
KNOWN_WORDS = 500_000
#: Bytes of text encoded at a time.
PORTION = 16_000_000
#: Punctuation between a letter and white space, which a tokenizer separates from the word.
CLOSING = r"([A-Za-zß-öø-ÿ])([!-&(-/:;=?@\[-`{}~]+(?:\s|$))"
SMALL = "^[a-zß-öø-ÿ]+$"
#: What the strings of special tokens start with.
SPECIAL = "<|"
BLOCK_IDS = 1 << 20
HEAD = struct.Struct("<4Q")
#: Stands for a missing doc_id in a file.
NO_ID = np.iinfo(np.int64).min
#: The lengths of four numbers that each control byte stands for.
LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3).astype(np.uint8) + 1
PLACES = np.arange(4, dtype=np.uint8)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and number bytes of unsigned 32-bit numbers."""
    extra = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        extra[:len(numbers)] += numbers > limit
    control = (extra.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    parts = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), parts[PLACES <= extra[:len(numbers), None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` made these bytes of."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    parts = np.zeros((count, 4), np.uint8)
    parts[PLACES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return parts.view("<u4").reshape(-1)


class Words:
    """Encodes texts word by word, and keeps the ids of words for when they come again.

    For tokenizers that drop white space, ignore case, take a run of letters for
    a word and mark the last token of each.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Small letters need no further preparation, which takes as long as the encoding itself.
        self.small = Tokenizer.from_str(definition)
        self.small.normalizer = None
        self.small.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        mark = self.tokenizer.model.end_of_word_suffix or "\0"
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(mark)]] = True
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        sample = "Words of SMALL letters: straße, déjà? vu! a.b ÿ;"
        if self.encode(pa.array([sample]), 0)[0][:-1].tolist() != self.tokenizer.encode(sample, add_special_tokens=False).ids:
            raise ValueError("the tokenizer doesn't encode word by word")

    def encode(self, texts: pa.StringArray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, ``end`` after each, and the number of ids of each text."""
        # The strings of special tokens count only as they are written.
        texts = pc.if_else(pc.match_substring(texts, SPECIAL), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, CLOSING, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        self._learn(words.dictionary)
        ids = self.ids.take(pc.index_in(words.dictionary, value_set=self.words)).take(words.indices)
        after_word = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        ends = after_word[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        return np.insert(ids.flatten().to_numpy(), ends[1:], end), np.diff(ends) + 1

    def _learn(self, words: pa.StringArray) -> None:
        """Encode those of the distinct ``words`` that are new."""
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words)))
        if len(self.words) + len(new) > KNOWN_WORDS:
            again = pc.is_in(self.words, value_set=words)
            self.words, self.ids = self.words.filter(again), self.ids.filter(again)
        is_small = pc.match_substring_regex(new, SMALL)
        letters, others = new.filter(is_small), new.filter(pc.invert(is_small))
        # Many words in one text take less time than one by one; their last tokens tell them apart.
        ids = self._ids(self.small, [" ".join(letters[at:at + 1_000].to_pylist()) for at in range(0, len(letters), 1_000)])
        ids = np.frombuffer(b"".join(ids), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(letters):
            raise ValueError("the tokenizer doesn't mark the last token of each word")
        single = self._ids(self.tokenizer, others.to_pylist())
        ends = np.concatenate([[0], ends, len(ids) + np.cumsum([len(i) // 4 for i in single], dtype=np.int64)])
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([ids, np.frombuffer(b"".join(single), np.uint32)]))
        self.words = pa.concat_arrays([self.words, letters, others])
        self.ids = pa.concat_arrays([self.ids, found.cast(self.ids.type)])

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def shared_words(definition: str) -> Words:
    """One encoder for all tasks of a worker process."""
    return Words(definition)


def write_ids(docs: DataFrame, tokenizer: str, end: int = END_ID) -> DataFrame:
    """Encode every row's whole text, add ``end``, and write the ids in the order of doc_id.

    Returns the written blocks with their places.  ``tokenizer`` is the path of
    a tokenizer file on the driver.  A null text is an empty one.  Repeated rows
    are written repeatedly, and rows without a doc_id come first.  Every task
    writes one file under a name of its own, and only files of finished tasks
    are listed.  Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    folder = fresh_dir(docs.sparkSession, "token-ids")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, offset, rows = f"{uuid.uuid4().hex}.ids", 0, []
        with files.open_output_stream(f"{root}/{name}") as out:
            for names, ids, sizes in _blocks(batches, shared_words(definition), end):
                block = _block(names, ids, sizes)
                out.write(block)
                rows.append((TaskContext.get().partitionId(), f"{folder}/{name}", offset, len(block),
                             len(ids)))
                offset += len(block)
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int32(), pa.string()] + [pa.int64()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["part", "path", "offset", "length", "n_ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(in_order.mapInArrow(work, "part int, path string, offset long, length long, n_ids long"), "token-blocks")


def _blocks(batches: Iterable[pa.RecordBatch], words: Words, end: int) -> Iterator[tuple[np.ndarray, ...]]:
    """doc_ids, ids and numbers of ids for blocks of ``BLOCK_IDS`` ids or more."""
    parts, size = [], 0
    for batch in batches:
        for part in portions(batch, PORTION):
            parts.append((part.column("doc_id").fill_null(NO_ID).to_numpy(), *words.encode(part.column("text"), end)))
            size += len(parts[-1][1])
            if size >= BLOCK_IDS:
                yield tuple(map(np.concatenate, zip(*parts)))
                parts, size = [], 0
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))


def _block(names: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> bytes:
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    ranks = np.zeros(len(counts), np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    control, data = pack(ranks[ids])
    return b"".join([HEAD.pack(len(names), len(by_rank), len(ids), len(data)), names.astype("<i8").tobytes(),
                     sizes.astype("<i8").tobytes(), by_rank.tobytes(), control, data])


def _read_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, numbers of ids, and the ids of all documents one after another."""
    n_docs, n_ranks, n_ids, n_bytes = HEAD.unpack_from(block)
    at, parts = HEAD.size, []
    for kind, count in (("<i8", n_docs), ("<i8", n_docs), ("<u4", n_ranks)):
        parts.append(np.frombuffer(block, kind, count, at))
        at += parts[-1].nbytes
    names, sizes, by_rank = parts
    return names, sizes, by_rank[unpack(block[at:len(block) - n_bytes], block[len(block) - n_bytes:], n_ids)]


def read_ids(blocks: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in the written ``blocks``.

    ``start`` is the number of ids of all documents before this one; ``ids``
    are little-endian unsigned 32-bit numbers.
    """
    sizes = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    # One row for each written file.
    first = blocks.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sizes, accumulate((n for _, n in sizes), initial=0))],
        "part int, first long")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source, path = FileSystem.from_uri(row["path"])
                with source.open_input_file(path) as file:
                    names, sizes, ids = _read_block(file.read_at(row["length"], row["offset"]))
                ends = np.concatenate([[0], np.cumsum(sizes)])
                data = pa.Array.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == NO_ID), pa.array(row["start"] + ends[:-1]), pa.array(sizes),
                     data.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    in_file = F.sum("n_ids").over(Window.partitionBy("part").orderBy("offset")) - F.col("n_ids")
    return (blocks.join(F.broadcast(first), "part")
            .select("path", "offset", "length", (F.col("first") + in_file).alias("start"))
            .repartitionByRange(max(len(sizes), 1), "start")
            .mapInArrow(work, "doc_id long, start long, n_tokens long, ids binary"))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of the whole ``documents`` table, read them back, and give each document's place and checksum."""
    return read_ids(write_ids(table(spark, folder, "documents"), tokenizer_path())).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
