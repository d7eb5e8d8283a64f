"""How the tokens of two tokenizers correspond, over a whole corpus.

Wherever a token of each ends at the same byte, the text is cut, which leaves
groups of tokens that cover the same bytes.  Every token of one tokenizer in a
group is linked with every token of the other.

Which documents hold a pair of linked tokens is kept in an inverted index.  Each
pair has a compressed bitmap over the documents of a block, as a list of places
where few hold it and as bits where many do, and further bitmaps, one for each
binary digit, for how often a document repeats it.  Blocks hold different
documents, so their bitmaps merge by standing side by side and their counts of
set bits add up to the pair's number of documents.  With these numbers the
bitmaps then give every document its scores.

Words that start with a blank are encoded once and kept, since neither kind of
tokenizer lets a token or a group go on past such a blank.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailyard.llm.tables import portions, stored, table
from retailyard.llm.words import KnownWords
from retailyard.session import fresh_dir

LEFT_FILE, RIGHT_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: All characters that either tokenizer may take for white space.
SPACE = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: From a blank to the next one that follows a visible character.
WORD = re.compile(f" (?:[^ ]+|(?<=[{SPACE}]) )*")
KNOWN_WORDS = 120_000
BLOCK_LINKS = 4_000_000
BLOCK_DOCS = 1 << 16
#: Stands for a missing doc_id in a block.
NO_ID = np.iinfo(np.int64).min


def visible_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligner:
    """Groups of a byte-level tokenizer's tokens and a SentencePiece model's pieces."""

    def __init__(self, definition: str, model: bytes):
        self.left = Tokenizer.from_str(definition)
        self.left.encode_special_tokens = True
        self.right = right = SentencePieceProcessor(model_proto=model)
        code = visible_bytes()
        names = [self.left.id_to_token(i) or "" for i in range(self.left.get_vocab_size())]
        pieces = [right.id_to_piece(i) for i in range(right.get_piece_size())]
        self.left_bytes = [bytes(code.get(c, 0) for c in name) for name in names]
        self.right_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in enumerate(pieces)]
        self.left_sizes, self.right_sizes = (np.array([len(b) for b in x]) for x in (self.left_bytes, self.right_bytes))
        self.most = max(len(names), len(pieces))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]
        self.known = KnownWords(KNOWN_WORDS)

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple[str, bytes, int, int, int]]:
        """Groups (as ``a1,a2|b1;a3|b2``), links, and numbers of left tokens, right tokens and groups.

        A link is left id times number of pieces plus right id, as a 64-bit
        number.  A text has nothing if it is null or empty, or if its tokens
        don't give back its bytes after a blank.
        """
        split = [WORD.findall(f" {t}") if t else [] for t in texts]
        self.known.make_room()
        new = self.known.missing(chain.from_iterable(split))
        final = [w for w in new if w[-1].isspace()]     # only at the end of a text
        new.difference_update(final)
        rest = list(new)
        for words in [[w] for w in final] + [rest[at:at + 2_000] for at in range(0, len(rest), 2_000)]:
            self._learn(words)
        value = self.known.recent.__getitem__
        for words in split:
            parts = list(map(value, words))
            if not parts or None in parts:
                yield "", b"", 0, 0, 0
            else:
                groups, links, *sizes = zip(*parts)
                yield "".join(groups)[:-1], b"".join(links), *map(sum, sizes)

    def _learn(self, words: list[str]) -> None:
        """Encode words as one text and take it apart again; None for words that can't be restored."""
        text = "".join(words)
        left = self.left.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # The model puts a blank before every text but an empty one.
        right = self.right.encode(text[1:]) or [self.right.piece_to_id("▁")]
        data = text.encode()
        ends = np.cumsum([len(w.encode()) for w in words])
        a, b = np.array(left, np.int64), np.array(right, np.int64)
        a_ends, b_ends = np.cumsum(self.left_sizes[a]), np.cumsum(self.right_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        if (b"".join(map(self.left_bytes.__getitem__, left)) != data
                or b"".join(map(self.right_bytes.__getitem__, right)) != data or not np.isin(ends, cuts, assume_unique=True).all()):
            if len(words) == 1:
                self.known.recent[text] = None
            else:
                for word in words:
                    self._learn([word])
            return
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_count, b_count = np.bincount(a_group), np.bincount(b_group)
        partners = b_count[a_group]
        nth = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        first = np.repeat((np.cumsum(b_count) - b_count)[a_group], partners)
        links = (np.repeat(a, partners) * len(self.right_bytes) + b[first + nth]).tobytes()

        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(np.append(side[1:] != side[:-1], True), 1 + side % 2, 0)
        written = [self.written[i] for i in (mark * self.most + np.concatenate([a, b])[order]).tolist()]

        groups = np.searchsorted(cuts, ends) + 1
        totals = [np.concatenate([[0], np.cumsum(x)])[groups].tolist() for x in
                  (a_count, b_count, a_count * b_count)]
        before = (0, 0, 0, 0)
        for word, *now in zip(words, groups.tolist(), *totals):
            (g0, a0, b0, l0), (g1, a1, b1, l1) = before, now
            self.known.recent[word] = ("".join(written[a0 + b0:a1 + b1]), links[8 * l0:8 * l1], a1 - a0, b1 - b0, g1 - g0)
            before = now


@lru_cache(maxsize=1)
def shared_aligner(left: str, right: str) -> Aligner:
    """One aligner for all tasks of a worker process, from files that the driver has handed out."""
    with open(SparkFiles.get(left), encoding="utf-8") as a, open(SparkFiles.get(right), "rb") as b:
        return Aligner(a.read(), b.read())


def _hand_out(docs: DataFrame, *paths: str) -> list[str]:
    for path in paths:
        docs.sparkSession.sparkContext.addFile(path)
    return [os.path.basename(p) for p in paths]


def aligned_tokens(docs: DataFrame, left: str, right: str) -> DataFrame:
    """``doc_id`` and ``groups`` of every row: ids of both tokenizers, as ``a1,a2|b1;a3|b2``.

    ``left`` and ``right`` are paths on the driver.  The text is empty where
    there is nothing to align (see :meth:`Aligner.align`).
    """
    names = _hand_out(docs, left, right)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                groups = [g for g, *_ in shared_aligner(*names).align(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(groups, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, groups string")


def compress(starts: np.ndarray, places: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Bitmaps of ``size`` places each, given one after another: as places, or as bits where that is shorter."""
    counts = np.diff(np.append(starts, len(places)))
    dense = counts * 16 > size
    many = np.repeat(dense, counts)
    bits = np.zeros((np.count_nonzero(dense), size), bool)
    bits[np.repeat(np.arange(len(bits)), counts[dense]), places[many]] = True
    return {"counts": counts.astype(np.uint32), "places": places[~many].astype(np.uint16), "bits": np.packbits(bits, axis=1)}


def expand(counts: np.ndarray, places: np.ndarray, bits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the bitmaps and places of all their set bits."""
    dense = counts * np.int64(16) > size
    few, many = np.flatnonzero(~dense), np.flatnonzero(dense)
    row, place = np.nonzero(np.unpackbits(bits, axis=1, count=size))
    return np.concatenate([np.repeat(few, counts[few]), many[row]]), np.concatenate([places, place])


def build_block(doc_ids: np.ndarray, aligned: list[tuple]) -> dict[str, np.ndarray]:
    """Columns of some documents and the bitmaps of all pairs in them."""
    size = len(aligned)
    links = np.frombuffer(b"".join(a[1] for a in aligned), np.int64)
    per_doc = np.array([len(a[1]) // 8 for a in aligned], np.int64)
    held = np.sort(links * BLOCK_DOCS + np.repeat(np.arange(size), per_doc))
    first = np.flatnonzero(np.diff(held, prepend=-1))
    times = np.diff(np.append(first, len(held)))
    pair, place = np.divmod(held[first], BLOCK_DOCS)
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    arrays = {"doc_id": doc_ids, "n_links": per_doc, "pairs": pair[starts],
              **{name: np.array([a[i] for a in aligned], np.int64) for i, name in enumerate(("n_a", "n_b", "n_groups"), 2)},
              "sha256": np.array([hashlib.sha256(a[0].encode()).hexdigest() if a[0] else "" for a in aligned], "S64")}
    number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(pair))))
    extra = times - 1
    for digit in range(-1, int(extra.max(initial=0)).bit_length()):
        chosen = slice(None) if digit < 0 else (extra >> digit) & 1 == 1
        rows, begin = np.unique(number[chosen], return_index=True)
        arrays |= {f"{name}{digit}": x for name, x in {"rows": rows, **compress(begin, place[chosen], size)}.items()}
    return arrays


def score_block(block: dict[str, np.ndarray], documents: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each document, its links that are ``best`` and the sum of ``documents`` over its links."""
    size = len(block["doc_id"])
    n_best, count_sum = np.zeros(size), np.zeros(size)
    digits = sorted(int(name[4:]) for name in block if name.startswith("rows"))
    for digit in digits:
        row, place = expand(*(block[f"{name}{digit}"] for name in ("counts", "places", "bits")), size)
        pair, times = block[f"rows{digit}"][row], 1 if digit < 0 else 1 << digit
        n_best += times * np.bincount(place, best[pair], size)
        count_sum += times * np.bincount(place, documents[pair], size)
    return n_best.astype(np.int64), count_sum.astype(np.int64)


def index_pairs(docs: DataFrame, left: str, right: str) -> DataFrame:
    """Write the inverted index; return ``block``, ``pair`` and ``n_docs`` for every pair in a block.

    A row without a pair names the block's file in ``path``.  Every row of
    ``docs`` is a document of its own, also if a doc_id is null or repeated.
    """
    names, folder = _hand_out(docs, left, right), fresh_dir(docs.sparkSession, "token-pairs")

    def write(number: int, doc_ids: list[np.ndarray], aligned: list[tuple]) -> pa.RecordBatch:
        block = build_block(np.concatenate(doc_ids), aligned)
        path, data = f"{folder}/{uuid.uuid4().hex}.npz", io.BytesIO()
        np.savez(data, **block)
        files, target = FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(target), recursive=True)
        with files.open_output_stream(target) as out:
            out.write(data.getbuffer())
        n = len(block["pairs"])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n + 1, (TaskContext.get().partitionId() << 32) + number)),
             pa.array(np.append(-1, block["pairs"])), pa.array(np.append(0, block["counts-1"]).astype(np.int64)),
             pa.array([path] + [None] * n, pa.string())], ["block", "pair", "n_docs", "path"])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, doc_ids, aligned, links = 0, [], [], 0
        for batch in batches:
            for part in portions(batch):
                if aligned and (links >= BLOCK_LINKS or len(aligned) + part.num_rows > BLOCK_DOCS):
                    yield write(number, doc_ids, aligned)
                    number, doc_ids, aligned, links = number + 1, [], [], 0
                doc_ids.append(part.column("doc_id").fill_null(NO_ID).to_numpy())
                found = list(shared_aligner(*names).align(part.column("text").to_pylist()))
                aligned += found
                links += sum(len(f[1]) for f in found) // 8
        if aligned:
            yield write(number, doc_ids, aligned)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(work, "block long, pair long, n_docs long, path string"), "token-pairs-found")


def pair_counts(index: DataFrame) -> DataFrame:
    """``pair`` and ``documents``, the number of documents that hold it, over the whole corpus."""
    return index.where("pair >= 0").groupBy("pair").agg(F.sum("n_docs").alias("documents"))


def alignment_scores(docs: DataFrame, left: str, right: str) -> DataFrame:
    """How usual the token correspondences of every document are in the corpus.

    Returns ``doc_id``; ``n_a`` and ``n_b``, its tokens by either tokenizer;
    ``n_groups``; ``n_links``; ``n_best``, its links to a left token's most
    widespread partner, ties included; ``count_sum``, the sum over its links of
    the documents that hold the same pair; and ``groups_sha256``, a checksum of
    :func:`aligned_tokens`.  Texts without tokens have zeros and an empty
    checksum.  Other columns are ignored.
    """
    index = index_pairs(docs, left, right)
    pieces = SentencePieceProcessor(model_file=right).get_piece_size()
    counts = stored(pair_counts(index).withColumn("left", F.floor(F.col("pair") / pieces)), "token-pair-counts")
    highest = counts.groupBy("left").agg(F.max("documents").alias("highest"))
    judged = counts.join(highest, "left").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    found = index.where("pair >= 0").select("block", "pair").join(judged, "pair")
    files = index.where("pair < 0").select("pair", "block", F.lit(0).alias("documents"), F.lit(False).alias("best"), "path")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            starts = np.flatnonzero(batch.column("pair").to_numpy() < 0).tolist()
            for begin, end in zip([0, *starts], [*starts, batch.num_rows]):
                if begin in starts and held:
                    yield score(pa.Table.from_batches(held))
                    held = []
                if end > begin:
                    held.append(batch.slice(begin, end - begin))
        if held:
            yield score(pa.Table.from_batches(held))

    def score(rows: pa.Table) -> pa.RecordBatch:
        files, path = FileSystem.from_uri(rows.column("path")[0].as_py())
        with files.open_input_file(path) as file:
            block = dict(np.load(io.BytesIO(file.read())))
        n_best, count_sum = score_block(block, *(rows.column(c).to_numpy()[1:] for c in ("documents", "best")))
        return pa.RecordBatch.from_arrays(
            [pa.array(block["doc_id"], mask=block["doc_id"] == NO_ID), *(pa.array(block[c]) for c in ("n_a", "n_b", "n_groups", "n_links")),
             pa.array(n_best), pa.array(count_sum), pa.array(block["sha256"].astype(str).tolist(), pa.string())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return (found.unionByName(files, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "pair")
            .select("pair", "documents", "best", "path").mapInArrow(
                work, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment scores of the whole ``documents`` table, with tokenizers from the folder in TOKENIZER_DIR."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return alignment_scores(table(spark, folder, "documents"), os.path.join(tokenizers, LEFT_FILE),
                            os.path.join(tokenizers, RIGHT_FILE))
