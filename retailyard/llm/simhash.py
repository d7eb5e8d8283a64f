"""Near-duplicate documents by SimHash.

Every text gets a 64-bit fingerprint in which similar texts differ in few bits.
Fingerprints within a small Hamming distance are linked, and linked documents
form groups.

Links are found by multi-index hashing.  The 64 bits are cut into segments.
If two fingerprints differ in at most ``distance`` bits, then in at least one
segment they differ in at most its share of them, so enumerating the few values
around each segment and looking them up among the stored segments finds every
link; the full distance is then verified inside the join, and only true links
leave it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.graph import components
from retailyard.llm.tables import stored, table

BITS = 64
SEGMENTS = 3
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text over shingles of ``words`` words, as an unsigned integer.

    Only A-Z are folded and only ASCII white space separates words.  A shorter
    text is one shingle; a text without words has fingerprint zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    starts = list(accumulate([len(w) + 1 for w in found], initial=0))
    ends = starts[words:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends)],
                      dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    majority = ones.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a long) of every row.

    A null text counts as one without words.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words)
                 for t in batch.column("text")), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(
        work, "doc_id long, print long")


def _segments(distance: int, count: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment, so that every link is found in one of them.

    If all segments exceeded their radius, the whole distance would be
    above ``distance``.
    """
    share, left_over = divmod(distance, count)
    out, shift = [], 0
    for i in range(count):
        width = BITS // count + (i < BITS % count)
        out.append((shift, width, share if i <= left_over else share - 1))
        shift += width
    return [s for s in out if s[2] >= 0]


def links(prints: DataFrame, distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a``, ``b`` of ``node`` whose distinct fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row per fingerprint: ``node``, ``print``.
    """
    cuts = _segments(distance, segments)

    def key(i: int, shift: int, width: int):
        part = F.shiftrightunsigned("print", shift).bitwiseAND(F.lit((1 << width) - 1))
        return part.bitwiseOR(F.lit(i << (BITS - 6)))

    def ball(i: int, shift: int, width: int, radius: int):
        flips = [sum(1 << b for b in bits) for r in range(radius + 1)
                 for bits in combinations(range(width), r)]
        centre = key(i, shift, width)
        return F.transform(F.lit(flips).cast("array<bigint>"), lambda f: f.bitwiseXOR(centre))

    kept = prints.select(F.col("node").alias("b"), F.col("print").alias("print_b"), F.explode(
        F.array(*[key(i, s, w) for i, (s, w, _) in enumerate(cuts)])).alias("key"))
    asked = prints.select(F.col("node").alias("a"), F.col("print").alias("print_a"), F.explode(
        F.concat(*[ball(i, s, w, r) for i, (s, w, r) in enumerate(cuts)])).alias("key"))
    near = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b"))) <= distance
    return (asked.alias("x").join(kept.alias("y"), (F.col("x.key") == F.col("y.key"))
                                  & (F.col("print_a") < F.col("print_b")) & near)
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  Texts with equal fingerprints meet as one node, so copies
    add no pairs.  Null and empty texts have fingerprint zero and are linked
    like any other; repeated rows give repeated results; a row without a
    doc_id is grouped but never names a group, which is null if no member has
    one.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words), "simhash-prints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    named = stored(nodes, "simhash-nodes")
    roots = components(links(named.where("node is not null"), distance))
    groups = named.join(roots, "node", "left").select(
        F.col("print"), F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without those that a document of smaller id in their group stands for.

    Rows without a doc_id stay; rows that repeat a doc_id stay or go together.
    """
    extra = (near_duplicate_groups(docs).where("doc_id <> component_id")
             .select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(extra, docs["doc_id"] == extra["_gone"], "left_anti")
