"""Text that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text and cuts it where the hash hits a
pattern.  Cuts depend only on the bytes just before them, so text inserted
elsewhere moves no cut, and equal passages fall into equal chunks.  Chunks are
matched by digest, and runs of matched chunks are the shared passages.

A passage starts and ends within chunks that don't match as a whole.  The ends
of long chunks are therefore matched too, and count where the whole chunks of a
run are too short for a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailyard.llm.tables import stored, table

CUT_BITS = 5
LEAST_BYTES = 8
MOST_BYTES = 1024
PASSAGE_BYTES = 100
#: Bytes at either end of a longer chunk that are matched by themselves.
END_BYTES = (64, PASSAGE_BYTES)
#: Order of the pieces that meet at a cut: the end of the chunk before, the start of the one after, and all of that.
BEFORE, AFTER, WHOLE = range(3)
#: A random number for each byte value.
GEAR = np.array([xxhash.xxh64_intdigest(bytes([b])) >> 32 for b in range(256)], dtype=np.uint32)


def cuts(text: bytes) -> list[int]:
    """Ends of the chunks of ``text``, the last at its end.

    A cut closer than ``LEAST_BYTES`` to another possible cut before it is left
    out, a chunk of ``MOST_BYTES`` is cut anyway, and no cut splits a character.
    """
    data = np.frombuffer(text, np.uint8)
    rolled = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        if len(rolled) > step:
            rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    found = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1
    found = found[np.diff(found, prepend=-LEAST_BYTES) >= LEAST_BYTES]
    ends, last = [], 0
    for end in [*found.tolist(), len(text)]:
        for extra in [*range(last + MOST_BYTES, end, MOST_BYTES), end]:
            while extra < len(text) and text[extra] & 0xC0 == 0x80:
                extra += 1
            if extra > last:
                ends.append(extra)
                last = extra
    return ends


def long_ends(text: bytes, begin: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and side of the pieces at both ends of a long chunk, without split characters."""
    for size in END_BYTES:
        if end - begin > size:
            first, last = end - size, begin + size
            while first < end and text[first] & 0xC0 == 0x80:
                first += 1
            while last > begin and text[last] & 0xC0 == 0x80:
                last -= 1
            yield first, end, BEFORE
            yield begin, last, AFTER


def chunk(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``bytes``, ``side`` and ``digest`` of every chunk of every text, and of long chunks' ends."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            counts, starts, sizes, sides, digests = [], [], [], [], []
            for value in batch.column("text"):
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                ends = cuts(text) if text else []
                pieces = [(a, b, WHOLE) for a, b in zip([0, *ends], ends)]
                pieces += [p for a, b, _ in pieces if b - a > END_BYTES[0] for p in long_ends(text, a, b)]
                counts.append(len(pieces))
                starts += [a for a, _, _ in pieces]
                sizes += [b - a for a, b, _ in pieces]
                sides += [side for _, _, side in pieces]
                digests += [digest(text[a:b]) for a, b, _ in pieces]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).repeat(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int32()), pa.array(sides, pa.int8()),
                 pa.array(np.array(digests, np.uint64).view(np.int64))], ["doc_id", "start", "bytes", "side", "digest"])

    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        work, "doc_id long, start long, bytes int, side byte, digest long")


def shared_passages(docs: DataFrame, least: int = PASSAGE_BYTES) -> DataFrame:
    """Passages of at least ``least`` bytes whose pieces all occur in other documents too.

    Returns ``doc_id``, ``start`` and ``bytes`` (in UTF-8), ``first_doc_id``,
    the smallest id that has part of the passage, and ``repeated``: whether all
    of it also stands in documents of smaller id, so that it can go.  Documents
    that share nothing have no row.  Null and empty texts have no chunks, rows
    without a doc_id take no part, and other columns are ignored.
    """
    chunks = stored(chunk(docs), "chunks")
    shared = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").drop("last"))
    end = F.col("start") + F.col("bytes")
    whole = F.col("side") == WHOLE
    in_text = Window.partitionBy("doc_id").orderBy("cut", "side")
    breaks = F.coalesce((F.lag("reach").over(in_text) < F.col("cut")).cast("int"), F.lit(0))

    def passage(piece: Column) -> Column:
        first = F.when(piece, F.col("first"))
        start = F.min(F.when(piece, F.col("start")))
        return F.struct(start.alias("start"), (F.max(F.when(piece, end)) - start).alias("bytes"),
                        F.min(first).alias("first_doc_id"), F.bool_and(first < F.col("doc_id")).alias("repeated"))

    return (chunks.join(shared, "digest").select("doc_id", "start", "bytes", "side", "first").distinct()
            .withColumn("cut", F.when(F.col("side") == BEFORE, end).otherwise(F.col("start")))
            .withColumn("reach", F.when(whole, end).otherwise(F.col("cut")))
            .withColumn("break", breaks).withColumn("run", F.sum("break").over(in_text))
            .groupBy("doc_id", "run").agg(passage(whole).alias("chunks"), passage(F.lit(True)).alias("pieces"))
            .select("doc_id", F.when(F.col("chunks.bytes") >= least, F.col("chunks")).otherwise(F.col("pieces")).alias("found"))
            .select("doc_id", "found.*").where(F.col("bytes") >= least))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share, over the whole ``documents`` table."""
    return shared_passages(table(spark, folder, "documents"))
