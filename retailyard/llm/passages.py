"""Long passages that documents share, found by a sparse suffix array.

A full suffix array holds every suffix of the corpus.  This one keeps only
suffixes that start at minimisers: the words whose hash is the smallest in
their neighbourhood.  Equal passages have equal minimisers, so none is missed.
The kept suffixes are sorted across the cluster, neighbours are compared, and
each match is extended to the left and right as far as the words agree.

Suffixes are held as word hashes: ``CORE`` words that partners must share, and
as many words on both sides as an extension can need before the next minimiser
of the same passage takes over.

The best partner of a suffix need not be a neighbour if more than two share its
core.  There, every run of ``PASSAGE_WORDS`` words around the core is hashed
too, and the smallest document of each hash tells which runs are repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailyard.llm.tables import stored, table

PASSAGE_WORDS = 50
GRAM = 3
WINDOW = 24
#: A passage of ``PASSAGE_WORDS`` has a minimiser in its first ``WINDOW`` words, and so this many from there on.
CORE = PASSAGE_WORDS - WINDOW + 1
#: Odd random multipliers, which make one hash of several word hashes.
MIX = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(CORE)], dtype=np.uint64)
#: An odd number has an inverse modulo 2**64, so prefix sums give the hash of any run of words.
BASE = xxhash.xxh64_intdigest("base") | 1
WORD = re.compile(rb"\S+")

SUFFIX = "key long, right binary, left binary, doc_id long, at int"
CUT_OUT = f"{SUFFIX}, start int, runs array<long>"
COMPARED = f"{SUFFIX}, span_doc long, first int, last int, repeated boolean"


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word; words are divided by ASCII white space."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _mixed(windows: np.ndarray) -> np.ndarray:
    sums = (windows * MIX[:windows.shape[1]]).sum(axis=1, dtype=np.uint64)
    return sums ^ (sums >> np.uint64(32))


def smallest_triples(words: np.ndarray) -> np.ndarray:
    """Position of the smallest word triple of every window; it never decreases."""
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, np.int64)
    windows = sliding_window_view(_mixed(sliding_window_view(words, GRAM)), WINDOW)
    return np.arange(len(windows)) + windows.argmin(axis=1)


def minimisers(words: np.ndarray) -> np.ndarray:
    """Positions that start a suffix: the smallest word triple of every window."""
    found = np.unique(smallest_triples(words))
    return found[found + CORE <= len(words)]


def run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the ``PASSAGE_WORDS`` words from each position that has so many."""
    powers, inverse = (np.cumprod(np.full(len(words), b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)))
    runs = sums[PASSAGE_WORDS:] - sums[:-PASSAGE_WORDS]
    return (runs * inverse[:len(runs)]).view(np.int64)


def suffix_keys(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash for the ``CORE`` words from each position."""
    return _mixed(sliding_window_view(words, CORE)[at]).view(np.int64) if len(at) else np.zeros(0, np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                   F.col("text").cast("binary").alias("text"))


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, keys = [], []
        for text in batch.column("text"):
            words = word_hashes(text.as_buffer().to_pybytes() if text.is_valid else b"")
            places.append(minimisers(words))
            keys.append(suffix_keys(words, places[-1]))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).repeat([len(p) for p in places])
        none = [np.zeros(0, np.int64)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys or none)), pa.array(ids, pa.int64()),
             pa.array(np.concatenate(places or none).astype(np.int32))], ["key", "doc_id", "at"])


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes at the listed positions, each with the words around its core; 0 stands for none.

    Those at the positions in ``crowded`` also get the hashes of the runs whose
    first window has its smallest triple there, and the place of the first run.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            keys, rights, lefts, ids, places, starts, counts, runs = [], [], [], [], [], [], [], []
            for doc, text, at, crowded in zip(part.column("doc_id").to_pylist(), part.column("text"),
                                              part.column("at").to_pylist(), part.column("crowded").to_pylist()):
                words = word_hashes(text.as_buffer().to_pybytes() if text.is_valid else b"")
                # A position may come from another text under the same doc_id.
                at = np.array(sorted(a for a in at if a + CORE <= len(words)), np.int64)
                owners = smallest_triples(words)[:len(words) - PASSAGE_WORDS + 1] if crowded else np.zeros(0, np.int64)
                starts.append(np.searchsorted(owners, at))
                counts.append(np.where(np.isin(at, crowded), np.searchsorted(owners, at, "right") - starts[-1], 0))
                if crowded:
                    runs.append(run_hashes(words)[np.isin(owners, crowded)])
                around = np.pad((words >> np.uint64(32)).astype(np.uint32) | np.uint32(1), WINDOW)
                sides = sliding_window_view(around, WINDOW)
                keys.append(suffix_keys(words, at))
                rights += [r.tobytes() for r in sides[at + WINDOW + CORE]]
                lefts += [x.tobytes() for x in sides[at][:, ::-1]]
                ids += [doc] * len(at)
                places.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(rights, pa.binary()), pa.array(lefts, pa.binary()),
                 pa.array(ids, pa.int64()), pa.array(np.concatenate(places).astype(np.int32)),
                 pa.array(np.concatenate(starts).astype(np.int32)),
                 pa.ListArray.from_arrays(np.cumsum([0, *np.concatenate(counts)]).astype(np.int32),
                                          pa.array(np.concatenate(runs or [np.zeros(0, np.int64)])))],
                ["key", "right", "left", "doc_id", "at", "start", "runs"])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words that agree in each pair of rows."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches among the sorted suffixes of one partition, and the suffixes that others must still meet.

    A suffix meets its neighbours in the order of what follows its core, its
    neighbours in the order of what comes before it, and the earliest suffix
    with the same core.  A core may go on in other partitions, so the first and
    last suffixes and the earliest ones of their cores are handed on.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    key, doc, at = (rows.column(c).to_numpy() for c in ("key", "doc_id", "at"))
    sides = {c: np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint32).reshape(-1, WINDOW) for c in ("right", "left")}
    n = np.arange(len(key))
    by_left = np.lexsort((*sides["left"].T[::-1], key))
    by_place = np.lexsort((at, doc, key))
    starts = np.flatnonzero(np.diff(key[by_place], prepend=key[by_place[0]] - 1))
    earliest = np.empty_like(n)
    earliest[by_place] = np.repeat(by_place[starts], np.diff(np.append(starts, len(n))))
    a = np.concatenate((n[:-1], by_left[:-1], n))
    b = np.concatenate((n[1:], by_left[1:], earliest))
    together = (key[a] == key[b]) & (doc[a] != doc[b])
    a, b = a[together], b[together]
    right, left = (_common(sides[c][a], sides[c][b]) for c in ("right", "left"))
    enough = left + CORE + right >= PASSAGE_WORDS
    a, b, right, left = a[enough], b[enough], right[enough], left[enough]
    spans = np.unique(np.concatenate([np.stack(
        (doc[x], at[x] - left, at[x] + CORE + right, doc[x] > doc[y]), axis=1) for x, y in ((a, b), (b, a))]), axis=0)
    edges = np.unique([0, len(n) - 1, earliest[0], earliest[-1]])
    none, some = len(edges), len(spans)
    out = rows.take(pa.array(edges)).select(["key", "right", "left", "doc_id", "at"]).combine_chunks().to_batches()[0]
    columns = [pa.concat_arrays([c, pa.nulls(some, c.type)]) for c in out.columns]
    columns += [pa.concat_arrays([pa.nulls(none, t), pa.array(v).cast(t)]) for v, t in zip(
        (spans[:, 0], spans[:, 1], spans[:, 2], spans[:, 3] > 0), (pa.int64(), pa.int32(), pa.int32(), pa.bool_()))]
    yield pa.RecordBatch.from_arrays(columns, ["key", "right", "left", "doc_id", "at", "span_doc", "first", "last", "repeated"])


def _shared_runs(cut_out: DataFrame) -> DataFrame:
    """The hashed runs that several documents have, as spans."""
    runs = cut_out.select("doc_id", "start", F.posexplode("runs").alias("place", "run"))
    # Stored, so that Spark can split a frequent run over several tasks of the join.
    shared = stored(runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("run", "low"), "shared-runs")
    first = F.col("start") + F.col("place")
    return runs.join(shared, "run").select("doc_id", first.alias("first"), (first + PASSAGE_WORDS).alias("last"),
                                           (F.col("doc_id") > F.col("low")).alias("repeated"))


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``PASSAGE_WORDS`` words that also stand in another document.

    Returns ``doc_id``, ``first`` and ``last`` (word positions, the latter
    exclusive) and ``repeated``: whether a document of smaller id has the
    words too.  Passages that overlap are joined.  Documents that share
    nothing have no row; nor have null, empty and short texts and rows without
    a doc_id.  Rows that repeat a doc_id are one document, and where their texts
    differ, positions may be those of any of them.  Other columns are ignored.
    """
    texts = _texts(docs)
    found = stored(texts.mapInArrow(_find, "key long, doc_id long, at int"), "suffixes")
    # Stored, so that Spark can split a frequent core over several tasks of the join.
    shared = stored(found.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                             (F.count("*") > 2).alias("several"))
                    .where("low < high").select("key", "several"), "shared-cores")
    wanted = found.join(shared, "key").groupBy("doc_id").agg(
        F.collect_set("at").alias("at"), F.collect_set(F.when(F.col("several"), F.col("at"))).alias("crowded"))
    cut_out = stored(texts.join(wanted, "doc_id").mapInArrow(_cut_out, CUT_OUT), "shared-suffixes")
    suffixes = cut_out.select("key", "right", "left", "doc_id", "at")
    order = ["key", "right", "doc_id", "at"]
    compared = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInArrow(_compare, COMPARED), "suffix-matches")
    # At most four suffixes of each partition.
    ends = (compared.where("key is not null").select("key", "right", "left", "doc_id", "at")
            .coalesce(1).sortWithinPartitions(*order).mapInArrow(_compare, COMPARED))
    spans = compared.unionByName(ends).where("span_doc is not null").select(
        F.col("span_doc").alias("doc_id"), "first", "last", "repeated").unionByName(_shared_runs(cut_out))
    own = Window.partitionBy("doc_id", "repeated").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(0)))
            .withColumn("run", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "repeated", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("doc_id", "first", "last", "repeated"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that documents share, over the whole ``documents`` table."""
    return shared_passages(table(spark, folder, "documents"))


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, last = [], 0
    for first, end in sorted(spans):
        kept.append(text[last:max(last, starts[first])])
        last = max(last, starts[end])
    return b"".join([*kept, text[last:]])


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, with long passages left only in the document of smallest id that has them.

    ``n_chars`` follows the text.  A document of which nothing is left goes.
    Rows that give several texts for one doc_id stay as they are.
    """
    digest = F.xxhash64("text")
    unclear = (docs.where("text is not null").groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
               .where("low < high").select("doc_id"))
    gone = (shared_passages(docs).where("repeated").join(unclear, "doc_id", "left_anti").groupBy("doc_id")
            .agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
            .withColumnRenamed("doc_id", "_doc"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("_spans")):
                if spans.is_valid and text.is_valid:
                    cut = without_words(text.as_py().encode(), [(s["first"], s["last"]) for s in spans.as_py()])
                    texts.append(cut.decode())
                else:
                    texts.append(text.as_py())
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    joined = docs.join(gone, docs["doc_id"] == gone["_doc"], "left").drop("_doc")
    cut = joined.mapInArrow(work, joined.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.where("_spans is null or text is null or trim(text) <> ''").select(*docs.columns)
