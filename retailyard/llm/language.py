"""Language identification by words first, character n-grams second.

A word that the model knows scores by its log frequency in each language.  An
unseen word falls back to its longest character n-grams that the model knows,
from four letters down to one.  The language with the highest mean score over
all words of the text wins.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.tables import stored, table

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
#: Texts of each language that the model learns from; what it holds is bounded by them.
TRAINING_TEXTS = 1_000
CACHED_WORDS = 100_000
UNKNOWN = "und"
LEAST_SCORE = 0.3


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word, its ends marked by blanks if ``size`` is over one."""
    padded = f" {word} " if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


class Model:
    """Log frequencies per language of words and of n-grams of each size."""

    def __init__(self, counts: Iterable[tuple[str, str, int, int]]):
        """``counts``: language, word or n-gram, size (0 for words) and number."""
        columns = [*zip(*counts)] or [(), (), (), ()]
        self.languages, place = np.unique(np.array(columns[0], object), return_inverse=True)
        self.languages = self.languages.tolist()
        sizes, numbers = np.array(columns[2], int), np.array(columns[3], float)
        #: For each size, the row of every word or n-gram in its scores.
        self.tables: dict[int, tuple[dict[str, int], np.ndarray]] = {}
        for size in np.unique(sizes).tolist():
            chosen = np.flatnonzero(sizes == size)
            rows: dict[str, int] = {}
            row = [rows.setdefault(columns[1][i], len(rows)) for i in chosen.tolist()]
            seen = np.full((len(rows), len(self.languages)), 0.5)
            np.add.at(seen, (row, place[chosen]), numbers[chosen])
            self.tables[size] = rows, np.log(seen / seen.sum(axis=0)).astype(np.float32)

    def score(self, word: str) -> np.ndarray:
        """Evidence for each language."""
        for size in (0, *range(LONGEST_GRAM, 0, -1)):
            rows, scores = self.tables.get(size, ({}, None))
            if hits := [rows[g] for g in (grams(word, size) if size else [word]) if g in rows]:
                return scores[hits].mean(axis=0) if len(hits) > 1 else scores[hits[0]]
        return np.zeros(len(self.languages), np.float32)


class Scores(dict):
    """Row number of each word's scores in ``rows``, worked out when first asked for."""

    def __init__(self, model: Model):
        self.model, self.rows = model, []

    def __missing__(self, word: str) -> int:
        self[word] = len(self.rows)
        self.rows.append(self.model.score(word))
        return self[word]


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Learn from ``text`` and ``lang``; rows in which either is null teach nothing.

    The model is fitted on about ``texts`` texts of each language, chosen by a
    hash of the text, and keeps all their words and n-grams.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    share = {r["lang"]: min(1.0, texts / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return Model([])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000 < F.element_at(
        F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = defaultdict(Counter)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words[lang].update(WORD.findall(text.lower()))
            rows = [(lang, w, n) for lang, c in words.items() for w, n in c.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [(), (), ()],
                                                (pa.string(), pa.string(), pa.int64()))], ["lang", "gram", "n"])

    words = (labelled.where(chosen).mapInArrow(count, "lang string, gram string, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.lit(0).alias("size")))
    words = stored(words, "language-words")
    pieces = F.expr("concat(" + ", ".join(
        f"transform(filter(sequence(0, length({padded})), i -> i between 1 and length({padded}) - {size - 1}), "
        f"i -> struct(substring({padded}, i, {size}) as gram, {size} as size))"
        for size in range(1, LONGEST_GRAM + 1)
        for padded in ["concat(' ', gram, ' ')" if size > 1 else "gram"]) + ")")
    parts = (words.select("lang", "n", F.explode(pieces).alias("p")).groupBy("lang", "p.gram", "p.size")
             .agg(F.sum("n").alias("n")))
    known = words.unionByName(parts).select("lang", "gram", "size", "n").toArrow()
    return Model(zip(*(c.to_pylist() for c in known.columns)))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text.

    ``score`` is the language's share of the evidence of an average word.  A
    text that is null or has no letter gets ``und`` and 0, as does every text
    if the model has learned nothing.  Ties go to the first language in
    alphabetical order.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = Scores(model)
        for batch in batches:
            if len(scores) > CACHED_WORDS:
                scores = Scores(model)
            texts = []
            for text in batch.column("text"):
                words = WORD.findall(text.as_py().lower()) if text.is_valid and model.languages else ()
                # Signs such as fractions are found as words too, but are no letters.
                texts.append(np.fromiter(map(scores.__getitem__, words), np.int32, len(words))
                             if any(map(str.isalpha, chain.from_iterable(words))) else None)
            rows = np.array(scores.rows)
            found = []
            for places in texts:
                if places is None:
                    found.append((UNKNOWN, 0.0))
                    continue
                mean = rows[places].mean(axis=0)
                best = int(mean.argmax())
                found.append((model.languages[best], float(1 / np.exp(mean - mean[best]).sum())))
            langs, values = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()),
                                              pa.array(values, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = table(spark, folder, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language can be told; the others go.

    A document goes if it has no letters or if its best language has less than
    ``LEAST_SCORE`` of the evidence.  Rows without a doc_id stay.
    """
    found = identify(docs, train(docs.where(~held_out())))
    lost = (found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SCORE))
            .select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(lost, docs["doc_id"] == lost["_gone"], "left_anti")
