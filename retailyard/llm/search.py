"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, block by block.  Instead of
sorting scores, each round counts them in bins and finds the bin that holds the
query's k-th best score; the next round cuts that bin into finer ones, until it
is a single value.  A last pass keeps the scores above that value and as many
ties as there is room for, by smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailyard.llm.tables import stored, table

BINS = 1024
QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 8_000
#: Whole numbers up to this size are exact as doubles, which multiply much faster.
EXACT = 2**53


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x).

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.  Of rows that share an id, the smallest vector
    counts.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return (rows.where(F.col("vec_id").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _scores(queries: pd.DataFrame, candidates: pd.DataFrame, bound: int) -> np.ndarray:
    """Inner products, shorter vectors filled up with zeros; a vector with itself gets the lowest number."""
    size = max(map(len, [*queries["vector"], *candidates["vector"]]))
    kind = np.float64 if bound < EXACT else np.int64

    def matrix(vectors: pd.Series) -> np.ndarray:
        out = np.zeros((len(vectors), size), kind)
        for row, v in zip(out, vectors):
            row[:len(v)] = v
        return out

    scores = (matrix(queries["vector"]) @ matrix(candidates["vector"]).T).astype(np.int64)
    scores[queries["vec_id"].to_numpy()[:, None] == candidates["vec_id"].to_numpy()] = np.iinfo(np.int64).min
    return scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    Both tables have one row for each ``vec_id`` with a ``vector`` of whole
    numbers; a query is never its own candidate.  Ties go to the smaller id.
    Fewer candidates give fewer rows.  Scores must fit 64 bits.
    """
    longest = F.max(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    sizes = [t.agg(F.count("*"), F.coalesce(longest, F.lit(0.0))).first() for t in (queries, candidates)]
    bound = int(max(s[1] for s in sizes)) + 1
    blocks = [-(-n // most) or 1 for (n, _), most in zip(sizes, (QUERY_BLOCK, CANDIDATE_BLOCK))]

    def dealt(rows: DataFrame, own: int) -> DataFrame:
        """Each row once for every block of the other side."""
        names = ("query_block", "candidate_block")
        rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])
        return rows.withColumn(names[own], F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own]))).withColumn(
            names[1 - own], F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)).cast("array<bigint>")))

    def scored(state: DataFrame, work: Callable, schema: str) -> DataFrame:
        pair = ("query_block", "candidate_block")
        return (dealt(queries.join(state, "vec_id"), 0).groupBy(*pair)
                .cogroup(dealt(candidates, 1).groupBy(*pair)).applyInPandas(work, schema))

    width = BINS
    while width <= 2 * bound:
        width *= BINS
    state = queries.select("vec_id", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    while width > 1:
        width //= BINS

        def count(left: pd.DataFrame, right: pd.DataFrame, *, width: int = width) -> pd.DataFrame:
            """Per query the fullest top bins; those below a block's own k-th best score can't matter."""
            out = []
            if len(left) and len(right):
                for query, low, need, row in zip(left["vec_id"], left["low"], left["need"],
                                                 _scores(left, right, bound)):
                    row = row[(row >= low) & (row < low + width * BINS)]
                    if len(row) > need:
                        row = -np.partition(-row, need - 1)[:need]
                    bins, n = np.unique((row - low) // width, return_counts=True)
                    out += [(query, b, c) for b, c in zip(bins.tolist(), n.tolist())]
            return pd.DataFrame(out, columns=["vec_id", "bin", "n"])

        best_first = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        counted = (scored(state, count, "vec_id long, bin long, n long").groupBy("vec_id", "bin")
                   .agg(F.sum("n").alias("n")).withColumn("above", F.sum("n").over(best_first) - F.col("n")))
        # The lowest bin that still begins above the k-th score holds it, or is the last there is.
        chosen = (counted.join(state, "vec_id").where("above < need").groupBy("vec_id")
                  .agg(F.min(F.struct("bin", "low", "need", "above")).alias("s")))
        state = stored(chosen.select(
            "vec_id", (F.col("s.low") + F.col("s.bin") * width).alias("low"),
            (F.col("s.need") - F.col("s.above")).alias("need")), "search-state")

    def keep(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            right = right.sort_values("vec_id", ignore_index=True)
            ids = right["vec_id"].to_numpy()
            for query, low, need, row in zip(left["vec_id"], left["low"], left["need"], _scores(left, right, bound)):
                for i in (*np.flatnonzero(row > low), *np.flatnonzero(row == low)[:need]):
                    out.append((query, ids[i], row[i]))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored(state, keep, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = stored(whole_vectors(table(spark, folder, "embeddings")), "vectors")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
