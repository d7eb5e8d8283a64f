"""Picking current versions and first occurrences.

Both are grouped aggregations rather than window functions: ``max``/``min_by``
combine partially on the map side, so a key repeated millions of times is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Stores rows under a name and returns them with their number.
Keep = Callable[[str, DataFrame], tuple[DataFrame, int]]

#: Longest list of exceptions that is sent to every executor, about 80 MB there.
MOST_EXCEPTIONS = 2_000_000


def set_apart(rows: DataFrame, values: Sequence[Column], keep: Keep, name: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Rows that share none of ``values`` with another row, and all others; None if there are none.

    Where few rows repeat a value, only these need to be grouped or compared.
    They are found by hashes, so nothing else of the rows is shuffled; two
    values of one hash merely put their rows among the others.  Null values
    are never shared.  If very many values repeat, all rows are among the others.
    """
    codes = [F.when(v.isNotNull(), F.xxhash64(F.lit(n), v)) for n, v in enumerate(values)]
    again, found = keep(name, rows.select(F.explode(F.array_compact(F.array(*codes))).alias("_code"))
                        .groupBy("_code").count().where("count > 1").select("_code"))
    if found == 0:
        return rows, None
    if found > MOST_EXCEPTIONS:
        return None, rows
    marked = rows
    for n, code in enumerate(codes):
        listed = again.select(F.col("_code").alias(f"_code{n}"), F.lit(True).alias(f"_again{n}"))
        marked = marked.withColumn(f"_code{n}", code).join(F.broadcast(listed), f"_code{n}", "left")
    shared = reduce(lambda a, b: a | b, [F.col(f"_again{n}").isNotNull() for n in range(len(codes))])
    return marked.where(~shared).select(*rows.columns), marked.where(shared).select(*rows.columns)


def looked_up(rows: DataFrame, keep: Keep | None, name: str) -> DataFrame:
    """Rows to look others up in: stored with ``keep``, and sent to every executor unless there are very many."""
    if keep is None:
        return rows
    found, n = keep(name, rows)
    return F.broadcast(found) if n <= MOST_EXCEPTIONS else found


def current_rows(df: DataFrame, key: Sequence[str] = ("branch_key", "id"),
                 version: str = "modified_date") -> DataFrame:
    """One row per key: the version with the latest change stamp.

    Exact repeats collapse into one.  Ties on the stamp are broken by the
    remaining columns, so the choice never depends on partitioning.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key and c != version]
    latest = df.groupBy(*key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return latest.select(*[F.col(c) if c in key else F.col(f"_v.{c}") for c in df.columns])


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per ``keys``; drop the rest.

    Later repeats are dropped, not summed.  ``order_by`` must make rows of one
    key distinct, so the kept row is the same at any partitioning (unlike
    ``dropDuplicates``, which keeps an arbitrary one).
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*order_by)).alias("_f"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_f.{c}") for c in df.columns])
