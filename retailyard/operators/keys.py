"""Surrogate keys and uids.

A global ``row_number()`` would run in one task and
``monotonically_increasing_id`` changes with partitioning, so keys are
numbered per hash bucket: each bucket is counted, the (bounded) list of bucket
counts is turned into running offsets, and rows are ranked inside their
bucket.  The result is a dense, gap-free run ``start+1 .. start+n`` that
depends only on the rows' ordering columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailyard.functions.columns import full_uids, short_uids, uuid_text

DEFAULT_BUCKETS = 4096


def assign_keys(df: DataFrame, key: str, order_by: Sequence[str], start: int = 0,
                buckets: int = DEFAULT_BUCKETS, leading: str | None = None,
                store: Callable[[DataFrame], DataFrame] | None = None, uids: Sequence[str] = ()) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` into column ``key``.

    ``order_by`` must be unique per row (a uid, or branch and local id); the
    numbering is then the same on every run over the same rows.  Existing keys
    are never touched: pass the current maximum as ``start``.  With
    ``leading`` (a column with few distinct values, such as a run number),
    all rows of a smaller leading value get smaller keys, as if each value
    had been loaded in its own run.

    The rows are evaluated twice, to count and to rank them, unless ``store``
    writes the ranked rows and reads them back.  Columns named in ``uids``
    are shuffled in their short form.
    """
    order_by = list(order_by)
    lead = [leading] if leading else []
    bucket = F.pmod(F.xxhash64(*order_by), F.lit(buckets)).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    parts = [*lead, "_bucket"]
    # At most `buckets` rows per leading value: a proven bound, so
    # broadcasting the offsets is safe.
    rank = F.row_number().over(Window.partitionBy(*parts).orderBy(*order_by))
    moved = full_uids(short_uids(tagged, *uids).repartition(*parts), *uids) if uids else tagged
    ranked = moved.withColumn("_rank", rank)
    if store is not None:
        tagged = ranked = store(ranked)
    sizes = tagged.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(*parts).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    return (ranked.join(F.broadcast(offsets), parts)
            .withColumn(key, (F.lit(start) + F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_offset", "_rank"))


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest key already given, 0 for a missing or empty table."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def with_uid(df: DataFrame, name: str, natural_key: Sequence[str] | None = None,
             namespace: str = "") -> DataFrame:
    """Add a system-wide uid in UUID text form.

    With a natural key the uid is ``md5(namespace:key...)`` laid out as a UUID,
    reproducible anywhere.  Without one it is a random version-4 UUID, which
    must be written once before any other use: evaluating the plan again
    would draw new values.
    """
    if natural_key:
        parts = [F.lit(namespace)] + [F.col(c).cast("string") for c in natural_key]
        return df.withColumn(name, uuid_text(F.md5(F.concat_ws(":", *parts))))
    return df.withColumn(name, F.expr("uuid()"))
