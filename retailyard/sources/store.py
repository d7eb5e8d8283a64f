"""Parquet table store: append-only sinks, insert-ignore, numbered inserts and
versioned snapshots.

Parquet has no UPDATE or DELETE, which suits the append-only warehouse:
every write here either appends new files or writes a new snapshot version;
nothing rewrites files in place.  A job's files become visible only when the
job commits, so an append is all or nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailyard.operators.keys import assign_keys, max_key


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def observed_count(obs: Observation, fallback: Callable[[], int]) -> int:
    """The row count an :class:`Observation` recorded, or ``fallback()`` when
    the plan never ran the observed node (AQE can prune a branch it proves
    empty, and then no metric arrives)."""
    try:
        value = obs.get.get("rows")
    except Exception:
        value = None
    return int(value) if value is not None else int(fallback())


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (),
           sort_within: Sequence[str] = (), finish: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Append ``df`` to the table at ``path`` and return the number of rows written.

    Rows already stored are never altered or removed.  The count is observed
    during the write itself, so the batch is computed once.  With
    ``partition_by`` the data is first clustered by the partition columns so
    each task writes few, large files; ``finish`` completes the rows after that,
    so that columns it adds are not shuffled.
    """
    obs = Observation(f"append_{uuid.uuid4().hex}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer_df = out
    if partition_by:
        # Cluster rows by partition value; AQE splits a value holding a large
        # share of the rows over several tasks instead of one.
        writer_df = out.hint("rebalance", *partition_by)
    if sort_within:
        writer_df = writer_df.sortWithinPartitions(*sort_within)
    if finish is not None:
        writer_df = finish(writer_df)
    writer = writer_df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return observed_count(obs, df.count)


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new snapshot version under ``path`` and return its folder.

    Each version is its own folder ``v=<n>``, committed as one job; readers
    take the newest committed one (see :func:`latest_version`), so they see
    either the old or the new snapshot, never a mix.  One writer at a time.
    """
    current = latest_version_number(df.sparkSession, path)
    target = f"{path}/v={(current or 0) + 1}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_version_number(spark: SparkSession, path: str) -> int | None:
    """Newest committed version under ``path``.

    Read from the table's file index (committed files only), so no Spark job
    runs.  A committed version always holds at least one file, because an
    empty DataFrame is written as one schema-only file.
    """
    versions = read_table(spark, path)
    if versions is None:
        return None
    found = [int(m.group(1)) for f in versions.inputFiles()
             if (m := re.search(r"/v=(\d+)/", f))]
    return max(found) if found else None


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed snapshot version under ``path``, or None."""
    n = latest_version_number(spark, path)
    return None if n is None else spark.read.parquet(f"{path}/v={n}")


def insert_ignore(target: DataFrame | None, batch: DataFrame,
                  unique_keys: Sequence[Sequence[str]],
                  order_by: Sequence[str]) -> DataFrame:
    """Batch rows that clash with neither the target nor each other on any unique key.

    Keys are applied in the given order: rows whose key value the target
    holds are dropped, then of the batch rows sharing a value only the first
    by ``order_by`` stays.  Null key values never clash.  A missing target
    (None) clashes with nothing.
    """
    from retailyard.operators.current import keep_first

    rows = batch
    for key in unique_keys:
        key = list(key)
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        if target is not None:
            known = target.select(*key).where(not_null)
            rows = rows.join(known, key, "left_anti")
        keyed, unkeyed = rows.where(not_null), rows.where(~not_null)
        rows = keep_first(keyed, key, order_by).unionByName(unkeyed)
    return rows


def insert_returning(rows: DataFrame, uid: str, id_column: str = "new_id",
                     existing: DataFrame | None = None) -> DataFrame:
    """Number inserted rows after the table's current ids and return (uid, new id).

    Children re-point to their parent with one join on the uid instead of a
    round trip per row.
    """
    start = max_key(existing, id_column) if existing is not None else 0
    return assign_keys(rows.select(uid).distinct(), id_column, [uid], start=start)
