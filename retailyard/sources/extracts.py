"""Reading branch extracts.

An extract is one Parquet table per branch table holding every branch's rows
tagged with ``branch_key``.  Reads always use the declared schema rather than
an inferred one, and a branch or change-mark filter is written as a plain
predicate so Catalyst pushes it into the Parquet scan (row-group skipping on
``branch_key`` / ``modified_date``).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.functions.columns import ts
from retailyard.model import EXTRACT_SCHEMAS


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """All stored rows of one extract, with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[table]).parquet(table_path(tables_dir, table))


def read_branch_table(spark: SparkSession, tables_dir: str, table: str,
                      branch_key: int) -> DataFrame:
    """One branch's rows of a table, read in place.

    The equality on ``branch_key`` is pushed into the scan, so other branches'
    row groups are skipped rather than read and dropped.
    """
    return read_extract(spark, tables_dir, table).where(F.col("branch_key") == F.lit(branch_key))


def read_all(spark: SparkSession, tables_dir: str,
             tables: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    names = tables or tuple(EXTRACT_SCHEMAS)
    return {t: read_extract(spark, tables_dir, t) for t in names}


def changed_before(tables: dict[str, DataFrame], mark: str | datetime) -> dict[str, DataFrame]:
    """The stored rows as they stood before ``mark``: rows with a later change
    stamp are left out; tables without a change stamp are kept whole."""
    out = {}
    for name, df in tables.items():
        if "modified_date" in df.columns:
            df = df.where(F.col("modified_date") < ts(mark))
        out[name] = df
    return out


def branch_union(per_branch: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Union one table across branches and tag it with ``source_system``.

    ``per_branch`` maps a branch's database name to its rows of the table (for
    example one JDBC read per branch); the registry decides which sources
    belong to the warehouse and gives their key and name.  One plan covers all
    branches, so Spark scans them in parallel instead of one after another.
    """
    parts = [df for df in per_branch.values()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return tag_source(rows, registry)


def tag_source(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep rows of registered branches and add ``source_system``.

    The registry holds one row per branch; the planner broadcasts it from its
    measured size.
    """
    names = registry.select("branch_key", F.col("branch_name").alias("source_system"))
    return rows.join(names, "branch_key", "inner").select(*rows.columns, "source_system")


def high_water_marks(stored: DataFrame, held_back: DataFrame | None = None) -> DataFrame:
    """Per branch, the latest change stamp seen and the mark to resume from.

    ``held_back`` (branch_key, modified_date) lists rows a load could not use
    yet; the mark never moves past the earliest of them, so they are read
    again next time.
    """
    latest = stored.groupBy("branch_key").agg(F.max("modified_date").alias("latest"))
    if held_back is None:
        return latest.withColumn("mark", F.col("latest"))
    first_held = held_back.groupBy("branch_key").agg(F.min("modified_date").alias("held"))
    return (latest.join(first_held, "branch_key", "left")
            .withColumn("mark", F.least("latest", "held"))
            .drop("held"))


def changed_since(df: DataFrame, marks: dict[int, datetime] | None,
                  lookback_seconds: int) -> DataFrame:
    """Rows changed since each branch's mark, minus an overlap.

    Marks are passed as literals (one disjunct per branch), so the predicate is
    a static filter that Parquet and JDBC sources evaluate at the source.  A
    branch without a mark is read whole.
    """
    if not marks:
        return df
    conds: list[Column] = []
    for branch_key, mark in sorted(marks.items()):
        since = ts(mark) - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS")
        conds.append((F.col("branch_key") == F.lit(branch_key)) & (F.col("modified_date") >= since))
    conds.append(~F.col("branch_key").isin(list(marks)))
    return df.where(reduce(lambda a, b: a | b, conds))


def read_branch_jdbc(spark: SparkSession, url: str, table: str, branch_key: int,
                     properties: dict[str, str], num_partitions: int = 8) -> DataFrame:
    """One table of a live branch database, read over JDBC in parallel.

    The branch's table holds no ``branch_key`` (each branch is its own
    database), so the key is added as a literal and the columns are cast to
    the declared extract schema.  The read is split into ``num_partitions``
    range scans on ``id`` between its current bounds; a filter on
    ``modified_date`` placed on the result is pushed into the branch's SQL,
    so an incremental read touches only changed rows on the branch server.
    """
    name = table.removeprefix("branch_")
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {name}) b",
                             properties=properties).first()      # one row
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    rows = spark.read.jdbc(url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=properties)
    rows = rows.withColumn("branch_key", F.lit(branch_key))
    schema = EXTRACT_SCHEMAS[table]
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
                         if f.name in rows.columns])
