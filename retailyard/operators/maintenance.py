"""Branch-side maintenance: deletes with cascade and restrict rules, schema
conformance, and change stamps.

Parquet tables cannot delete rows in place, so a delete produces the rows
to remove and the remaining rows, which the caller writes as a new branch
snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailyard.functions.columns import fits_decimal, touch

# Children removed with their parent (ON DELETE CASCADE).
CASCADE = {
    "branch_sale": (("branch_sale_item", "sale_id"),),
    "branch_product": (("branch_product_category", "product_id"),),
}
# Children that forbid removing their parent (ON DELETE RESTRICT).
RESTRICT = {
    "branch_category": (("branch_product_category", "category_id"),),
    "branch_customer": (("branch_sale", "customer_id"),),
    "branch_product": (("branch_sale_item", "product_id"),),
}


def blocked_deletes(current: dict[str, DataFrame], requests: dict[str, DataFrame]) -> DataFrame:
    """(table_name, branch_key, id, blocked_by, blocking_rows) for requested
    deletions that dependent rows forbid.  Children that a cascade would remove
    with the parent do not block.

    Children are counted per parent before the join, so a parent with many
    children (the walk-in customer) is reduced on the map side.
    """
    frames = []
    for table, req in requests.items():
        for child, column in RESTRICT.get(table, ()):
            counts = (current[child].groupBy("branch_key", F.col(column).alias("id"))
                      .agg(F.count(F.lit(1)).alias("blocking_rows")))
            frames.append(req.select("branch_key", "id").join(counts, ["branch_key", "id"])
                          .select(F.lit(table).alias("table_name"), "branch_key", "id",
                                  F.lit(child).alias("blocked_by"), "blocking_rows"))
    if not frames:
        raise ValueError("no restricted table among the requests")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class DeleteResult:
    removed: DataFrame                 # (table_name, branch_key, id)
    remaining: dict[str, DataFrame]    # new snapshot of every table


def cascade_delete(current: dict[str, DataFrame], requests: dict[str, DataFrame]) -> DeleteResult:
    """Remove the requested rows and, by cascade, their dependent rows.

    Raises when a restriction blocks a request, so nothing is half-deleted.
    """
    blocked = blocked_deletes(current, requests) if any(t in RESTRICT for t in requests) else None
    if blocked is not None and blocked.limit(1).count():
        raise ValueError("some requested deletions are blocked by dependent rows")
    removed: dict[str, DataFrame] = {}
    for table, req in requests.items():
        keys = req.select("branch_key", "id")
        removed[table] = keys if table not in removed else removed[table].unionByName(keys)
        for child, column in CASCADE.get(table, ()):
            kids = (current[child].join(keys.withColumnRenamed("id", column),
                                        ["branch_key", column], "left_semi")
                    .select("branch_key", "id"))
            removed[child] = kids if child not in removed else removed[child].unionByName(kids)
    remaining = {t: (df.join(removed[t], ["branch_key", "id"], "left_anti") if t in removed else df)
                 for t, df in current.items()}
    report = None
    for t, keys in removed.items():
        part = keys.select(F.lit(t).alias("table_name"), "branch_key", "id")
        report = part if report is None else report.unionByName(part)
    return DeleteResult(report.distinct(), remaining)


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None,
            precision: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Coerce rows to a declared schema: pick and type the declared columns.

    Columns the input lacks are filled with ``defaults``; an explicit null
    stays null.  Undeclared columns (such as a stored generated total) are
    dropped.  Rows whose amounts do not fit ``precision`` are returned
    separately for the quarantine instead of failing the cast.
    """
    defaults = defaults or {}
    precision = precision or {}
    fits = F.lit(True)
    for c, p in precision.items():
        fits = fits & F.coalesce(fits_decimal(F.col(c), p), F.lit(True))
    ok, bad = df.where(fits), df.where(~fits)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return ok.select(*cols), bad


def touch_rows(df: DataFrame, written, as_of: str | datetime) -> DataFrame:
    """Stamp written rows with the write time, overriding the value they carried."""
    return df.withColumn("modified_date", touch(written, as_of))
