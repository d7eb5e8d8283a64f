"""Warehouse loaders: pure functions from staged branch rows to rows to append.

Each loader takes the valid current branch rows, the registry and what the
warehouse already holds, and returns **only the rows to append**.  Known uids
are skipped with an anti-join, so a load can be repeated, or resumed after a
stop, without duplicates; existing rows and keys are never changed.

Identity rules: a uid is the only key that crosses branches.  When several
branches carry one uid, the row of the lowest ``branch_key`` (then lowest
local ``id``) is loaded and the others are ignored; equal names or skus under
different uids are never merged.  Joins on a branch-local id always include
``branch_key``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailyard.functions.columns import (
    audit_columns, date_key, full_uids, iso_weekday, line_total, month_key, padded_name, short_uids, ts)
from retailyard.operators.current import Keep, keep_first, looked_up, set_apart
from retailyard.operators.keys import assign_keys, max_key
from retailyard.sources.extracts import tag_source

WINNER_ORDER = ("branch_key", "id")


def new_rows(src: DataFrame, target: DataFrame | None, key: str | Sequence[str]) -> DataFrame:
    """Source rows whose key the target does not hold yet.

    Only the key columns of the target are read (column pruning), and the
    anti-join is planned by AQE: broadcast while the target is small,
    sort-merge with skew splitting beyond that.
    """
    if target is None:
        return src
    keys = [key] if isinstance(key, str) else list(key)
    return src.join(target.select(*keys), keys, "left_anti")


def first_per_uid(rows: DataFrame, uid: str, keep: Keep | None = None) -> DataFrame:
    """One row per uid: lowest branch_key, then lowest id.

    With ``keep``, only rows that share their uid are shuffled; rows without a uid all stay.
    """
    alone, shared = (None, rows) if keep is None else set_apart(rows, [F.col(uid)], keep, f"repeated-{uid}")
    if shared is None:
        return alone
    first = keep_first(shared, [uid], WINNER_ORDER)
    return first if alone is None else alone.unionByName(first)


def _dimension(rows: DataFrame, registry: DataFrame, existing: DataFrame | None,
               uid: str, key: str, columns: Sequence[str], as_of: str | datetime,
               validity: bool) -> DataFrame:
    tagged = tag_source(rows.select("branch_key", "id", uid, *columns), registry)
    fresh = new_rows(first_per_uid(tagged, uid), existing, uid)
    keyed = assign_keys(fresh, key, [uid], start=max_key(existing, key))
    audit = audit_columns(as_of, validity)
    return keyed.withColumns(audit).select(key, uid, *columns, "source_system", *audit)


def load_dim_customer(customers: DataFrame, registry: DataFrame, existing: DataFrame | None,
                      as_of: str | datetime) -> DataFrame:
    """New customer dimension rows: uid, name as given, source system, validity."""
    return _dimension(customers, registry, existing, "customer_uid", "customer_key",
                      ["customer_name"], as_of, True)


def load_dim_category(categories: DataFrame, registry: DataFrame, existing: DataFrame | None,
                      as_of: str | datetime) -> DataFrame:
    """New category dimension rows; the same name under two uids stays two rows."""
    return _dimension(categories, registry, existing, "category_uid", "category_key",
                      ["category_name"], as_of, True)


def load_dim_product(products: DataFrame, registry: DataFrame, existing: DataFrame | None,
                     as_of: str | datetime) -> DataFrame:
    """New product dimension rows with name and sku; the list price is not kept."""
    return _dimension(products, registry, existing, "product_uid", "product_key",
                      ["product_name", "sku"], as_of, True)


def load_dim_sale(sales: DataFrame, registry: DataFrame, existing: DataFrame | None,
                  keep: Keep | None = None) -> DataFrame:
    """One new row per sale uid, with or without lines, numbered ``SALE-<local id>``.

    The number repeats across branches, so it is a label, never a join key.
    """
    tagged = tag_source(sales.select("branch_key", "id", "sale_uid"), registry)
    fresh = new_rows(first_per_uid(tagged, "sale_uid", keep), existing, "sale_uid")
    keyed = assign_keys(fresh, "sale_key", ["sale_uid"], start=max_key(existing, "sale_key"), uids=["sale_uid"])
    return keyed.select("sale_key", "sale_uid",
                        F.concat(F.lit("SALE-"), F.col("id").cast("string")).alias("sale_number"),
                        "source_system")


def date_attributes(dates: DataFrame, as_of: str | datetime | None,
                    load_date: Column | None = None) -> DataFrame:
    """Calendar attributes of a ``full_date`` column, as the date dimension declares them.

    ``load_date`` is the load stamp ``as_of``, or a column of ``dates``.
    """
    d = F.col("full_date")
    stamp = load_date if load_date is not None else ts(as_of)
    return dates.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        padded_name(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
        iso_weekday(d).cast("int").alias("weekday"), padded_name(d, "EEEE").alias("weekday_name"),
        iso_weekday(d).isin(6, 7).alias("is_weekend"), stamp.alias("load_date"))


def load_dim_date(sales: DataFrame, existing: DataFrame | None, as_of: str | datetime) -> DataFrame:
    """One new row per UTC day that has a sale; days without a sale stay absent.

    Days are de-duplicated before the attributes are derived, so the distinct
    runs over one narrow column.
    """
    days = (sales.where(F.col("sale_date").isNotNull())
            .select(F.to_date("sale_date").alias("full_date")).distinct()
            .withColumn("date_key", date_key("full_date")))
    fresh = new_rows(days, existing, "date_key").select("full_date")
    return date_attributes(fresh, as_of)


def load_bridge(links: DataFrame, products: DataFrame, categories: DataFrame,
                registry: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                existing: DataFrame | None, as_of: str | datetime) -> DataFrame:
    """New product-to-category links, with branch-local ids turned into warehouse keys.

    Local ids become uids through the same branch's product and category rows,
    and uids become keys through the dimensions.  A link is new when both its
    uid and its (product_key, category_key) pair are unknown; among links
    sharing either, the lowest branch then id wins.  A link whose product or
    category has no dimension row is held back until a later run.
    """
    product_uid = products.select("branch_key", F.col("id").alias("product_id"), "product_uid")
    category_uid = categories.select("branch_key", F.col("id").alias("category_id"), "category_uid")
    unknown = new_rows(links.withColumnRenamed("uid_product_category", "source_uid"), existing, "source_uid")
    resolved = (tag_source(unknown.select("branch_key", "id", "product_id", "category_id", "source_uid"), registry)
                .join(product_uid, ["branch_key", "product_id"])
                .join(category_uid, ["branch_key", "category_id"])
                .join(dim_product.select("product_uid", "product_key"), "product_uid")
                .join(dim_category.select("category_uid", "category_key"), "category_uid"))
    fresh = new_rows(resolved, existing, ["product_key", "category_key"])
    fresh = keep_first(fresh, ["source_uid"], WINNER_ORDER)
    fresh = keep_first(fresh, ["product_key", "category_key"], WINNER_ORDER)
    keyed = assign_keys(fresh, "product_category_key", ["source_uid"],
                        start=max_key(existing, "product_category_key"))
    return keyed.select("product_category_key", "product_key", "category_key", "product_uid",
                        "category_uid", "source_uid", ts(as_of).alias("load_date"))


def sale_map(sales: DataFrame, customers: DataFrame, dim_sale: DataFrame,
             dim_customer: DataFrame, keep: Keep | None = None) -> DataFrame:
    """(branch_key, sale_id) -> sale uid, date and the sale's and customer's keys.

    Built once per load so that lines need a single join to reach both keys.
    """
    cust = (customers.select("branch_key", F.col("id").alias("customer_id"), "customer_uid")
            .join(dim_customer.select("customer_uid", "customer_key"), "customer_uid")
            .select("branch_key", "customer_id", "customer_key"))
    return (sales.select("branch_key", F.col("id").alias("sale_id"), "customer_id", "sale_uid",
                         "sale_date")
            .join(looked_up(cust, keep, "customers"), ["branch_key", "customer_id"])
            .join(dim_sale.select("sale_uid", "sale_key"), "sale_uid")
            .select("branch_key", "sale_id", "sale_uid", "sale_date", "sale_key", "customer_key"))


def product_map(products: DataFrame, dim_product: DataFrame) -> DataFrame:
    """(branch_key, product_id) -> product_key."""
    return (products.select("branch_key", F.col("id").alias("product_id"), "product_uid")
            .join(dim_product.select("product_uid", "product_key"), "product_uid")
            .select("branch_key", "product_id", "product_key"))


FACT_COLUMNS = ("sale_item_key", "customer_key", "product_key", "branch_key", "sale_key",
                "sale_date_key", "sale_uid", "sale_item_uid", "quantity", "unit_price",
                "line_total", "sale_date", "source_system", "load_date")


def fact_candidates(lines: DataFrame, registry: DataFrame, existing: DataFrame | None,
                    keep: Keep | None = None) -> DataFrame:
    """Lines that would become new facts: one per uid, not yet in the fact table."""
    tagged = tag_source(lines.select("branch_key", "id", "sale_id", "product_id", "quantity",
                                     "unit_price", "sale_item_uid"), registry)
    return new_rows(first_per_uid(tagged, "sale_item_uid", keep), existing, "sale_item_uid")


def resolve_lines(lines: DataFrame, sales: DataFrame, customers: DataFrame,
                  products: DataFrame, registry: DataFrame, dim_sale: DataFrame,
                  dim_customer: DataFrame, dim_product: DataFrame,
                  existing: DataFrame | None, keep: Keep | None = None) -> DataFrame:
    """New sale lines whose sale, customer and product have dimension rows, with all keys; the rest are held back.

    Uids are in their short form and nothing that follows from other columns is
    there yet; :func:`fact_columns` completes the rows.
    With ``keep``, lines are numbered before they are joined, while they are
    narrow, so they are joined once; the key of a line held back stays unused.
    """
    cand = fact_candidates(lines, registry, existing, keep)
    number = dict(key="sale_item_key", order_by=["sale_item_uid"], start=max_key(existing, "sale_item_key"))
    if keep is not None:
        # Without earlier facts, reading the lines again to count them costs less than storing them.
        store = None if existing is None else lambda ranked: keep("numbered-lines", ranked)[0]
        cand = assign_keys(cand, **number, store=store, uids=["sale_item_uid"])
    facts = (short_uids(cand, "sale_item_uid")
             .join(looked_up(product_map(products, dim_product), keep, "products"), ["branch_key", "product_id"])
             .join(short_uids(sale_map(sales, customers, dim_sale, dim_customer, keep), "sale_uid"),
                   ["branch_key", "sale_id"])
             .drop("id", "sale_id", "product_id").withColumn("sale_month", month_key("sale_date")))
    if keep is not None:
        return facts
    return short_uids(assign_keys(full_uids(facts, "sale_item_uid"), **number), "sale_item_uid")


def fact_columns(resolved: DataFrame, as_of: str | datetime) -> DataFrame:
    """Facts from the rows of :func:`resolve_lines`.

    ``line_total`` is recomputed as quantity times unit price; the stored
    total is ignored.
    """
    return full_uids(resolved, "sale_item_uid", "sale_uid").select(
        "sale_item_key", "customer_key", "product_key", F.col("branch_key").cast("int"),
        "sale_key", date_key("sale_date").alias("sale_date_key"), "sale_uid", "sale_item_uid",
        "quantity", F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        line_total().alias("line_total"), "sale_date", "source_system",
        ts(as_of).alias("load_date"), "sale_month")


def load_fact_sales(lines: DataFrame, sales: DataFrame, customers: DataFrame,
                    products: DataFrame, registry: DataFrame, dim_sale: DataFrame,
                    dim_customer: DataFrame, dim_product: DataFrame,
                    existing: DataFrame | None, as_of: str | datetime,
                    with_month: bool = True, keep: Keep | None = None) -> DataFrame:
    """New fact rows: see :func:`resolve_lines` and :func:`fact_columns`.

    ``sale_month`` (yyyymm) is added for partitioning.
    """
    out = fact_columns(resolve_lines(lines, sales, customers, products, registry, dim_sale, dim_customer,
                                     dim_product, existing, keep), as_of)
    return out if with_month else out.drop("sale_month")


def branch_dimension(registry: DataFrame, existing: DataFrame | None,
                     as_of: str | datetime) -> DataFrame:
    """New rows of the branch dimension: registry rows whose branch_key is unknown.

    A branch that has no data yet is still listed.
    """
    rows = registry.select(F.col("branch_key").cast("int"), "branch_name", "database_name",
                           "city", "region", ts(as_of).alias("load_date"))
    return new_rows(rows, existing, "branch_key")
