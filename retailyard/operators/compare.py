"""Comparison of two warehouses by what their rows name, not by their surrogate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that name a row of each table in any warehouse.
NAMES = {
    "dim_customer": ["customer_uid"], "dim_category": ["category_name"], "dim_product": ["product_uid"],
    "dim_product_category": ["product_uid", "category_name"], "dim_sale": ["sale_uid"], "dim_date": ["date_key"],
    "fact_sales": ["sale_item_uid"],
}


def named_rows(tables: dict[str, DataFrame], facts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Rows of every table with uids in place of surrogate keys, one for each name.

    With ``facts``, only those and the dimension rows that they lead to.  Left
    out are load and validity times, the source of a row, and the uids of
    categories and bridge rows, of which equal ones are merged.
    """
    dims = dict(tables)
    if facts is not None:
        for table, key, own in (("dim_customer", "customer_key", "customer_key"), ("dim_product", "product_key", "product_key"),
                                ("dim_sale", "sale_key", "sale_key"), ("dim_date", "date_key", "sale_date_key")):
            used = facts.select(F.col(own).alias(key)).distinct()
            dims[table] = tables[table].join(used, key, "left_semi")
        dims["dim_product_category"] = tables["dim_product_category"].join(
            dims["dim_product"].select("product_key"), "product_key", "left_semi")
        dims["dim_category"] = tables["dim_category"].join(
            dims["dim_product_category"].select("category_key").distinct(), "category_key", "left_semi")
    customer = dims["dim_customer"].select("customer_key", "customer_uid")
    product = dims["dim_product"].select("product_key", "product_uid")
    rows = {
        "dim_customer": dims["dim_customer"].select("customer_uid", "customer_name"),
        "dim_category": dims["dim_category"].select("category_name"),
        "dim_product": dims["dim_product"].select("product_uid", "product_name", "sku"),
        "dim_product_category": dims["dim_product_category"].select("product_key", "category_key").join(product, "product_key")
        .join(dims["dim_category"].select("category_key", "category_name"), "category_key").select("product_uid", "category_name"),
        "dim_sale": dims["dim_sale"].select("sale_uid", "sale_number"),
        "dim_date": dims["dim_date"].drop("load_date"),
        "fact_sales": (tables["fact_sales"] if facts is None else facts).select(
            "sale_item_uid", "customer_key", "product_key", "sale_key", "branch_key", "sale_date_key", "sale_uid",
            "quantity", "unit_price", "line_total", "sale_date")
        .join(customer, "customer_key", "left").join(product, "product_key", "left")
        .join(dims["dim_sale"].select("sale_key", F.col("sale_uid").alias("named_sale")), "sale_key", "left")
        .drop("customer_key", "product_key", "sale_key"),
    }
    return {table: df.dropDuplicates(NAMES[table]) for table, df in rows.items()}


def compare(expected: dict[str, DataFrame], actual: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``name`` and ``finding`` of every expected row: ``missing``, ``changed`` or null."""
    frames = []
    for table, names in NAMES.items():
        values = [c for c in expected[table].columns if c not in names]
        rows, found = (df.select(*names, F.struct(F.lit(0).alias("here"), *values).alias(side))
                       for df, side in ((expected[table], "want"), (actual[table], "have")))
        finding = F.when(F.col("have").isNull(), "missing").when(~F.col("want").eqNullSafe(F.col("have")), "changed")
        frames.append(rows.join(found, names, "left").select(
            F.lit(table).alias("table_name"), F.concat_ws(", ", *names).alias("name"), finding.alias("finding")))
    return reduce(DataFrame.unionByName, frames)
