"""Versions of customers and products, with the intervals in which each was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailyard.functions.columns import ts
from retailyard.model import OPEN_VALID_TO, TEXT_LIMIT
from retailyard.operators.warehouse import first_per_uid

#: First amount that decimal(12,2) can't hold.
PRICE_LIMIT = 10**10


def versions(stored: DataFrame, valid: DataFrame, uid: str, values: dict[str, str]) -> DataFrame:
    """Versions of every uid that a load takes from ``valid``, from all ``stored`` rows of its branch row.

    ``values`` maps output columns to stored ones.  Neighbouring rows with equal
    values are one version, which lasts until the next one starts.
    """
    loaded = first_per_uid(valid.select("branch_key", "id", uid), uid).select("branch_key", "id", F.col(uid).alias("uid"))
    rows = stored.select("branch_key", "id", F.col("modified_date").alias("valid_from"),
                         *[F.col(column).alias(name) for name, column in values.items()]).join(loaded, ["branch_key", "id"])
    in_time = Window.partitionBy("uid").orderBy("valid_from", *values)
    now = F.struct(*values)
    until = F.lead("valid_from").over(in_time)
    return (rows.withColumn("same", now.eqNullSafe(F.lag(now).over(in_time))).where("not same")
            .select("uid", *values, "valid_from", F.coalesce(until, ts(OPEN_VALID_TO)).alias("valid_to"),
                    until.isNull().alias("is_current")))


def dimension_history(stored: dict[str, DataFrame], valid: dict[str, DataFrame]) -> DataFrame:
    """Names of customers, and names, article codes and list prices of products, over time.

    Rows that a load would never take are left out: names that are missing or
    too long, and prices that are missing, negative or too large.
    """
    price = F.col("price")
    customers = versions(stored["branch_customer"].where(F.length("customer_name") <= TEXT_LIMIT),
                         valid["branch_customer"], "customer_uid", {"name": "customer_name"})
    products = versions(stored["branch_product"].where((F.length("product_name") <= TEXT_LIMIT) & (price >= 0)
                                                       & (price < PRICE_LIMIT)),
                        valid["branch_product"], "product_uid", {"name": "product_name", "sku": "sku", "price": "price"})
    both = customers.select(F.lit("dim_customer").alias("table_name"), "*").unionByName(
        products.select(F.lit("dim_product").alias("table_name"), "*"), allowMissingColumns=True)
    return both.select("table_name", "uid", "name", "sku", F.col("price").cast("decimal(12,2)").alias("price"),
                       "valid_from", "valid_to", "is_current")
