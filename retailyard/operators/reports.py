"""Operational reports over branch rows and the warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailyard.functions.columns import fits_decimal, iso_week_key, line_amount, ts
from retailyard.model import TABLES
from retailyard.operators.current import Keep
from retailyard.operators.warehouse import first_per_uid


def held_back_lines(lines: DataFrame, sales: DataFrame, customers: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Lines a load cannot use yet, with the first missing parent.

    Reason 'sale' when the branch has no sale with the line's sale_id, else
    'customer' when that sale's customer is missing, else 'product'.  Sales
    are checked against customers first, so the hot walk-in customer is joined
    once per sale instead of once per line.
    """
    cust = customers.select("branch_key", F.col("id").alias("customer_id"),
                            F.lit(True).alias("_customer"))
    sale_state = (sales.select("branch_key", F.col("id").alias("sale_id"), "customer_id", "sale_date")
                  .join(cust, ["branch_key", "customer_id"], "left")
                  .select("branch_key", "sale_id", "sale_date", F.lit(True).alias("_sale"),
                          F.coalesce("_customer", F.lit(False)).alias("_customer")))
    prod = products.select("branch_key", F.col("id").alias("product_id"),
                           F.lit(True).alias("_product"))
    x = (lines.select("branch_key", "id", "sale_id", "product_id", "sale_item_uid", "modified_date")
         .join(sale_state, ["branch_key", "sale_id"], "left")
         .join(prod, ["branch_key", "product_id"], "left"))
    reason = (F.when(F.col("_sale").isNull(), "sale")
              .when(~F.col("_customer"), "customer")
              .when(F.col("_product").isNull(), "product"))
    return (x.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("branch_key", "id", "sale_item_uid", "reason", "sale_date", "modified_date"))


def uid_conflicts(current: dict[str, DataFrame]) -> DataFrame:
    """(table_name, uid, branches, winner_branch, row_count) for uids held by
    current rows of two or more branches; the lowest branch's row is loaded."""
    frames = []
    for t, df in current.items():
        uid = TABLES[t].uid
        g = (df.where(F.col(uid).isNotNull()).groupBy(uid)
             .agg(F.sort_array(F.collect_set(F.col("branch_key").cast("int"))).alias("branches"),
                  F.count(F.lit(1)).alias("row_count"))
             .where(F.size("branches") >= 2))
        frames.append(g.select(F.lit(t).alias("table_name"), F.col(uid).alias("uid"), "branches",
                               F.col("branches")[0].alias("winner_branch"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def empty_sales(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Sale headers with no line: no fact represents them and a restore loses them."""
    has_lines = lines.select("branch_key", F.col("sale_id").alias("id"))
    return (sales.join(has_lines, ["branch_key", "id"], "left_anti")
            .select("branch_key", "id", "sale_uid", "sale_date", "in_total"))


def lines_with_sales(lines: DataFrame, sales: DataFrame) -> DataFrame:
    s = sales.select("branch_key", F.col("id").alias("sale_id"), "sale_date",
                     F.col("modified_date").alias("sale_modified"))
    return lines.join(s, ["branch_key", "sale_id"])


def weeks_to_refresh(lines: DataFrame, sales: DataFrame, mark: str | datetime) -> DataFrame:
    """(branch_key, week_key, changed_lines): mart weeks touched by lines or
    sales changed at or after ``mark``; a late row counts in its sale's week."""
    x = lines_with_sales(lines, sales)
    changed = (F.col("modified_date") >= ts(mark)) | (F.col("sale_modified") >= ts(mark))
    return (x.where(changed).withColumn("week_key", iso_week_key("sale_date"))
            .groupBy("branch_key", "week_key").agg(F.count(F.lit(1)).alias("changed_lines")))


def weekly_discounts(lines: DataFrame, sales: DataFrame, stored_products: DataFrame) -> DataFrame:
    """List revenue, paid revenue and discounts per branch and ISO week of the sale.

    A line's list price is that of the latest stored product version not after
    the sale; sales before the first version take its price.  Versions without
    a usable price don't count.  Markups never offset discounts.
    """
    versions = (stored_products.where((F.col("price") >= 0) & fits_decimal("price", 12))
                .groupBy("branch_key", F.col("id").alias("product_id"), "modified_date")
                .agg(F.max("price").alias("list_price")))
    order = Window.partitionBy("branch_key", "product_id").orderBy("modified_date")
    prices = versions.select(
        "branch_key", "product_id", "list_price",
        F.when(F.row_number().over(order) > 1, F.col("modified_date")).alias("since"),
        F.lead("modified_date").over(order).alias("until"))
    sold = lines_with_sales(lines, sales)
    in_force = ((F.col("since").isNull() | (F.col("sale_date") >= F.col("since")))
                & (F.col("until").isNull() | (F.col("sale_date") < F.col("until"))))
    off = F.col("list_price") - F.col("unit_price")
    amount = F.col("quantity").cast("decimal(10,0)")
    return (sold.join(prices, ["branch_key", "product_id"]).where(in_force)
            .groupBy("branch_key", iso_week_key("sale_date").alias("week_key")).agg(
                F.count("*").alias("line_count"),
                F.sum(amount * F.col("list_price")).cast("decimal(28,2)").alias("list_revenue"),
                F.sum(line_amount()).cast("decimal(18,2)").alias("paid_revenue"),
                F.count(F.when(off > 0, True)).alias("discounted_lines"),
                F.sum(amount * F.greatest(off, F.lit(0))).cast("decimal(28,2)").alias("discount_total")))


def late_arrivals(sales: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """(branch_key, week_key, sales, late_sales, max_lag_days) per sale week.

    A sale arrives with the earliest stored version of its (branch_key, id);
    the lag is arrival minus sale date, late beyond one day.
    """
    arrival = stored_sales.groupBy("branch_key", "id").agg(F.min("modified_date").alias("arrival"))
    lag = (F.unix_micros("arrival") - F.unix_micros("sale_date")).cast("double") / 1e6
    x = (sales.select("branch_key", "id", "sale_date").join(arrival, ["branch_key", "id"])
         .withColumn("lag", lag).withColumn("week_key", iso_week_key("sale_date")))
    return x.groupBy("branch_key", "week_key").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(F.col("lag") > 86400, True)).alias("late_sales"),
        (F.max("lag") / 86400).alias("max_lag_days"))


#: Accuracy of the quantile sketch: the share of lines that it catches is within 0.02 percentage points.
QUANTILE_SIZE = 32_768


def refresh_horizon(lines: DataFrame, sales: DataFrame, stored_lines: DataFrame, stored_sales: DataFrame,
                    share: float = 0.999) -> DataFrame:
    """Per branch, the number of late lines and how many days back one must look to catch ``share`` of them.

    A line has arrived once both it and its sale are stored, and is late if
    that takes over a day from the sale.  The lags of a branch are summarised in
    a sketch of a fixed size; up to some ten thousand late lines it is exact.
    """
    arrival = F.min("modified_date").alias
    line_arrival = stored_lines.groupBy("branch_key", "id").agg(arrival("line_arrival"))
    sale_arrival = stored_sales.groupBy("branch_key", "id").agg(arrival("sale_arrival"))
    sold = (sales.select("branch_key", "id", "sale_date").join(sale_arrival, ["branch_key", "id"])
            .withColumnRenamed("id", "sale_id"))
    lag = (F.unix_micros(F.greatest("line_arrival", "sale_arrival")) - F.unix_micros("sale_date")) / 86400e6
    late = (lines.select("branch_key", "id", "sale_id").join(line_arrival, ["branch_key", "id"])
            .join(sold, ["branch_key", "sale_id"]).select("branch_key", lag.alias("lag")).where("lag > 1"))
    return late.groupBy("branch_key").agg(
        F.count("*").alias("late_lines"),
        F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double("lag", QUANTILE_SIZE), F.lit(share)).alias("horizon_days"))


#: Uid column of each warehouse table, and the branch table and column that it comes from.
SOURCES = {"dim_customer": ("customer_uid", "branch_customer"), "dim_category": ("category_uid", "branch_category"),
           "dim_product": ("product_uid", "branch_product"), "dim_sale": ("sale_uid", "branch_sale"),
           "dim_product_category": ("source_uid", "branch_product_category"),
           "fact_sales": ("sale_item_uid", "branch_sale_item")}


def deleted_at_source(warehouse: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Warehouse rows whose uid no stored branch row carries any more.

    Facts come with their branch, ISO week and revenue, which reports still count.
    """
    frames = []
    for name, (uid, source) in SOURCES.items():
        left = stored[source].select(F.col(TABLES[source].uid).alias(uid))
        fact = name == "fact_sales"
        frames.append(warehouse[name].join(left, uid, "left_anti").select(
            F.lit(name).alias("table_name"), F.col(uid).alias("uid"),
            (F.col("branch_key") if fact else F.lit(None)).cast("int").alias("branch_key"),
            (iso_week_key("sale_date") if fact else F.lit(None)).cast("int").alias("week_key"),
            (F.col("line_total") if fact else F.lit(None)).cast("decimal(14,2)").alias("revenue")))
    return reduce(DataFrame.unionByName, frames)


def baskets(facts: DataFrame) -> DataFrame:
    """The different products of every sale, as a sorted list."""
    return facts.groupBy("sale_uid").agg(F.sort_array(F.collect_set("product_key")).alias("products"))


def bought_together(sold: DataFrame, dim_product: DataFrame) -> DataFrame:
    """How often two products are in one sale, for all pairs that ever are, and their lift.

    ``sold`` holds the :func:`baskets`.  A lift over 1 means that the two are
    bought together more often than their own sales explain.
    """
    sales = sold.count()
    single = (sold.select(F.explode("products").alias("product_key")).groupBy("product_key").agg(F.count("*").alias("sales"))
              .join(dim_product.select("product_key", "product_uid"), "product_key")
              .select("product_key", F.struct("product_uid", "sales").alias("product")))
    pairs = (sold.select("products", F.posexplode("products").alias("at", "one"))
             .select("one", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("other"))
             .groupBy("one", "other").agg(F.count("*").alias("sales_together")))
    both = (pairs.join(single.toDF("one", "p"), "one").join(single.toDF("other", "q"), "other")
            .select("sales_together", F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")))
    return both.select(
        F.col("a.product_uid").alias("product_uid_a"), F.col("b.product_uid").alias("product_uid_b"), "sales_together",
        F.col("a.sales").alias("sales_a"), F.col("b.sales").alias("sales_b"),
        (F.col("sales_together").cast("double") * sales / (F.col("a.sales").cast("double") * F.col("b.sales"))).alias("lift"))


def sale_totals(sales: DataFrame, lines: DataFrame, as_of: str | datetime) -> DataFrame:
    """Sale headers with ``in_total`` refreshed to the sum of their lines.

    Lines are summed per sale before the join (map-side partial sums).  Every
    header with lines is rewritten and restamped, even if its total did not
    change; a header without lines keeps its total and stamp.  A total beyond
    NUMERIC(12,2) fails the job.
    """
    sums = (lines.groupBy("branch_key", F.col("sale_id").alias("id"))
            .agg(F.sum(line_amount()).alias("_sum")))
    x = sales.join(sums, ["branch_key", "id"], "left")
    has = F.col("_sum").isNotNull()
    return x.select(
        "branch_key", "id", "sale_uid",
        F.when(has, F.col("_sum")).otherwise(F.col("in_total")).cast("decimal(12,2)").alias("in_total"),
        F.when(has, ts(as_of)).otherwise(F.col("modified_date")).alias("modified_date"))


def branch_week_revenue(lines: DataFrame, sales: DataFrame, keep: Keep | None = None) -> DataFrame:
    """Revenue of valid branch lines per branch and ISO week of the sale; a uid
    carried by several branches counts only in the lowest one.  With ``keep``,
    only lines that share their uid are shuffled to find it."""
    first = first_per_uid(lines.select("branch_key", "id", "sale_id", "quantity", "unit_price", "sale_item_uid"),
                          "sale_item_uid", keep).drop("id", "sale_item_uid")
    x = lines_with_sales(first, sales).withColumn("week_key", iso_week_key("sale_date"))
    return x.groupBy(F.col("branch_key").cast("int").alias("branch_key"), "week_key").agg(
        F.sum(line_amount()).cast("decimal(18,2)").alias("branch_revenue"))


def revenue_reconciliation(branch_rev: DataFrame, facts: DataFrame, mart: DataFrame) -> DataFrame:
    """Revenue per branch and week from branch lines, warehouse facts and the mart."""
    fact_rev = (facts.withColumn("week_key", iso_week_key("sale_date"))
                .groupBy("branch_key", "week_key")
                .agg(F.sum("line_total").cast("decimal(18,2)").alias("fact_revenue")))
    mart_rev = (mart.groupBy("branch_key", "week_key")
                .agg(F.sum("total_revenue").cast("decimal(18,2)").alias("mart_revenue")))
    zero = F.lit(0).cast("decimal(18,2)")
    x = (branch_rev.join(fact_rev, ["branch_key", "week_key"], "full")
         .join(mart_rev, ["branch_key", "week_key"], "full")
         .select("branch_key", "week_key",
                 F.coalesce("branch_revenue", zero).alias("branch_revenue"),
                 F.coalesce("fact_revenue", zero).alias("fact_revenue"),
                 F.coalesce("mart_revenue", zero).alias("mart_revenue")))
    nonzero = (F.col("branch_revenue") != 0) | (F.col("fact_revenue") != 0) | (F.col("mart_revenue") != 0)
    return x.where(nonzero).withColumn(
        "agrees", (F.col("branch_revenue") == F.col("fact_revenue"))
        & (F.col("fact_revenue") == F.col("mart_revenue")))


STAT_TABLES = ("dim_customer", "dim_product", "dim_category", "dim_sale", "fact_sales")


def table_counts(spark: SparkSession, tables: dict[str, DataFrame | None],
                 names: tuple[str, ...] = STAT_TABLES) -> DataFrame:
    """(table_name, row_count) per table; a missing table (None) counts 0."""
    frames = []
    for name in names:
        df = tables.get(name)
        if df is None:
            frames.append(spark.createDataFrame([(name, 0)], "table_name string, row_count bigint"))
        else:
            frames.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
