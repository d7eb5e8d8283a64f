"""What the weekly reports count, and what they shuffle."""

from decimal import Decimal
from retailyard.operators.reports import branch_week_revenue
from retailyard.plans.stage import writer_to


def facts(spark):
    """Ten sales of two lines each, of products 0 and 1, by customers 0 to 4."""
    return spark.range(20).selectExpr(
        "timestamp'2025-01-01' as sale_date", "1 as branch_key", "id % 2 as product_key", "id div 2 % 5 as customer_key",
        "id div 2 as sale_key", "concat('sale', id div 2) as sale_uid", "1 as quantity", "cast(2 as decimal(14,2)) as line_total")


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_revenue_counts_a_shared_line_in_the_lowest_branch(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "c")], "branch_key long, id long, sale_item_uid string") \
        .selectExpr("*", "1L as sale_id", "3 as quantity", "cast(2 as decimal(18,2)) as unit_price")
    sales = spark.range(1, 3).selectExpr("id as branch_key", "1L as id", "timestamp'2025-01-01' as sale_date", "timestamp'2025-01-01' as modified_date")
    got = branch_week_revenue(lines, sales, writer_to(spark, f"{tmp_path}/lists").keep)
    assert sorted(got.collect()) == [(1, 202501, Decimal(12)), (2, 202501, Decimal(6))]
