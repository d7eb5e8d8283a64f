"""What a full warehouse load of the extracts holds, stated in plain SQL (DuckDB).

Surrogate keys are open (any distinct numbering is valid), so the dimension
statements list every column but the key; tests check the keys separately.
The load stamp is the fixed run time 2026-06-01 00:00:00 UTC.
"""

from __future__ import annotations

from retailyard.operators.quality_sql import VALIDATION_CTES, valid_cte
from retailyard.operators.reports_sql import iso_week

AS_OF = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
OPEN_END = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"

_TABLES = ("branch_customer", "branch_category", "branch_product", "branch_sale",
           "branch_sale_item", "branch_product_category")


def _winners(table: str, uid: str) -> str:
    """Valid rows of registered branches, one per uid: lowest branch, then id."""
    return (f"win_{table} AS (SELECT * EXCLUDE (k) FROM (SELECT v.*, r.branch_name AS source_system, "
            f"row_number() OVER (PARTITION BY v.{uid} ORDER BY v.branch_key, v.id) AS k "
            f"FROM valid_{table} v JOIN branch_registry r ON r.branch_key = v.branch_key) "
            f"WHERE k = 1)")


LOADED_CTES = VALIDATION_CTES + ",\n" + ",\n".join(valid_cte(t) for t in _TABLES) + ",\n" + \
    ",\n".join(_winners(t, u) for t, u in (
        ("branch_customer", "customer_uid"), ("branch_category", "category_uid"),
        ("branch_product", "product_uid"), ("branch_sale", "sale_uid"),
        ("branch_sale_item", "sale_item_uid"))) + f""",
facts AS (
  SELECT CAST(l.branch_key AS INTEGER) AS branch_key,
         CAST(strftime(s.sale_date, '%Y%m%d') AS INTEGER) AS sale_date_key,
         s.sale_uid, l.sale_item_uid, l.quantity, CAST(l.unit_price AS DECIMAL(12,2)) AS unit_price,
         CAST(CAST(l.quantity AS DECIMAL(38,2)) * l.unit_price AS DECIMAL(14,2)) AS line_total,
         s.sale_date, l.source_system, {AS_OF} AS load_date, c.customer_uid, p.product_uid
  FROM win_branch_sale_item l
  JOIN valid_branch_sale s ON s.branch_key = l.branch_key AND s.id = l.sale_id
  JOIN valid_branch_customer c ON c.branch_key = s.branch_key AND c.id = s.customer_id
  JOIN valid_branch_product p ON p.branch_key = l.branch_key AND p.id = l.product_id),
links AS (
  SELECT l.branch_key, l.id, l.uid_product_category AS source_uid, p.product_uid, c.category_uid
  FROM valid_branch_product_category l
  JOIN branch_registry r ON r.branch_key = l.branch_key
  JOIN valid_branch_product p ON p.branch_key = l.branch_key AND p.id = l.product_id
  JOIN valid_branch_category c ON c.branch_key = l.branch_key AND c.id = l.category_id),
link_uid AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (
  PARTITION BY source_uid ORDER BY branch_key, id) AS k FROM links) WHERE k = 1),
bridge AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (
  PARTITION BY product_uid, category_uid ORDER BY branch_key, id) AS k FROM link_uid) WHERE k = 1),
dates AS (SELECT DISTINCT CAST(sale_date AS DATE) AS full_date FROM valid_branch_sale
          WHERE sale_date IS NOT NULL)"""

_VALIDITY = f"{AS_OF} AS load_date, {AS_OF} AS valid_from, {OPEN_END} AS valid_to, true AS is_current"

DIM_CUSTOMER_ROWS_SQL = LOADED_CTES + f"""
SELECT customer_uid, customer_name, source_system, {_VALIDITY} FROM win_branch_customer"""

DIM_CATEGORY_ROWS_SQL = LOADED_CTES + f"""
SELECT category_uid, category_name, source_system, {_VALIDITY} FROM win_branch_category"""

DIM_PRODUCT_ROWS_SQL = LOADED_CTES + f"""
SELECT product_uid, product_name, sku, source_system, {_VALIDITY} FROM win_branch_product"""

DIM_SALE_ROWS_SQL = LOADED_CTES + """
SELECT sale_uid, 'SALE-' || CAST(id AS VARCHAR) AS sale_number, source_system FROM win_branch_sale"""

DIM_DATE_SQL = LOADED_CTES + f"""
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, rpad(monthname(full_date), 9, ' ') AS month_name,
       CAST(day(full_date) AS INTEGER) AS day, CAST(isodow(full_date) AS INTEGER) AS weekday,
       rpad(dayname(full_date), 9, ' ') AS weekday_name, isodow(full_date) IN (6, 7) AS is_weekend,
       {AS_OF} AS load_date
FROM dates"""

FACT_ROWS_SQL = LOADED_CTES + """
SELECT branch_key, sale_date_key, sale_uid, sale_item_uid, quantity, unit_price, line_total,
       sale_date, source_system, load_date FROM facts"""

BRIDGE_ROWS_SQL = LOADED_CTES + f"""
SELECT product_uid, category_uid, source_uid, {AS_OF} AS load_date FROM bridge"""

WEEKLY_BRANCH_SALES_SQL = LOADED_CTES + f"""
SELECT {iso_week("sale_date")} AS week_key, branch_key, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS total_revenue, count(DISTINCT sale_uid) AS sales_count
FROM facts GROUP BY 1, 2"""

WEEKLY_SALES_ROWS_SQL = LOADED_CTES + f"""
SELECT {iso_week("sale_date")} AS week_key, branch_key, product_uid,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS total_revenue, count(DISTINCT sale_uid) AS sales_count
FROM facts GROUP BY 1, 2, 3"""

WEEKLY_CATEGORY_SALES_SQL = LOADED_CTES + f"""
, dim_category AS (SELECT category_uid, category_name FROM win_branch_category)
SELECT {iso_week("f.sale_date")} AS week_key, f.branch_key, b.category_uid, d.category_name,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.line_total) AS DECIMAL(18,2)) AS total_revenue,
       count(DISTINCT f.sale_uid) AS sales_count
FROM facts f JOIN bridge b ON b.product_uid = f.product_uid
JOIN dim_category d ON d.category_uid = b.category_uid
GROUP BY 1, 2, 3, 4"""

REVENUE_RECONCILIATION_SQL = LOADED_CTES + f"""
, first_lines AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (
    PARTITION BY sale_item_uid ORDER BY branch_key, id) AS k FROM valid_branch_sale_item) WHERE k = 1)
, b AS (SELECT CAST(l.branch_key AS INTEGER) AS branch_key, {iso_week("s.sale_date")} AS week_key,
               CAST(sum(CAST(l.quantity AS DECIMAL(38,2)) * l.unit_price) AS DECIMAL(18,2)) AS r
        FROM first_lines l JOIN valid_branch_sale s ON s.branch_key = l.branch_key AND s.id = l.sale_id
        GROUP BY 1, 2)
, f AS (SELECT branch_key, {iso_week("sale_date")} AS week_key,
               CAST(sum(line_total) AS DECIMAL(18,2)) AS r FROM facts GROUP BY 1, 2)
, keys AS (SELECT branch_key, week_key FROM b UNION SELECT branch_key, week_key FROM f)
SELECT k.branch_key, k.week_key, coalesce(b.r, 0.00) AS branch_revenue,
       coalesce(f.r, 0.00) AS fact_revenue, coalesce(f.r, 0.00) AS mart_revenue,
       coalesce(b.r, 0.00) = coalesce(f.r, 0.00) AS agrees
FROM keys k LEFT JOIN b USING (branch_key, week_key) LEFT JOIN f USING (branch_key, week_key)
WHERE coalesce(b.r, 0) <> 0 OR coalesce(f.r, 0) <> 0"""

LOAD_STATISTICS_SQL = LOADED_CTES + """
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM win_branch_customer
UNION ALL SELECT 'dim_product', count(*) FROM win_branch_product
UNION ALL SELECT 'dim_category', count(*) FROM win_branch_category
UNION ALL SELECT 'dim_sale', count(*) FROM win_branch_sale
UNION ALL SELECT 'fact_sales', count(*) FROM facts"""

ROWS_ADDED_SQL = LOADED_CTES + """
SELECT 'dim_branch' AS table_name, count(*) AS rows_added FROM branch_registry
UNION ALL SELECT 'dim_customer', count(*) FROM win_branch_customer
UNION ALL SELECT 'dim_category', count(*) FROM win_branch_category
UNION ALL SELECT 'dim_product', count(*) FROM win_branch_product
UNION ALL SELECT 'dim_product_category', count(*) FROM bridge
UNION ALL SELECT 'dim_sale', count(*) FROM win_branch_sale
UNION ALL SELECT 'dim_date', count(*) FROM dates
UNION ALL SELECT 'fact_sales', count(*) FROM facts"""

BRANCH_REGISTRY_SQL = f"""
SELECT CAST(branch_key AS INTEGER) AS branch_key, branch_name, database_name, city, region,
       {AS_OF} AS load_date FROM branch_registry"""

CUSTOMER_WEEKLY_SALES_SQL = LOADED_CTES + f"""
SELECT {iso_week("sale_date")} AS week_key, branch_key, customer_uid,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS total_revenue, count(DISTINCT sale_uid) AS sales_count
FROM facts GROUP BY 1, 2, 3"""

DIM_WEEK_SQL = LOADED_CTES + f"""
, bounds AS (SELECT date_trunc('week', min(full_date)) AS lo, max(full_date) AS hi FROM dates)
, weeks AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start_date
            FROM bounds)
SELECT {iso_week("week_start_date")} AS week_key, week_start_date,
       CAST(week_start_date + INTERVAL 6 DAY AS DATE) AS week_end_date,
       CAST(isoyear(week_start_date) AS INTEGER) AS year, CAST(week(week_start_date) AS INTEGER) AS iso_week,
       {AS_OF} AS load_date
FROM weeks"""

#: Exact counts; the job estimates them.
ACTIVE_CUSTOMERS_SQL = LOADED_CTES + f"""
, weeks AS (SELECT CAST(unnest(generate_series(date_trunc('week', CAST(min(sale_date) AS DATE)),
                                               CAST(max(sale_date) AS DATE), INTERVAL 7 DAY)) AS DATE) AS monday FROM facts)
SELECT {iso_week("monday")} AS week_key, branch_key * own AS branch_key,
       CAST(count(DISTINCT customer_uid) AS DOUBLE) AS customers, CAST(count(DISTINCT sale_uid) AS DOUBLE) AS sales
FROM weeks JOIN facts ON CAST(sale_date AS DATE) BETWEEN monday - 84 AND monday + 6, (VALUES (0), (1)) AS scope(own)
GROUP BY 1, 2"""

BOUGHT_TOGETHER_SQL = LOADED_CTES + """
, sold AS (SELECT DISTINCT sale_uid, product_uid FROM facts)
, single AS (SELECT product_uid, count(*) AS sales FROM sold GROUP BY 1)
, pairs AS (SELECT a.product_uid AS product_uid_a, b.product_uid AS product_uid_b, count(*) AS sales_together
            FROM sold a JOIN sold b ON a.sale_uid = b.sale_uid AND a.product_uid < b.product_uid GROUP BY 1, 2)
SELECT product_uid_a, product_uid_b, sales_together, a.sales AS sales_a, b.sales AS sales_b,
       CAST(sales_together AS DOUBLE) * (SELECT count(DISTINCT sale_uid) FROM sold)
         / (CAST(a.sales AS DOUBLE) * b.sales) AS lift
FROM pairs JOIN single a ON a.product_uid = product_uid_a JOIN single b ON b.product_uid = product_uid_b"""
