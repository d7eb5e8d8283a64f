"""Reports over branch rows stated in plain SQL (DuckDB dialect), for testing.

Each statement says what the matching job in :mod:`retailyard.operators.reports`
(or the column and sampling jobs) returns for the fixed run parameters used
by :mod:`retailyard.plans.jobs`.
"""

from __future__ import annotations

from retailyard.operators.quality_sql import VALIDATION_CTES, current_cte, valid_cte

_ALL = ("branch_customer", "branch_category", "branch_product", "branch_sale",
        "branch_sale_item", "branch_product_category")


def _with_valid(*tables: str) -> str:
    return VALIDATION_CTES + ",\n" + ",\n".join(valid_cte(t) for t in tables)


def iso_week(expr: str) -> str:
    return f"CAST(isoyear({expr}) * 100 + week({expr}) AS INTEGER)"


_HELD_TABLES = ("branch_customer", "branch_product", "branch_sale", "branch_sale_item")

HELD_BACK_SELECT = """
SELECT l.branch_key, l.id, l.sale_item_uid,
       CASE WHEN s.id IS NULL THEN 'sale' WHEN c.id IS NULL THEN 'customer' ELSE 'product' END AS reason,
       s.sale_date, l.modified_date
FROM cur_branch_sale_item l
LEFT JOIN cur_branch_sale s ON s.branch_key = l.branch_key AND s.id = l.sale_id
LEFT JOIN cur_branch_customer c ON c.branch_key = s.branch_key AND c.id = s.customer_id
LEFT JOIN cur_branch_product p ON p.branch_key = l.branch_key AND p.id = l.product_id
WHERE s.id IS NULL OR c.id IS NULL OR p.id IS NULL"""

HELD_BACK_LINES_SQL = "WITH " + ",\n".join(current_cte(t) for t in _HELD_TABLES) + HELD_BACK_SELECT

EMPTY_SALES_SQL = _with_valid("branch_sale", "branch_sale_item") + """
SELECT s.branch_key, s.id, s.sale_uid, s.sale_date, s.in_total FROM valid_branch_sale s
WHERE NOT EXISTS (SELECT 1 FROM valid_branch_sale_item l
                  WHERE l.branch_key = s.branch_key AND l.sale_id = s.id)"""

SALE_TOTALS_SQL = _with_valid("branch_sale", "branch_sale_item") + """
, sums AS (SELECT branch_key, sale_id, sum(CAST(quantity AS DECIMAL(38,2)) * unit_price) AS t
           FROM valid_branch_sale_item GROUP BY branch_key, sale_id)
SELECT s.branch_key, s.id, s.sale_uid,
       CAST(CASE WHEN t.t IS NULL THEN s.in_total ELSE t.t END AS DECIMAL(12,2)) AS in_total,
       CASE WHEN t.t IS NULL THEN s.modified_date ELSE TIMESTAMPTZ '2026-06-01 00:00:00+00' END
         AS modified_date
FROM valid_branch_sale s LEFT JOIN sums t ON t.branch_key = s.branch_key AND t.sale_id = s.id"""

WEEKS_TO_REFRESH_SQL = _with_valid("branch_sale", "branch_sale_item") + f"""
SELECT l.branch_key, {iso_week("s.sale_date")} AS week_key, count(*) AS changed_lines
FROM valid_branch_sale_item l JOIN valid_branch_sale s
  ON s.branch_key = l.branch_key AND s.id = l.sale_id
WHERE l.modified_date >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
   OR s.modified_date >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY 1, 2"""

WEEKLY_DISCOUNTS_SQL = _with_valid("branch_sale", "branch_sale_item") + f"""
, usable AS (SELECT branch_key, id, modified_date, price FROM branch_product
             WHERE price >= 0 AND price < 10000000000)
, priced AS (SELECT l.branch_key, s.sale_date, l.quantity, l.unit_price, coalesce(
                 (SELECT arg_max(p.price, p.modified_date) FROM usable p WHERE p.branch_key = l.branch_key
                  AND p.id = l.product_id AND p.modified_date <= s.sale_date),
                 (SELECT arg_min(p.price, p.modified_date) FROM usable p WHERE p.branch_key = l.branch_key
                  AND p.id = l.product_id)) AS list_price
             FROM valid_branch_sale_item l JOIN valid_branch_sale s
               ON s.branch_key = l.branch_key AND s.id = l.sale_id)
SELECT branch_key, {iso_week("sale_date")} AS week_key, count(*) AS line_count,
       sum(quantity * list_price) AS list_revenue, sum(quantity * unit_price) AS paid_revenue,
       count(*) FILTER (WHERE unit_price < list_price) AS discounted_lines,
       sum(quantity * greatest(list_price - unit_price, 0)) AS discount_total
FROM priced GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = _with_valid("branch_sale") + f"""
, arrival AS (SELECT branch_key, id, min(modified_date) AS a FROM branch_sale GROUP BY 1, 2)
, lag AS (SELECT s.branch_key, {iso_week("s.sale_date")} AS week_key,
                 (epoch_us(a.a) - epoch_us(s.sale_date)) / 1e6 AS secs
          FROM valid_branch_sale s JOIN arrival a USING (branch_key, id))
SELECT branch_key, week_key, count(*) AS sales, count(*) FILTER (WHERE secs > 86400) AS late_sales,
       max(secs) / 86400 AS max_lag_days
FROM lag GROUP BY 1, 2"""

REFRESH_HORIZON_SQL = _with_valid("branch_sale", "branch_sale_item") + """
, line_arrival AS (SELECT branch_key, id, min(modified_date) AS a FROM branch_sale_item GROUP BY 1, 2)
, sale_arrival AS (SELECT branch_key, id, min(modified_date) AS a FROM branch_sale GROUP BY 1, 2)
, lags AS (SELECT l.branch_key, (epoch_us(greatest(la.a, sa.a)) - epoch_us(s.sale_date)) / 86400e6 AS days
           FROM valid_branch_sale_item l JOIN line_arrival la USING (branch_key, id)
           JOIN valid_branch_sale s ON s.branch_key = l.branch_key AND s.id = l.sale_id
           JOIN sale_arrival sa ON sa.branch_key = s.branch_key AND sa.id = s.id)
SELECT branch_key, count(*) AS late_lines, quantile_disc(days, 0.999) AS horizon_days
FROM lags WHERE days > 1 GROUP BY 1"""

CROSS_BRANCH_UID_CONFLICTS_SQL = "WITH " + ",\n".join(current_cte(t) for t in _ALL) + "\n" + \
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {uid} AS uid, "
        f"list_sort(list_distinct(list(CAST(branch_key AS INTEGER)))) AS branches, "
        f"CAST(min(branch_key) AS INTEGER) AS winner_branch, count(*) AS row_count "
        f"FROM cur_{t} WHERE {uid} IS NOT NULL GROUP BY {uid} "
        f"HAVING count(DISTINCT branch_key) >= 2"
        for t, uid in (("branch_customer", "customer_uid"), ("branch_product", "product_uid"),
                       ("branch_category", "category_uid"),
                       ("branch_product_category", "uid_product_category"),
                       ("branch_sale", "sale_uid"), ("branch_sale_item", "sale_item_uid")))

DEDUPE_KEEP_FIRST_SQL = "WITH " + current_cte("branch_sale_item") + """
SELECT branch_key, id, sale_id, product_id, quantity, unit_price, sale_item_uid FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_key, sale_id, product_id ORDER BY id) AS k
  FROM cur_branch_sale_item) WHERE k = 1"""

LINE_TOTAL_SQL = "WITH " + current_cte("branch_sale_item") + """
SELECT branch_key, id, sale_item_uid,
       CAST(CAST(quantity AS DECIMAL(38,2)) * unit_price AS DECIMAL(14,2)) AS line_total
FROM cur_branch_sale_item"""

TOUCH_MODIFIED_SQL = "WITH " + current_cte("branch_sale") + """
SELECT branch_key, id, CASE WHEN branch_key = 1 THEN TIMESTAMPTZ '2026-06-01 00:00:00+00'
                            ELSE modified_date END AS modified_date
FROM cur_branch_sale"""

AUDIT_STAMP_SQL = "WITH " + current_cte("branch_category") + """
SELECT branch_key, id, category_uid, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS load_date,
       TIMESTAMPTZ '2026-06-01 00:00:00+00' AS valid_from,
       TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, true AS is_current
FROM cur_branch_category"""

BRANCH_SCAN_SQL = "SELECT * FROM branch_sale WHERE branch_key = 2"

BRANCH_UNION_SQL = """
SELECT c.*, r.branch_name AS source_system FROM branch_customer c
JOIN branch_registry r ON r.branch_key = c.branch_key"""

INCREMENTAL_EXTRACT_SQL = """
WITH marks AS (SELECT branch_key, max(modified_date) AS m FROM branch_sale_item
               WHERE modified_date < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY branch_key)
SELECT l.* FROM branch_sale_item l LEFT JOIN marks k ON k.branch_key = l.branch_key
WHERE k.m IS NULL OR l.modified_date >= k.m - INTERVAL 2 DAY"""

HIGH_WATER_MARKS_SQL = "WITH " + ",\n".join(current_cte(t) for t in _HELD_TABLES) + """
, held AS (""" + HELD_BACK_SELECT + """)
, first_held AS (SELECT branch_key, min(modified_date) AS h FROM held GROUP BY 1)
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, x.branch_key, max(x.modified_date) AS latest, "
    + ("least(max(x.modified_date), min(f.h)) AS mark " if t == "branch_sale_item"
       else "max(x.modified_date) AS mark ")
    + f"FROM {t} x " + ("LEFT JOIN first_held f ON f.branch_key = x.branch_key "
                        if t == "branch_sale_item" else "")
    + "GROUP BY x.branch_key"
    for t in ("branch_customer", "branch_product", "branch_sale", "branch_sale_item"))

MERGE_BRANCH_SNAPSHOT_SQL = "WITH " + current_cte("branch_customer") + """
SELECT * FROM cur_branch_customer"""

STRATIFIED_THINNING_SQL = _with_valid("branch_sale") + """
SELECT sale_uid, branch_key, id, sale_date FROM valid_branch_sale
WHERE isodow(sale_date) NOT IN (6, 7)
   OR CAST(('0x' || substr(md5('42:' || sale_uid), 1, 13))::UBIGINT AS DOUBLE) / 4503599627370496.0 < 0.7"""

DELETE_RESTRICT_SQL = "WITH " + ",\n".join(current_cte(t) for t in _ALL) + """
SELECT 'branch_category' AS table_name, c.branch_key, c.id, 'branch_product_category' AS blocked_by,
       count(*) AS blocking_rows
FROM cur_branch_category c JOIN cur_branch_product_category l
  ON l.branch_key = c.branch_key AND l.category_id = c.id
WHERE c.branch_key = 2 GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'branch_customer', c.branch_key, c.id, 'branch_sale', count(*)
FROM cur_branch_customer c JOIN cur_branch_sale s ON s.branch_key = c.branch_key AND s.customer_id = c.id
WHERE c.branch_key = 2 AND c.modified_date < TIMESTAMPTZ '2023-01-01 00:00:00+00' GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'branch_product', p.branch_key, p.id, 'branch_sale_item', count(*)
FROM cur_branch_product p JOIN cur_branch_sale_item l ON l.branch_key = p.branch_key AND l.product_id = p.id
WHERE p.branch_key = 2 AND p.price = 0 GROUP BY 1, 2, 3, 4"""

DELETE_CASCADE_SQL = "WITH " + ",\n".join(current_cte(t) for t in _ALL) + """
, sales AS (SELECT branch_key, id FROM cur_branch_sale
            WHERE branch_key = 1 AND CAST(sale_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31')
, products AS (SELECT branch_key, id FROM cur_branch_product p
               WHERE branch_key = 3 AND price = 0 AND NOT EXISTS (
                 SELECT 1 FROM cur_branch_sale_item l WHERE l.branch_key = 3 AND l.product_id = p.id))
SELECT 'branch_sale' AS table_name, branch_key, id FROM sales
UNION SELECT 'branch_product', branch_key, id FROM products
UNION SELECT 'branch_sale_item', l.branch_key, l.id FROM cur_branch_sale_item l
      JOIN sales s ON s.branch_key = l.branch_key AND s.id = l.sale_id
UNION SELECT 'branch_product_category', l.branch_key, l.id FROM cur_branch_product_category l
      JOIN products p ON p.branch_key = l.branch_key AND p.id = l.product_id"""

CONFORM_SCHEMA_SQL = """
SELECT id, branch_key, sale_id, product_id, quantity, CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
       sale_item_uid, modified_date
FROM branch_sale_item WHERE unit_price IS NULL OR abs(unit_price) < 10000000000"""

POPULARITY_WEIGHT_SQL = "WITH " + current_cte("branch_product") + """
, hit AS (SELECT DISTINCT p.branch_key, p.id FROM cur_branch_product p JOIN category_keyword k
          ON p.product_name IS NOT NULL AND contains(lower(p.product_name), lower(k.keyword)))
SELECT p.branch_key, p.id, CAST(
  (CASE WHEN h.id IS NOT NULL THEN 3.0 ELSE 1.0 END) *
  (CASE WHEN p.price < 500 THEN 2.0 WHEN p.price > 10000 THEN 0.3 ELSE 1.0 END) AS DECIMAL(3,1)) AS weight
FROM cur_branch_product p LEFT JOIN hit h ON h.branch_key = p.branch_key AND h.id = p.id"""
