"""Versions of customers and products, stated in plain SQL (DuckDB)."""

from __future__ import annotations

from retailyard.operators.warehouse_sql import LOADED_CTES, OPEN_END


def _versions(table: str, winner: str, uid: str, columns: str, condition: str) -> str:
    return f"""
SELECT '{table}' AS table_name, uid, name, sku, price, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY uid ORDER BY valid_from), {OPEN_END}) AS valid_to,
       lead(valid_from) OVER (PARTITION BY uid ORDER BY valid_from) IS NULL AS is_current
FROM (SELECT uid, name, sku, price, min(modified_date) AS valid_from
      FROM (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY uid ORDER BY modified_date) AS version
            FROM (SELECT *, coalesce((name, sku, price) IS DISTINCT FROM lag((name, sku, price)) OVER (
                        PARTITION BY uid ORDER BY modified_date), true) AS changed
                  FROM (SELECT DISTINCT w.{uid} AS uid, {columns}, s.modified_date
                        FROM {winner} s JOIN win_{winner} w ON w.branch_key = s.branch_key AND w.id = s.id
                        WHERE {condition})))
      GROUP BY uid, name, sku, price, version)"""


DIMENSION_HISTORY_SQL = LOADED_CTES + _versions(
    "dim_customer", "branch_customer", "customer_uid",
    "s.customer_name AS name, CAST(NULL AS VARCHAR) AS sku, CAST(NULL AS DECIMAL(12,2)) AS price",
    "length(s.customer_name) <= 50") + " UNION ALL " + _versions(
    "dim_product", "branch_product", "product_uid",
    "s.product_name AS name, s.sku, s.price AS price",
    "length(s.product_name) <= 50 AND s.price >= 0 AND s.price < 10000000000")
