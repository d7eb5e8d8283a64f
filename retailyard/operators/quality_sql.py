"""The branch data-quality rules stated in plain SQL (DuckDB dialect).

These statements say what the quality jobs return, written independently of
the Spark implementation: current rows by ``row_number``, rules as one
``UNION ALL`` per rule, validity propagated through ``EXCEPT``.  Tests run
them over the same Parquet tables, registered as views under their names,
and compare results.
"""

from __future__ import annotations

from retailyard.model import LOAD_ORDER, TABLES

_LIMITS = {12: "10000000000", 14: "1000000000000"}


def current_cte(table: str) -> str:
    """Current rows of a branch table: exact repeats once, latest change stamp per key."""
    return (f"cur_{table} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
            f"PARTITION BY branch_key, id ORDER BY modified_date DESC) rn "
            f"FROM (SELECT DISTINCT * FROM {table})) WHERE rn = 1)")


def _amount(col: str) -> str:
    return "(CAST(quantity AS DECIMAL(38,2)) * unit_price)" if col == "line_total" else col


def _violations(table: str) -> str:
    spec = TABLES[table]
    cur = f"cur_{table}"
    parts = []

    def add(cond: str, rule: str, col: str, src: str = cur) -> None:
        parts.append(f"SELECT '{table}' AS table_name, branch_key, id, '{rule}' AS rule, "
                     f"'{col}' AS column_name FROM {src} WHERE {cond}")

    for c in spec.required:
        add(f"{c} IS NULL", "not_null", c)
    for c, n in spec.max_length.items():
        add(f"length({c}) > {n}", "length", c)
    for c, p in spec.precision.items():
        add(f"abs({_amount(c)}) >= {_LIMITS[p]}", "precision", c)
    for c, pred in spec.ranges:
        add(f"NOT ({pred})", "range", c)
    for report, cols in spec.unique:
        keys = ", ".join(cols)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        on = " AND ".join(f"x.{c} = d.{c}" for c in ("branch_key", *cols))
        parts.append(
            f"SELECT '{table}', x.branch_key, x.id, 'unique', '{report}' FROM {cur} x JOIN "
            f"(SELECT branch_key, {keys}, min(id) AS m FROM {cur} WHERE {nn} "
            f"GROUP BY branch_key, {keys} HAVING count(*) > 1) d ON {on} WHERE x.id > d.m")
    for fk in spec.references:
        parts.append(
            f"SELECT '{table}', x.branch_key, x.id, 'foreign_key', '{fk.column}' FROM {cur} x "
            f"WHERE x.{fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ok_{fk.parent} p "
            f"WHERE p.branch_key = x.branch_key AND p.id = x.{fk.column})")
    return f"bad_{table} AS ({' UNION ALL '.join(parts)})"


def _ok(table: str) -> str:
    return (f"ok_{table} AS (SELECT branch_key, id FROM cur_{table} EXCEPT "
            f"SELECT branch_key, id FROM bad_{table})")


def validation_ctes(tables: tuple[str, ...] = LOAD_ORDER) -> str:
    """CTEs cur_<t>, bad_<t> (violations) and ok_<t> (valid keys) for the branch tables."""
    ctes = [current_cte(t) for t in tables]
    for t in tables:
        ctes.append(_violations(t))
        ctes.append(_ok(t))
    return "WITH " + ",\n".join(ctes)


def valid_cte(table: str) -> str:
    return (f"valid_{table} AS (SELECT c.* FROM cur_{table} c JOIN ok_{table} o "
            f"USING (branch_key, id))")


VALIDATION_CTES = validation_ctes()

BROKEN_RULES_SQL = VALIDATION_CTES + "\n" + " UNION ALL ".join(
    f"SELECT * FROM bad_{t}" for t in LOAD_ORDER)

STAGE_COUNTS_SQL = VALIDATION_CTES + ",\n" + ",\n".join(
    f"n_{t} AS (SELECT '{t}' AS table_name, r.branch_key, "
    f"(SELECT count(*) FROM {t} s WHERE s.branch_key = r.branch_key) AS rows_read, "
    f"(SELECT count(*) FROM cur_{t} s WHERE s.branch_key = r.branch_key) AS current_rows, "
    f"(SELECT count(*) FROM ok_{t} s WHERE s.branch_key = r.branch_key) AS valid_rows "
    f"FROM branch_registry r)" for t in LOAD_ORDER) + "\n" + " UNION ALL ".join(
    f"SELECT table_name, branch_key, rows_read, current_rows, valid_rows, "
    f"current_rows - valid_rows AS rejected_rows FROM n_{t}" for t in LOAD_ORDER)

NULL_VIOLATIONS_SQL = "WITH " + ",\n".join(current_cte(t) for t in LOAD_ORDER) + "\n" + \
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, branch_key, id, '{c}' AS column_name FROM cur_{t} "
        f"WHERE {c} IS NULL" for t in LOAD_ORDER for c in TABLES[t].required)

RANGE_VIOLATIONS_SQL = "WITH " + ",\n".join(
    current_cte(t) for t in ("branch_product", "branch_sale_item")) + "\n" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, branch_key, id, '{c}' AS column_name, "
    f"CAST({c} AS VARCHAR) AS value FROM cur_{t} WHERE NOT ({pred})"
    for t in ("branch_product", "branch_sale_item") for c, pred in TABLES[t].ranges)

_BOUND_TABLES = ("branch_customer", "branch_category", "branch_product", "branch_sale",
                 "branch_sale_item")
BOUND_VIOLATIONS_SQL = "WITH " + ",\n".join(current_cte(t) for t in _BOUND_TABLES) + "\n" + \
    " UNION ALL ".join(
        [f"SELECT '{t}' AS table_name, branch_key, id, '{c}' AS column_name, "
         f"CAST(length({c}) AS INTEGER) AS length FROM cur_{t} WHERE length({c}) > {n}"
         for t in _BOUND_TABLES for c, n in TABLES[t].max_length.items()]
        + [f"SELECT '{t}', branch_key, id, '{c}', CAST(NULL AS INTEGER) FROM cur_{t} "
           f"WHERE abs({_amount(c)}) >= {_LIMITS[p]}"
           for t in _BOUND_TABLES for c, p in TABLES[t].precision.items()])

DUPLICATE_KEYS_SQL = "WITH " + ",\n".join(current_cte(t) for t in LOAD_ORDER) + "\n" + \
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{':'.join(cols)}' AS key_name, branch_key, "
        f"concat_ws(':', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key_value, "
        f"count(*) AS occurrences FROM cur_{t} "
        f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
        f"GROUP BY branch_key, {', '.join(cols)} HAVING count(*) > 1"
        for t in LOAD_ORDER for _, cols in TABLES[t].unique)

ORPHANS_SQL = "WITH " + ",\n".join(current_cte(t) for t in LOAD_ORDER) + "\n" + \
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, x.branch_key, x.id, '{fk.column}' AS column_name, "
        f"x.{fk.column} AS missing_id FROM cur_{t} x WHERE x.{fk.column} IS NOT NULL AND "
        f"NOT EXISTS (SELECT 1 FROM cur_{fk.parent} p WHERE p.branch_key = x.branch_key "
        f"AND p.id = x.{fk.column})"
        for t in LOAD_ORDER for fk in TABLES[t].references)

QUARANTINE_SUMMARY_SQL = BROKEN_RULES_SQL.replace(VALIDATION_CTES, VALIDATION_CTES + ",\nbroken AS (", 1) \
    + ")\nSELECT table_name, branch_key, rule, count(DISTINCT id) AS rows FROM broken GROUP BY 1, 2, 3"
