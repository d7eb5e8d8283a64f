"""Ready-to-run jobs over a folder of branch extracts.

Every function takes a SparkSession and the folder holding the extract
tables (``<name>.parquet``) and returns a DataFrame.  Jobs that must write
(loads, the mart, restores, snapshots) write under the session's shared
folder (``spark.checkpoint.dir``) in a fresh sub-folder per run.

Fixed run parameters used throughout: loads are stamped
``AS_OF = 2026-06-01 00:00:00 UTC``, branch-side change marks are
``MARK = 2025-07-01`` (incremental runs), and random draws use ``SEED``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.functions.columns import line_total as line_total_expr
from retailyard.functions.columns import audit_columns, ts
from retailyard.model import BRANCH_TABLES, EXTRACT_SCHEMAS, with_parents
from retailyard.operators import mart as M
from retailyard.operators import prep
from retailyard.operators import quality as Q
from retailyard.operators import reports as R
from retailyard.operators import warehouse as W
from retailyard.operators.current import current_rows, keep_first
from retailyard.operators.forecast import forecast_categories, forecast_errors
from retailyard.operators.history import dimension_history as build_history
from retailyard.operators.keys import with_uid
from retailyard.operators.maintenance import blocked_deletes, cascade_delete, conform
from retailyard.operators.restore import restore_branch as restore_tables
from retailyard.plans import load as L
from retailyard.plans.mart import refresh_activity, refresh_mart
from retailyard.plans.restore import prove_restore, restore_job, warehouse_tables
from retailyard.plans.stage import stage_extracts, writer_to
from retailyard.plans.sync import rows_by_branch, synchronise
from retailyard.session import fresh_dir, prepare
from retailyard.sources import extracts as X
from retailyard.sources.store import append, insert_ignore as insert_ignore_rows
from retailyard.sources.store import insert_returning as number_rows
from retailyard.sources.store import latest_version, write_version

AS_OF = "2026-06-01 00:00:00"
MARK = "2025-07-01 00:00:00"
SEED = 42
RESTORE_BRANCH = 2
RESTORE_START, RESTORE_END = date(2024, 12, 30), date(2025, 2, 2)
FORECAST_WEEK = 202540
MART_WEEKS = [202451, 202452, 202501, 202502, 202503]
SYNC_UNTIL = ("2025-11-01 00:00:00", "2025-12-01 00:00:00", None, None)


# --- shared inputs -------------------------------------------------------------------


def tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All extract tables of ``tables_dir``, read with their declared schemas (session pinned to UTC)."""
    prepare(spark)
    return X.read_all(spark, tables_dir)


def current(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Current version of every branch table: exact repeats once, latest change stamp per (branch_key, id)."""
    t = tables(spark, tables_dir)
    return Q.current_tables({k: t[k] for k in BRANCH_TABLES})


def staged(spark: SparkSession, tables_dir: str, before: str | None = None,
           only: tuple[str, ...] | None = None) -> Q.Staged:
    """Valid and rejected current rows; each table's judgement is written once
    to the shared folder, so a child table reads its parents' validity
    instead of re-deriving it.  With ``only``, just those tables and the
    parents their validity depends on are judged."""
    t = tables(spark, tables_dir)
    if before is not None:
        t = X.changed_before(t, before)
    if only is not None:
        keep = set(with_parents(only)) | {"branch_registry", "category_keyword"}
        t = {k: v for k, v in t.items() if k in keep}
    return Q.stage(t, writer_to(spark, fresh_dir(spark, "judged")))


_WAREHOUSES: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """Changes whenever a file of the extracts does; Spark lists the files, so any store will do."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([X.table_path(tables_dir, name) for name in EXTRACT_SCHEMAS]))
    return tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(
        F.xxhash64("path", "length", "modificationTime"))).first())


def warehouse(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> L.Warehouse:
    """The warehouse a full load of ``tables_dir`` produces, built once per
    input and reused by the reports that read it."""
    key = (tables_dir, as_of, _fingerprint(spark, tables_dir))
    root = _WAREHOUSES.get(key)
    if root is None or L.Warehouse(spark, root).read("fact_sales") is None:
        root = fresh_dir(spark, "warehouse")
        L.load_warehouse(spark, tables(spark, tables_dir), root, as_of, set_aside=True)
        _WAREHOUSES[key] = root
    prepare(spark)
    return L.Warehouse(spark, root)


# --- staging and quality -------------------------------------------------------------


def stage_branch_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean snapshot and quarantine of the extracts; counts per table and branch."""
    return stage_extracts(spark, tables(spark, tables_dir), fresh_dir(spark, "stage"))


def validate_branch_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken rule of every current branch row."""
    t = tables(spark, tables_dir)
    return Q.validate({k: t[k] for k in BRANCH_TABLES},
                      writer_to(spark, fresh_dir(spark, "judged")))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required branch columns that are null, per current row and column."""
    return Q.null_violations(current(spark, tables_dir))


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative prices and unit prices and non-positive quantities, with the offending value as text."""
    c = current(spark, tables_dir)
    return Q.range_violations({t: c[t] for t in ("branch_product", "branch_sale_item")})


def check_type_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names longer than 50 characters (with their length) and amounts too large for their declared
    precision."""
    c = current(spark, tables_dir)
    return Q.bound_violations({t: c[t] for t in c if t != "branch_product_category"})


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch-local unique key values (uids, sku, category name, link pair) held by more than one
    current row."""
    return Q.duplicate_keys(current(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows pointing at a parent id that has no current row in the same branch."""
    return Q.orphans(current(spark, tables_dir))


# --- sources and sinks ---------------------------------------------------------------


def branch_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch dimension, written once; a second load adds no row."""
    registry = tables(spark, tables_dir)["branch_registry"]
    path = f"{fresh_dir(spark, 'dim_branch')}/dim_branch"
    append(W.branch_dimension(registry, None, AS_OF), path)
    again = W.branch_dimension(registry, spark.read.parquet(path), AS_OF)
    append(again, path)
    return spark.read.parquet(path)


def branch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch 2's stored sales, read in place with the declared schema."""
    prepare(spark)
    return X.read_branch_table(spark, tables_dir, "branch_sale", 2)


def branch_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of every registered branch, one read per branch, tagged with the source."""
    t = tables(spark, tables_dir)
    registry = t["branch_registry"]
    names = registry.select("branch_key", "database_name").collect()   # one row per branch
    per_branch = {r["database_name"]: X.read_branch_table(spark, tables_dir, "branch_customer",
                                                          int(r["branch_key"]))
                  for r in names}
    return X.branch_union(per_branch, registry)


def _report_added(spark: SparkSession, path: str, added: list[int]) -> None:
    """Store how many rows each batch added to a table."""
    spark.createDataFrame(list(enumerate(added, 1)), "batch int, rows_added long").coalesce(1).write.parquet(path)


def append_only_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two appends of the sales extract, split at 2025-01-01, tagged with their batch."""
    sales = tables(spark, tables_dir)["branch_sale"]
    path = f"{fresh_dir(spark, 'append')}/sales"
    cut = ts("2025-01-01 00:00:00")
    added = [append(sales.where(part).withColumn("batch", F.lit(batch)), path)
             for batch, part in ((1, F.col("modified_date") < cut), (2, F.col("modified_date") >= cut))]
    _report_added(spark, f"{path}-added", added)
    return spark.read.parquet(path)


def insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products changed since 2024 inserted into the older ones, skipping any
    clash on (branch_key, id), (branch_key, sku) or product_uid."""
    products = current(spark, tables_dir)["branch_product"]
    cut = ts("2024-01-01 00:00:00")
    root = fresh_dir(spark, "insert_ignore")
    append(products.where(F.col("modified_date") < cut), f"{root}/target")
    target = spark.read.parquet(f"{root}/target")
    kept = insert_ignore_rows(target, products.where(F.col("modified_date") >= cut),
                              [("branch_key", "id"), ("branch_key", "sku"), ("product_uid",)],
                              ["branch_key", "id"])
    path = f"{root}/batch"
    kept.write.parquet(path)
    _report_added(spark, f"{path}-added", [append(spark.read.parquet(path), f"{root}/target")])
    return spark.read.parquet(path).select(*EXTRACT_SCHEMAS["branch_product"].fieldNames())


def insert_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids for branch 1's sale headers; their lines are stored beside them, pointing at the new ids."""
    c = current(spark, tables_dir)
    root = fresh_dir(spark, "insert_returning")
    sales = c["branch_sale"].where(F.col("branch_key") == 1)
    number_rows(sales, "sale_uid", "new_id").select("sale_uid", "new_id").write.parquet(f"{root}/ids")
    ids = spark.read.parquet(f"{root}/ids")
    moved = sales.join(ids, "sale_uid").select("branch_key", F.col("id").alias("sale_id"), "new_id")
    lines = c["branch_sale_item"]
    (lines.join(moved, ["branch_key", "sale_id"]).withColumn("sale_id", F.col("new_id"))
     .select(*lines.columns).write.parquet(f"{root}/lines"))
    return ids


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines changed since each branch's mark, with a two-day overlap."""
    lines = tables(spark, tables_dir)["branch_sale_item"]
    seen = lines.where(F.col("modified_date") < ts(MARK))
    marks = X.high_water_marks(seen)
    values = {int(r["branch_key"]): r["m"] for r in marks.select(
        "branch_key", F.date_format("mark", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m")).collect()}
    return X.changed_since(lines, values, int(timedelta(days=2).total_seconds()))


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change marks per table and branch; sale lines never past a held-back line."""
    t = tables(spark, tables_dir)
    c = Q.current_tables({k: t[k] for k in BRANCH_TABLES})
    held = R.held_back_lines(c["branch_sale_item"], c["branch_sale"], c["branch_customer"],
                             c["branch_product"])
    frames = []
    for name in ("branch_customer", "branch_product", "branch_sale", "branch_sale_item"):
        marks = X.high_water_marks(t[name], held if name == "branch_sale_item" else None)
        frames.append(marks.select(F.lit(name).alias("table_name"), "branch_key", "latest", "mark"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_branch_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers changed since the mark upserted into the stored snapshot."""
    customers = tables(spark, tables_dir)["branch_customer"]
    root = fresh_dir(spark, "snapshot")
    before = customers.where(F.col("modified_date") < ts(MARK))
    write_version(current_rows(before), root)
    snap = latest_version(spark, root)
    merged = L.merge_snapshot(snap, customers.where(F.col("modified_date") >= ts(MARK)))
    new = write_version(merged, root)
    return spark.read.parquet(new).select(*EXTRACT_SCHEMAS["branch_customer"].fieldNames())


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sale lines coerced to the branch's declared line schema."""
    from pyspark.sql import types as T
    lines = tables(spark, tables_dir)["branch_sale_item"]
    declared = T.StructType([f if f.name != "unit_price" else T.StructField(
        "unit_price", T.DecimalType(12, 2)) for f in EXTRACT_SCHEMAS["branch_sale_item"].fields
        if f.name != "line_total"])
    ok, bad = conform(lines, declared, precision={"unit_price": 12})
    bad.write.parquet(f"{fresh_dir(spark, 'conform')}/quarantine")
    return ok


# --- columns and keys ----------------------------------------------------------------


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity times unit price of every current sale line as NUMERIC(14,2); the stored total is ignored."""
    lines = current(spark, tables_dir)["branch_sale_item"]
    return lines.select("branch_key", "id", "sale_item_uid", line_total_expr().alias("line_total"))


def row_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New uids for products that lack one, written once before use."""
    products = current(spark, tables_dir)["branch_product"].drop("product_uid")
    path = f"{fresh_dir(spark, 'row_uid')}/products"
    with_uid(products, "product_uid").write.parquet(path)
    return spark.read.parquet(path).select("branch_key", "id", "product_uid")


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of customers new since 2025, numbered after the existing ones."""
    t = tables(spark, tables_dir)
    registry = t["branch_registry"]
    old = staged(spark, tables_dir, before="2025-01-01 00:00:00",
                 only=("branch_customer",)).valid["branch_customer"]
    path = f"{fresh_dir(spark, 'keys')}/dim_customer"
    append(W.load_dim_customer(old, registry, None, AS_OF), path)
    existing = spark.read.parquet(path)
    new = W.load_dim_customer(staged(spark, tables_dir, only=("branch_customer",))
                              .valid["branch_customer"], registry,
                              existing, AS_OF)
    return new.select("customer_uid", "customer_key")


def audit_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current categories stamped with the load time and the open validity interval."""
    cats = current(spark, tables_dir)["branch_category"]
    return cats.select("branch_key", "id", "category_uid").withColumns(audit_columns(AS_OF))


def touch_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale change stamps after branch 1's sales are rewritten: the write time for them, unchanged
    for others."""
    sales = current(spark, tables_dir)["branch_sale"]
    from retailyard.operators.maintenance import touch_rows
    return touch_rows(sales, F.col("branch_key") == 1, AS_OF).select(
        "branch_key", "id", "modified_date")


# --- warehouse loaders ---------------------------------------------------------------


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir)["branch_registry"]


def new_rows_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sales whose uid an earlier sale-dimension load does not hold."""
    early = staged(spark, tables_dir, before="2025-01-01 00:00:00",
                   only=("branch_sale",)).valid["branch_sale"]
    target = W.load_dim_sale(early, _registry(spark, tables_dir), None)
    src = current(spark, tables_dir)["branch_sale"].select("sale_uid", "branch_key", "id")
    return W.new_rows(W.first_per_uid(src, "sale_uid"), target, "sale_uid")


def load_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension rows a load into an empty warehouse appends (first branch wins per uid)."""
    s = staged(spark, tables_dir, only=("branch_customer",))
    return W.load_dim_customer(s.valid["branch_customer"], _registry(spark, tables_dir), None, AS_OF)


def load_dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category dimension rows a load into an empty warehouse appends; equal names stay separate."""
    s = staged(spark, tables_dir, only=("branch_category",))
    return W.load_dim_category(s.valid["branch_category"], _registry(spark, tables_dir), None, AS_OF)


def load_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension rows a load into an empty warehouse appends, with name and sku, no price."""
    s = staged(spark, tables_dir, only=("branch_product",))
    return W.load_dim_product(s.valid["branch_product"], _registry(spark, tables_dir), None, AS_OF)


def load_dim_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale dimension rows a load appends, one per sale uid, labelled with the local sale number."""
    s = staged(spark, tables_dir, only=("branch_sale",))
    return W.load_dim_sale(s.valid["branch_sale"], _registry(spark, tables_dir), None)


def load_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows for every UTC day that has a valid sale."""
    return W.load_dim_date(staged(spark, tables_dir, only=("branch_sale",)).valid["branch_sale"],
                           None, AS_OF)


def load_product_category_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-to-category links as the full load writes them, with warehouse keys."""
    wh = warehouse(spark, tables_dir)
    return wh.read("dim_product_category")


def load_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale-line facts as the full load writes them (keys through uids, recomputed line totals)."""
    wh = warehouse(spark, tables_dir)
    return wh.read("fact_sales").select(*W.FACT_COLUMNS)


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load into an empty warehouse; rows added per warehouse table."""
    root = fresh_dir(spark, "warehouse")
    result = L.load_warehouse(spark, tables(spark, tables_dir), root, AS_OF, set_aside=True)
    _WAREHOUSES[(tables_dir, AS_OF, _fingerprint(spark, tables_dir))] = root
    return result.report(spark)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1 over the rows before the mark, then two runs over everything."""
    t = tables(spark, tables_dir)
    root = fresh_dir(spark, "incremental")
    L.incremental_run(spark, X.changed_before(t, MARK), root, MARK, set_aside=True)
    runs = []
    for run in (2, 3):
        res = L.incremental_run(spark, t, root, AS_OF, set_aside=True)
        runs.extend((name, run, int(res.rows_added.get(name, 0))) for name in L.WAREHOUSE_TABLES)
    return spark.createDataFrame(runs, "table_name string, run int, rows_added bigint")


def sync_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four regular runs over growing extracts: what each read from every branch, and what that added.

    The first two see the rows changed before November and December 2025, the others all rows.
    """
    t = tables(spark, tables_dir)
    root = fresh_dir(spark, "sync")
    runs = None
    for run, until in enumerate(SYNC_UNTIL, 1):
        seen = t if until is None else X.changed_before(t, until)
        found = synchronise(spark, seen, root, until or AS_OF, set_aside=True)
        stored = rows_by_branch(seen).withColumnRenamed("rows", "rows_stored")
        found = found.join(stored, "branch_key", "left").select(
            F.lit(run).alias("run"), "branch_key", F.coalesce("rows_stored", F.lit(0)).alias("rows_stored"),
            "rows_read", "facts_added", "lines_waiting", "weeks_refreshed")
        runs = found if runs is None else runs.unionByName(found)
    return runs


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the loaded customers' names and the loaded products' names, codes and list prices."""
    s = staged(spark, tables_dir, only=("branch_customer", "branch_product"))
    return build_history(s.stored, s.valid)


def monthly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse history built month by month; rows added per month.

    All months are evaluated in one pass (see :mod:`retailyard.plans.backfill`);
    the result equals running one incremental load per month.
    """
    from retailyard.plans.backfill import backfill_history
    return backfill_history(spark, tables(spark, tables_dir), fresh_dir(spark, "backfill"))


def load_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held by the customer, product, category, sale and fact tables after a full load."""
    wh = warehouse(spark, tables_dir)
    return R.table_counts(spark, {n: wh.read(n) for n in R.STAT_TABLES})


def held_back_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sale lines a load cannot use because their sale, customer or product row is missing."""
    c = current(spark, tables_dir)
    return R.held_back_lines(c["branch_sale_item"], c["branch_sale"], c["branch_customer"],
                             c["branch_product"])


def cross_branch_uid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uids carried by current rows of more than one branch, and the branch whose row is loaded."""
    return R.uid_conflicts(current(spark, tables_dir))


def empty_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sale headers without any valid line: no fact represents them and a restore loses them."""
    v = staged(spark, tables_dir, only=("branch_sale", "branch_sale_item")).valid
    return R.empty_sales(v["branch_sale"], v["branch_sale_item"])


def weeks_to_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart weeks per branch touched by lines or sales changed since the mark."""
    v = staged(spark, tables_dir, only=("branch_sale", "branch_sale_item")).valid
    return R.weeks_to_refresh(v["branch_sale_item"], v["branch_sale"], MARK)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and sale week: sales, late sales (over a day) and the largest lag in days."""
    s = staged(spark, tables_dir, only=("branch_sale",))
    return R.late_arrivals(s.valid["branch_sale"], s.stored["branch_sale"])


def refresh_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch: late sale lines, and how many days back loads must reach to catch 99.9% of them."""
    s = staged(spark, tables_dir, only=("branch_sale", "branch_sale_item"))
    return R.refresh_horizon(s.valid["branch_sale_item"], s.valid["branch_sale"],
                             s.stored["branch_sale_item"], s.stored["branch_sale"])


def sale_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sale headers with their total refreshed from their valid lines and restamped,
    written as a new snapshot."""
    v = staged(spark, tables_dir, only=("branch_sale", "branch_sale_item")).valid
    totals = R.sale_totals(v["branch_sale"], v["branch_sale_item"], AS_OF)
    return spark.read.parquet(write_version(totals, f"{fresh_dir(spark, 'sale_totals')}/branch_sale"))


def weekly_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the prices paid depart from the list prices in force, per branch and ISO week."""
    v = staged(spark, tables_dir, only=("branch_sale", "branch_sale_item")).valid
    return R.weekly_discounts(v["branch_sale_item"], v["branch_sale"],
                              tables(spark, tables_dir)["branch_product"])


def delete_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch 1's January 2023 sales, and branch 3's unsold zero-price products,
    removed with their lines and category links; the remaining rows are written as a new snapshot."""
    c = current(spark, tables_dir)
    day = F.to_date("sale_date")
    sales = c["branch_sale"].where((F.col("branch_key") == 1) & (day >= F.lit(date(2023, 1, 1)))
                                   & (day <= F.lit(date(2023, 1, 31))))
    sold = c["branch_sale_item"].where(F.col("branch_key") == 3).select(
        "branch_key", F.col("product_id").alias("id")).distinct()
    products = (c["branch_product"].where((F.col("branch_key") == 3) & (F.col("price") == 0))
                .join(sold, ["branch_key", "id"], "left_anti"))
    result = cascade_delete(c, {"branch_sale": sales, "branch_product": products})
    root = fresh_dir(spark, "delete_cascade")
    result.removed.write.parquet(f"{root}/removed")
    for table, rows in result.remaining.items():
        write_version(rows, f"{root}/{table}")
    return spark.read.parquet(f"{root}/removed")


def delete_restrict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused deletions in branch 2: linked categories, customers with sales,
    sold products."""
    c = current(spark, tables_dir)
    b2 = F.col("branch_key") == 2
    requests = {
        "branch_category": c["branch_category"].where(b2),
        "branch_customer": c["branch_customer"].where(b2 & (F.col("modified_date")
                                                            < ts("2023-01-01 00:00:00"))),
        "branch_product": c["branch_product"].where(b2 & (F.col("price") == 0)),
    }
    return blocked_deletes(c, requests)


# --- mart ----------------------------------------------------------------------------


def weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, revenue and distinct sales per ISO week, branch and product over all facts."""
    wh = warehouse(spark, tables_dir)
    return M.weekly_sales(wh.read("fact_sales"), wh.read("dim_product"))


def weekly_branch_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, revenue and distinct sales per ISO week and branch, counted from the facts."""
    return M.weekly_branch_sales(warehouse(spark, tables_dir).read("fact_sales"))


def weekly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sales per branch and category through the bridge (a line counts once per linked category)."""
    wh = warehouse(spark, tables_dir)
    return M.weekly_category_sales(wh.read("fact_sales"), wh.read("dim_product_category"),
                                   wh.read("dim_category"))


def _forecast(spark: SparkSession, tables_dir: str) -> str:
    """The folder of a forecast from ISO week 202540 on, with its errors against the sales that followed."""
    out = fresh_dir(spark, "forecast")
    # Without revenue and numbers of sales, a task holds one total per week, branch and category instead of every sale.
    weekly_category_sales(spark, tables_dir).select(
        "week_key", "branch_key", "category_uid", "category_name", "total_quantity").write.parquet(f"{out}/weekly")
    weekly = spark.read.parquet(f"{out}/weekly")
    forecast_categories(weekly, FORECAST_WEEK).write.parquet(f"{out}/forecast")
    forecast_errors(spark.read.parquet(f"{out}/forecast"), weekly).write.parquet(f"{out}/errors")
    return out


def forecast_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quantity per branch and category in the 13 weeks from ISO week 202540 on, for ordering goods."""
    return spark.read.parquet(f"{_forecast(spark, tables_dir)}/forecast")


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast's squared error per branch, beside that of repeating last year's sales."""
    return spark.read.parquet(f"{_forecast(spark, tables_dir)}/errors")


def approx_weekly_sales_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sales per ISO week and branch (HyperLogLog++, about 1% error)."""
    return M.approx_weekly_sales_count(warehouse(spark, tables_dir).read("fact_sales"))


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different customers and sales per branch, and of the whole chain, in every run of 13 weeks."""
    wh = warehouse(spark, tables_dir)
    return M.active_customers(refresh_activity(spark, wh.root, AS_OF, mart_root=fresh_dir(spark, "mart")))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of products that customers have bought in one sale, with counts and lift."""
    wh, path = warehouse(spark, tables_dir), f"{fresh_dir(spark, 'baskets')}/baskets"
    R.baskets(wh.read("fact_sales")).write.parquet(path)
    return R.bought_together(spark.read.parquet(path), wh.read("dim_product"))


def mart_refresh_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart refreshed for ISO weeks 202451 to 202503."""
    wh = warehouse(spark, tables_dir)
    return refresh_mart(spark, wh.root, MART_WEEKS, AS_OF, mart_root=fresh_dir(spark, "mart"))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per branch and ISO week from branch lines, facts and the mart, and whether they agree."""
    wh = warehouse(spark, tables_dir)
    v = staged(spark, tables_dir, only=("branch_sale", "branch_sale_item")).valid
    facts = wh.read("fact_sales")
    mart = M.weekly_sales(facts, wh.read("dim_product"))
    keep = writer_to(spark, fresh_dir(spark, "revenue")).keep
    return R.revenue_reconciliation(R.branch_week_revenue(v["branch_sale_item"], v["branch_sale"], keep),
                                    facts, mart)


# --- restore -------------------------------------------------------------------------


def restore_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch 2 restored for 2024-12-30 to 2025-02-02: rows written per branch table."""
    wh = warehouse(spark, tables_dir)
    res = restore_job(spark, wh.root, RESTORE_BRANCH, RESTORE_START, RESTORE_END, AS_OF,
                      fresh_dir(spark, "restore"))
    return res.report(spark)


def restore_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the restore of branch 2 could not bring back: estimated list prices and lost sales."""
    out = fresh_dir(spark, "restore")
    restore_job(spark, warehouse(spark, tables_dir).root, RESTORE_BRANCH, RESTORE_START, RESTORE_END, AS_OF, out)
    return spark.read.parquet(f"{out}/report")


def restore_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch 2 restored and loaded again: rows that are missing, changed or added, per warehouse table."""
    root, out = warehouse(spark, tables_dir).root, fresh_dir(spark, "roundtrip")
    period = (RESTORE_BRANCH, RESTORE_START, RESTORE_END, AS_OF)
    restore_job(spark, root, *period, f"{out}/restored")
    restored = {t: spark.read.parquet(f"{out}/restored/{t}") for t in BRANCH_TABLES}
    return prove_restore(spark, root, restored, *period, out)


def _restored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    wh = warehouse(spark, tables_dir)
    name = (wh.read("dim_branch").where(F.col("branch_key") == RESTORE_BRANCH)
            .select("branch_name").first()[0])
    return restore_tables(warehouse_tables(wh), RESTORE_BRANCH, name, RESTORE_START,
                          RESTORE_END, AS_OF)


def restore_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored customers of branch 2: those its selected facts refer to, with new ids."""
    return _restored(spark, tables_dir)["customer"]


def restore_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored products of branch 2, priced from their latest sale in the period."""
    return _restored(spark, tables_dir)["product"]


def restore_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored categories of branch 2: one per name among those linked to restored products."""
    return _restored(spark, tables_dir)["category"]


def restore_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored links between restored products and restored categories, keeping original uids."""
    return _restored(spark, tables_dir)["product_category"]


def restore_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored sale headers of branch 2 with original numbers and totals recomputed from their lines."""
    return _restored(spark, tables_dir)["sale"]


def restore_sale_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored sale lines of branch 2, one per selected fact, pointing at restored sales and products."""
    return _restored(spark, tables_dir)["sale_item"]


# --- classification and sampling -----------------------------------------------------


def keyword_categorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current product filed under the category of its best-priority matching keyword."""
    t = tables(spark, tables_dir)
    products = current_rows(t["branch_product"])
    return prep.categorize(products, t["category_keyword"], SEED)


def popularity_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity weight of each current product from keyword matches and price tiers."""
    t = tables(spark, tables_dir)
    return prep.popularity_weight(current_rows(t["branch_product"]), t["category_keyword"])


def weighted_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch 1's sales each draw as many weighted products as they have lines."""
    t = tables(spark, tables_dir)
    v = staged(spark, tables_dir, only=("branch_sale", "branch_sale_item")).valid
    products = current_rows(t["branch_product"]).where(F.col("branch_key") == 1)
    weights = prep.popularity_weight(products, t["category_keyword"])
    n_items = products.count()
    lines = (v["branch_sale_item"].where(F.col("branch_key") == 1)
             .groupBy("sale_id").agg(F.count(F.lit(1)).alias("lines")))
    groups = (v["branch_sale"].where(F.col("branch_key") == 1)
              .join(lines.withColumnRenamed("sale_id", "id"), "id", "left")
              .select("sale_uid", F.least(F.coalesce("lines", F.lit(0)), F.lit(n_items)).alias("k")))
    drawn = prep.weighted_sample(groups, weights.select(F.col("id").alias("product_id"), "weight"),
                                 SEED, group="sale_uid", item="product_id")
    return drawn.select("sale_uid", "draw", "product_id")


def stratified_thinning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales with weekend sales kept with probability 0.7, repeatably per sale uid."""
    sales = staged(spark, tables_dir, only=("branch_sale",)).valid["branch_sale"]
    kept = prep.thin(sales, SEED, 0.7, prep.weekend("sale_date"), "sale_uid")
    return kept.select("sale_uid", "branch_key", "id", "sale_date")


def random_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable uniform sample of 1000 valid customers (all of them when fewer)."""
    customers = staged(spark, tables_dir, only=("branch_customer",)).valid["branch_customer"]
    return prep.sample_k(customers.select("branch_key", "id", "customer_uid", "customer_name"),
                         1000, ["branch_key", "id"], SEED)


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sale lines with repeats of a product within a sale dropped (lowest id kept)."""
    lines = current(spark, tables_dir)["branch_sale_item"]
    cols = ["branch_key", "id", "sale_id", "product_id", "quantity", "unit_price", "sale_item_uid"]
    return keep_first(lines.select(*cols), ["branch_key", "sale_id", "product_id"], ["id"]) \
        .select(*cols)




def learned_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories predicted from names for current products without a link."""
    from retailyard.operators.classify import learned_categories
    c = current(spark, tables_dir)
    return learned_categories(c["branch_product"], c["branch_product_category"],
                              c["branch_category"])


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows that a load would set aside, counted per table, branch and
    broken rule: the daily data-quality picture of each branch."""
    broken = validate_branch_extracts(spark, tables_dir)
    return broken.groupBy("table_name", "branch_key", "rule").agg(
        F.count_distinct("id").alias("rows"))


def customer_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, revenue and distinct sales per ISO week, branch and customer
    uid, from the warehouse facts (for loyalty reporting)."""
    wh = warehouse(spark, tables_dir)
    return M.customer_weekly_sales(wh.read("fact_sales"), wh.read("dim_customer"))


def dim_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's ISO week calendar: every week from the Monday on or before
    the first loaded sale date through the last, keyed ISO year * 100 + ISO
    week (so late-December days can fall in week 1 and a year can have week
    53).  Weeks already in the calendar are skipped when it is extended."""
    wh = warehouse(spark, tables_dir)
    return M.calendar_from_dates(wh.read("dim_date"), AS_OF)
