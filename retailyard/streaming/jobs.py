"""Structured Streaming jobs.

Branch tables are read as file streams (new Parquet files in a folder are
new rows).  Each micro-batch is handled in ``foreachBatch`` with the same
batch operators the warehouse load uses, and progress lives in the stream's
checkpoint, so a restart after a stop resumes with the first unfinished
batch.  Every sink write is idempotent per batch (keyed anti-joins, or a
write to a folder named after the batch id), so a batch replayed after a
failure neither loses nor repeats a row.  No watermark is used: no row is
ever dropped for being late.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.functions.columns import fits_decimal, iso_week_key, line_amount, month_key
from retailyard.model import BRANCH_TABLES, EXTRACT_SCHEMAS
from retailyard.operators.current import keep_first
from retailyard.operators.mart import weekly_sales
from retailyard.plans.load import FACT_PARTITION, Warehouse, load_staged, merge_snapshot
from retailyard.operators.quality import stage
from retailyard.plans.stage import writer_to
from retailyard.session import fresh_dir, prepare
from retailyard.sources.store import latest_version, read_table, write_version

TABLE_COLUMN = "_table"
REGISTRY = "branch_registry"


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A branch table as a stream: new files ``<table>.parquet`` or ``<table>.<batch>.parquet``
    under ``folder``, or in a folder of such a name, are arriving rows.

    The dot after the table name keeps ``branch_sale`` from matching
    ``branch_sale_item`` files.
    """
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}.*parquet")


def change_stream(spark: SparkSession, folder: str, tables: tuple[str, ...],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Several branch tables as one stream of rows tagged with their table.

    The union keeps one checkpoint and one batch sequence for all tables, so
    a batch can hold a line together with the parents that arrived with it.
    """
    parts = [read_stream(spark, folder, t, max_files_per_trigger)
             .withColumn(TABLE_COLUMN, F.lit(t)) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _split(batch: DataFrame, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    return {t: batch.where(F.col(TABLE_COLUMN) == t).select(*EXTRACT_SCHEMAS[t].fieldNames())
            for t in tables}


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def write_once(df: DataFrame, path: str) -> None:
    """Write a batch's output to its own folder; a replayed batch finds the
    folder committed and leaves it as it is."""
    if read_table(df.sparkSession, path) is not None:
        return
    df.write.mode("errorifexists").parquet(path)


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --- facts ---------------------------------------------------------------------------


def fact_sink(spark: SparkSession, root: str):
    """The ``foreachBatch`` handler that keeps the warehouse current.

    Arrived rows are appended to the branch change log (one folder per batch
    id, so a replayed batch is not logged twice); the log's current rows are
    staged and loaded exactly as a batch load does, so a line waits, however
    long, until its branch is registered and its sale, customer and product are
    there and valid, and each line is appended once (the fact load skips known
    uids).  A branch keeps its first registration.
    """
    wh = Warehouse(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = {}
        for t, rows in _split(batch, (REGISTRY, *BRANCH_TABLES)).items():
            write_once(rows, wh.path(f"_changes/{t}/batch={batch_id}"))
            log[t] = spark.read.schema(EXTRACT_SCHEMAS[t]).parquet(wh.path(f"_changes/{t}"))
        registry = keep_first(log[REGISTRY], ["branch_key"], ["batch", "branch_name", "database_name"]).drop("batch")
        snapshot = {t: log[t].drop("batch") for t in BRANCH_TABLES}
        staged = stage(snapshot, writer_to(spark, wh.path(f"_staging/batch={batch_id}-{_stamp()}")))
        load_staged(wh, staged.valid, registry, _now())

    return handle


def _stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")


def run_fact_stream(spark: SparkSession, folder: str, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file of the registry and the branch tables under ``folder`` into the warehouse at ``root``."""
    prepare(spark)
    stream = change_stream(spark, folder, (REGISTRY, *BRANCH_TABLES), max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(fact_sink(spark, root)),
         f"{root}/_checkpoints/facts")
    return Warehouse(spark, root).read("fact_sales")


def stream_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table kept current from the branch tables read as one change stream."""
    prepare(spark)
    root = fresh_dir(spark, "stream-warehouse")
    facts = run_fact_stream(spark, tables_dir, root)
    from retailyard.operators.warehouse import FACT_COLUMNS
    return facts.select(*FACT_COLUMNS)


# --- weekly mart ---------------------------------------------------------------------


def mart_sink(spark: SparkSession, wh_root: str, mart_path: str):
    """``foreachBatch`` handler revising the weeks that arriving facts fall into.

    Touched (week, branch) pairs are recomputed from all facts of those weeks
    (reading only their months) and the mart is committed as a new version
    with those rows replaced, so a late line revises its own week and no
    other.
    """
    wh = Warehouse(spark, wh_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = F.trunc(F.to_date("sale_date"), "week")
        touched = (batch.select(start.alias("ws")).distinct()
                   .select(iso_week_key("ws").alias("week_key"),
                           month_key("ws").alias("m1"), month_key(F.date_add("ws", 6)).alias("m2"))
                   .collect())                           # bounded by the weeks in one batch
        if not touched:
            return
        weeks = sorted({r["week_key"] for r in touched})
        months = sorted({r["m1"] for r in touched} | {r["m2"] for r in touched})
        facts = wh.read("fact_sales").where(F.col(FACT_PARTITION).isin(months))
        fresh = weekly_sales(facts, wh.read("dim_product")).where(F.col("week_key").isin(weeks))
        current = latest_version(spark, mart_path)
        rows = fresh.drop("product_key")
        if current is not None:
            rows = current.where(~F.col("week_key").isin(weeks)).unionByName(rows)
        write_version(rows, mart_path, partition_by=["week_key"])

    return handle


def stream_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly mart maintained from the fact stream that stream_fact_sales writes."""
    prepare(spark)
    root = fresh_dir(spark, "stream-warehouse")
    run_fact_stream(spark, tables_dir, root)
    mart_path = f"{root}/mart/fact_weekly_sales"
    facts = spark.readStream.schema(Warehouse(spark, root).read("fact_sales").schema) \
        .parquet(f"{root}/fact_sales")
    _run(facts.writeStream.foreachBatch(mart_sink(spark, root, mart_path)),
         f"{root}/_checkpoints/mart")
    return latest_version(spark, mart_path).select(
        "week_key", "branch_key", "product_uid", "total_quantity", "total_revenue", "sales_count")


# --- quality -------------------------------------------------------------------------


def line_violations(lines: DataFrame) -> DataFrame:
    """(rule, column_name, branch_key, id) for each rule a sale line breaks on its own."""
    checks = []
    for c in ("quantity", "unit_price", "sale_id", "product_id", "sale_item_uid", "modified_date"):
        checks.append((F.col(c).isNull(), "not_null", c))
    checks.append((F.col("quantity") <= 0, "range", "quantity"))
    checks.append((F.col("unit_price") < 0, "range", "unit_price"))
    checks.append((~fits_decimal("unit_price", 12), "precision", "unit_price"))
    checks.append((~fits_decimal(line_amount(), 14), "precision", "line_total"))
    flags = F.array_compact(F.array(*[
        F.when(F.coalesce(c, F.lit(False)), F.struct(F.lit(r).alias("rule"), F.lit(n).alias("column_name")))
        for c, r, n in checks]))
    return (lines.select("branch_key", "id", F.explode(flags).alias("v"))
            .select("v.rule", "v.column_name", "branch_key", "id"))


def stream_quality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of sale-line rule violations, with offending lines quarantined.

    Violations are de-duplicated by (rule, column, branch_key, id) in the
    stream's state, so a line arriving twice counts once, and counted per
    rule and column; the quarantine receives every violating line as it
    arrives.
    """
    prepare(spark)
    root = fresh_dir(spark, "stream-quality")
    lines = read_stream(spark, tables_dir, "branch_sale_item")

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        bad = batch.join(line_violations(batch).select("branch_key", "id").distinct(),
                         ["branch_key", "id"], "left_semi")
        write_once(bad, f"{root}/quarantine/batch={batch_id}")

    _run(lines.writeStream.foreachBatch(quarantine), f"{root}/_checkpoints/quarantine")
    counts = (line_violations(lines).dropDuplicates(["rule", "column_name", "branch_key", "id"])
              .groupBy("rule", "column_name").agg(F.count(F.lit(1)).alias("violating_lines")))
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{root}/counts/batch={batch_id}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish),
         f"{root}/_checkpoints/counts")
    runs = read_table(spark, f"{root}/counts")
    last = runs.agg(F.max("batch")).first()[0]
    return runs.where(F.col("batch") == last).select("rule", "column_name", "violating_lines")


# --- snapshot ------------------------------------------------------------------------


def stream_branch_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A current snapshot of the customer table kept from its change stream.

    Each batch is merged by (branch_key, id): a later change stamp replaces
    the stored row, an unknown key is added, nothing is deleted, and the
    result is committed as a new snapshot version.  Because the merge keeps
    the latest version, arrival order never changes the result.
    """
    prepare(spark)
    root = fresh_dir(spark, "stream-snapshot")
    path = f"{root}/branch_customer"

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_version(merge_snapshot(latest_version(spark, path), batch), path)

    _run(read_stream(spark, tables_dir, "branch_customer").writeStream.foreachBatch(merge),
         f"{root}/_checkpoints/snapshot")
    return latest_version(spark, path).select(*EXTRACT_SCHEMAS["branch_customer"].fieldNames())


