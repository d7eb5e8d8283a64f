"""Warehouse load jobs: full load, incremental load and monthly backfill.

A load validates the branch extracts, writes the clean current rows once as a
staged snapshot (so checks, key assignment and every write see the same
rows), then appends dimensions and the bridge before dates and facts.  Every
append is an anti-join against what the warehouse holds, so a load stopped at
any point is finished by running it again, and a rerun adds nothing.

Incremental runs read only rows changed since each table's and branch's
mark (with an overlap), merge them into the stored branch snapshot and load
from that snapshot.  The snapshot holds the current version of every row, so
a late line still finds its sale loaded months before.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailyard.functions.columns import ts
from retailyard.model import BRANCH_TABLES, EXTRACT_SCHEMAS, WAREHOUSE_TABLES
from retailyard.operators import warehouse as W
from retailyard.operators.current import Keep, current_rows, looked_up
from retailyard.operators.quality import Staged, stage
from retailyard.plans.concurrent import run_together
from retailyard.plans.stage import writer_to
from retailyard.operators.reports import held_back_lines
from retailyard.session import prepare
from retailyard.sources.extracts import changed_since
from retailyard.sources.store import append, latest_version, read_table, write_version


class DataQualityError(RuntimeError):
    """Raised when extracts break rules and the load was not asked to set them aside."""


@dataclass
class Warehouse:
    """The warehouse as a folder of Parquet tables.

    With ``base``, it starts as a copy of the warehouse stored there, whose files
    are read in place; only what is added goes to ``root``.
    """

    spark: SparkSession
    root: str
    base: str | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        parts = [read_table(self.spark, f"{root}/{table}") for root in (self.base, self.root) if root]
        parts = [p for p in parts if p is not None]
        return reduce(DataFrame.unionByName, parts) if parts else None


@dataclass
class LoadResult:
    run_id: str
    rows_added: dict[str, int]
    held_back: int
    rejected: int
    staged_dir: str
    read_dir: str | None = None

    def report(self, spark: SparkSession) -> DataFrame:
        """(table_name, rows_added), one row per warehouse table."""
        rows = [(t, int(self.rows_added.get(t, 0))) for t in WAREHOUSE_TABLES]
        return spark.createDataFrame(rows, "table_name string, rows_added bigint")


FACT_PARTITION = "sale_month"


def quarantine_rows(staged: Staged) -> DataFrame:
    """Rejected rows of every table in one shape: table, key, rules broken and
    the row itself as JSON."""
    frames = [df.select(F.lit(t).alias("table_name"), "branch_key", "id",
                        F.col("violations").alias("violations"),
                        F.to_json(F.struct(*[c for c in df.columns if c != "violations"]))
                        .alias("row"))
              for t, df in staged.rejected.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_staged(wh: Warehouse, valid: dict[str, DataFrame], registry: DataFrame,
                as_of: str | datetime,
                candidates: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Append what the valid branch rows add to the warehouse.

    The six dimensions first, written as concurrent jobs; then, reading their
    keys back, the bridge and the facts, also together.  Returns rows added
    per table.

    ``candidates`` (by default ``valid``) are the rows that may bring new
    uids; ``valid`` is also used to look parents up.
    """
    new = candidates or valid
    lists = writer_to(wh.spark, wh.path(f"_staging/load={uuid.uuid4().hex[:12]}"))
    dims = {
        "dim_branch": lambda: W.branch_dimension(registry, wh.read("dim_branch"), as_of),
        "dim_customer": lambda: W.load_dim_customer(new["branch_customer"], registry,
                                                    wh.read("dim_customer"), as_of),
        "dim_category": lambda: W.load_dim_category(new["branch_category"], registry,
                                                    wh.read("dim_category"), as_of),
        "dim_product": lambda: W.load_dim_product(new["branch_product"], registry,
                                                  wh.read("dim_product"), as_of),
        "dim_sale": lambda: W.load_dim_sale(new["branch_sale"], registry, wh.read("dim_sale"), lists.keep),
        "dim_date": lambda: W.load_dim_date(new["branch_sale"], wh.read("dim_date"), as_of),
    }
    # The dimensions do not depend on each other; the bridge and the facts
    # need their keys, so they follow once all dimensions are written.
    added: dict[str, int] = run_together(
        {name: (lambda name=name, rows=rows: append(rows(), wh.path(name)))
         for name, rows in dims.items()})
    dim_product, dim_category = wh.read("dim_product"), wh.read("dim_category")
    args = (new["branch_sale_item"], valid["branch_sale"], valid["branch_customer"],
            valid["branch_product"], registry, wh.read("dim_sale"), wh.read("dim_customer"),
            dim_product, wh.read("fact_sales"))

    def bridge() -> int:
        return append(W.load_bridge(new["branch_product_category"], valid["branch_product"],
                                    valid["branch_category"], registry, dim_product, dim_category,
                                    wh.read("dim_product_category"), as_of),
                      wh.path("dim_product_category"))

    def fact_rows() -> int:
        return append(W.resolve_lines(*args, keep=lists.keep), wh.path("fact_sales"), partition_by=[FACT_PARTITION],
                      sort_within=["branch_key", "sale_date"], finish=lambda rows: W.fact_columns(rows, as_of))

    added.update(run_together({"dim_product_category": bridge, "fact_sales": fact_rows}))
    return added


def held_back(judged: dict[str, DataFrame], keep: Keep) -> DataFrame:
    """Current lines that wait for their sale, customer or product, whether or not they break other rules.

    A line without one of them is always rejected, so only rejected lines and their sales are compared.
    """
    lines = judged["branch_sale_item"].where(F.size("_violations") > 0)
    wanted = lines.select("branch_key", F.col("sale_id").alias("id")).distinct()
    sales = judged["branch_sale"].join(looked_up(wanted, keep, f"waiting-{uuid.uuid4().hex[:12]}"), ["branch_key", "id"], "left_semi")
    return held_back_lines(lines, sales, judged["branch_customer"], judged["branch_product"])


RUN_LOG_SCHEMA = ("run_id string, label string, as_of string, table_name string, "
                  "rows_added bigint, held_back bigint, rejected bigint")


def _text(value: str | datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, datetime) else str(value)


def _log_run(wh: Warehouse, result: LoadResult, label: str, as_of: str | datetime) -> None:
    """Append the run's counts to the run log; a month or run is complete
    once its rows are here."""
    rows = [(result.run_id, label, _text(as_of), t, int(result.rows_added.get(t, 0)),
             int(result.held_back), int(result.rejected)) for t in WAREHOUSE_TABLES]
    (wh.spark.createDataFrame(rows, RUN_LOG_SCHEMA)
     .withColumn("as_of", F.col("as_of").cast("timestamp"))
     .coalesce(1).write.mode("append").parquet(wh.path("_runs")))


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   as_of: str | datetime, set_aside: bool = False,
                   label: str | None = None, base: str | None = None) -> LoadResult:
    """Load every registered branch into the warehouse at ``root``, which may extend one at ``base``.

    ``tables`` holds the extracts (``branch_registry`` and the six branch
    tables).  Current rows that break a rule stop the load before any
    warehouse write, unless ``set_aside`` is chosen: then they are written to
    the run's quarantine and the valid rows are loaded.
    """
    prepare(spark)
    wh = Warehouse(spark, root, base)
    run_id = uuid.uuid4().hex[:12]
    staged_dir = wh.path(f"_staging/run={run_id}")
    # Judged rows are written once; checks, keys and every write read them.
    judged = writer_to(spark, f"{staged_dir}/judged")
    staged = stage(tables, judged)
    rejected = sum(judged.rejected.values())
    if rejected and not set_aside:
        raise DataQualityError(f"{rejected} current branch rows break data-quality rules")
    if rejected:
        append(quarantine_rows(staged), f"{staged_dir}/quarantine")
    valid = staged.valid
    added = load_staged(wh, valid, tables["branch_registry"], as_of)
    held = held_back({t: spark.read.parquet(f"{staged_dir}/judged/{t}") for t in BRANCH_TABLES}, judged.keep).count()
    result = LoadResult(run_id, added, held, rejected or 0, staged_dir)
    _log_run(wh, result, label or run_id, as_of)
    return result


# --- incremental ---------------------------------------------------------------------


def merge_snapshot(snapshot: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Upsert changed rows into a branch snapshot by (branch_key, id).

    A row replaces the stored one when its change stamp is later; unknown keys
    are added; nothing is deleted.
    """
    rows = changed if snapshot is None else snapshot.unionByName(changed)
    return current_rows(rows)


def incremental_run(spark: SparkSession, extracts: dict[str, DataFrame], root: str,
                    as_of: str | datetime, lookback: timedelta = timedelta(days=2),
                    set_aside: bool = False, label: str | None = None) -> LoadResult:
    """One incremental load: read what changed since the last run, stage, load.

    Each branch is read from the latest change stamp seen, less an overlap, and
    once: what was read is stored (``read_dir`` of the result) before it is
    compared.  Rows of the overlap that are stored already are no changes.  Lines held
    back for a missing parent are kept, and load once the parent arrives, so
    no source is read again for them.  The rows read are appended to the
    branch change log.  The first run (or a run after the registry changed)
    stages everything; later runs judge the changes together with the rows
    known before (see :mod:`retailyard.plans.incremental`), and a run without
    changes stops there.  Marks and judged state are written only after the
    load, so a stopped run is simply run again.
    """
    from retailyard.plans import incremental as I

    prepare(spark)
    wh = Warehouse(spark, root)
    registry = extracts["branch_registry"]
    marks_df = latest_version(spark, wh.path("_marks"))
    marks: dict[str, dict[int, str]] = {}
    if marks_df is not None:
        text = marks_df.select("table_name", "branch_key",
                               F.date_format("latest", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("mark"))
        for r in text.collect():          # one row per table and branch
            if r["mark"] is not None:
                marks.setdefault(r["table_name"], {})[int(r["branch_key"])] = r["mark"]
    overlap = int(lookback.total_seconds())
    changed = {t: changed_since(extracts[t], marks.get(t), overlap) for t in BRANCH_TABLES}
    state = I.load_state(spark, root, registry)
    run_id = uuid.uuid4().hex[:12]

    def land(rows: dict[str, DataFrame], folder: str) -> tuple[dict[str, int], dict[str, DataFrame]]:
        counts = run_together({t: (lambda t=t: append(rows[t], f"{folder}/{t}")) for t in BRANCH_TABLES})
        return counts, {t: spark.read.schema(rows[t].schema).parquet(f"{folder}/{t}") for t in BRANCH_TABLES}

    # The log keeps every change; in a first run all rows are changes.
    log_dir = wh.path(f"_changes/run={run_id}")
    read_dir = log_dir if state is None else wh.path(f"_read/run={run_id}")
    read, changed = land(changed, read_dir)
    if state is not None:
        read, changed = land({t: df.subtract(changed_since(state[t].select(*df.columns), marks.get(t), overlap))
                              for t, df in changed.items()}, log_dir)

    if state is not None and not any(read.values()):
        held = latest_version(spark, wh.path("_state/held_back")).count()
        result = LoadResult(run_id, dict.fromkeys(WAREHOUSE_TABLES, 0), held, 0, log_dir, read_dir)
        _log_run(wh, result, label or run_id, as_of)
        return result
    if state is None:
        log = {t: spark.read.schema(EXTRACT_SCHEMAS[t]).parquet(wh.path("_changes/*/" + t))
               .select(*EXTRACT_SCHEMAS[t].fieldNames()) for t in BRANCH_TABLES}
        result = load_warehouse(spark, dict(log, branch_registry=registry), root, as_of,
                                set_aside=set_aside, label=label)
        judged_dir = f"{result.staged_dir}/judged"
        writer = writer_to(spark, judged_dir)
        judged = {t: spark.read.parquet(f"{judged_dir}/{t}") for t in BRANCH_TABLES}
    else:
        staged_dir = wh.path(f"_staging/run={run_id}")
        judged_dir = f"{staged_dir}/judged"
        writer = writer_to(spark, judged_dir)
        judged, candidates, valid, bad = I.stage_changes(state, changed, writer)
        quarantine = quarantine_rows(Staged({}, {}, bad))
        rejected = quarantine.count() if any(writer.rejected.values()) else 0
        if rejected and not set_aside:
            raise DataQualityError(f"{rejected} current branch rows break data-quality rules")
        if rejected:
            append(quarantine, f"{staged_dir}/quarantine")
        added = load_staged(wh, valid, registry, as_of, candidates=candidates)
        result = LoadResult(run_id, added, 0, rejected, staged_dir)
    held_path = write_version(held_back(judged, writer.keep), wh.path("_state/held_back"))
    result.read_dir = read_dir
    if state is not None:
        result.held_back = spark.read.parquet(held_path).count()
        _log_run(wh, result, label or run_id, as_of)
    I.save_state(spark, root, judged_dir, registry)
    write_version(next_marks(marks_df, changed, spark.read.parquet(held_path)), wh.path("_marks"))
    return result


def next_marks(previous: DataFrame | None, changed: dict[str, DataFrame],
               held: DataFrame) -> DataFrame:
    """Marks after a run: the latest change stamp seen per table and branch
    (the previous one or this run's newest), and for sale lines never past
    the earliest line still held back."""
    frames = []
    for t in BRANCH_TABLES:
        frames.append(changed[t].groupBy("branch_key").agg(F.max("modified_date").alias("latest"))
                      .select(F.lit(t).alias("table_name"), "branch_key", "latest"))
    latest = frames[0]
    for f in frames[1:]:
        latest = latest.unionByName(f)
    if previous is not None:
        latest = latest.unionByName(previous.select("table_name", "branch_key", "latest"))
    latest = latest.groupBy("table_name", "branch_key").agg(F.max("latest").alias("latest"))
    first_held = (held.groupBy("branch_key").agg(F.min("modified_date").alias("held"))
                  .withColumn("table_name", F.lit("branch_sale_item")))
    return (latest.join(first_held, ["table_name", "branch_key"], "left")
            .withColumn("mark", F.least("latest", "held"))
            .select("table_name", "branch_key", "latest", "mark"))


def completed_labels(wh: Warehouse) -> set[str]:
    log = wh.read("_runs")
    if log is None:
        return set()
    return {r[0] for r in log.select("label").distinct().collect()}


def month_starts(first: datetime, last: datetime) -> list[datetime]:
    """First instant of every month from that of ``first`` through that of ``last``."""
    cur = datetime(first.year, first.month, 1)
    out = []
    while cur <= last:
        out.append(cur)
        cur = datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def next_month(m: datetime) -> datetime:
    return datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)


def monthly_backfill(spark: SparkSession, extracts: dict[str, DataFrame], root: str,
                     lookback: timedelta = timedelta(days=2)) -> DataFrame:
    """Build the warehouse history month by month as incremental loads.

    Month m loads the rows changed before the first instant of month m+1,
    stamped with that instant.  Completed months are recorded in the run log,
    so after a stop the backfill resumes with the first missing month.
    Returns (month, table_name, rows_added) for every month.
    """
    prepare(spark)
    wh = Warehouse(spark, root)
    bounds = None
    for t in BRANCH_TABLES:
        b = extracts[t].agg(F.min("modified_date").alias("lo"), F.max("modified_date").alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    fmt = "yyyy-MM-dd HH:mm:ss"
    lo, hi = [datetime.fromisoformat(v) for v in bounds.agg(
        F.date_format(F.min("lo"), fmt), F.date_format(F.max("hi"), fmt)).first()]
    done = completed_labels(wh)
    for m in month_starts(lo, hi):
        label = m.strftime("%Y-%m")
        if label in done:
            continue
        upto = next_month(m)
        subset = {t: (df.where(F.col("modified_date") < ts(upto))
                      if "modified_date" in df.columns else df)
                  for t, df in extracts.items()}
        incremental_run(spark, subset, root, upto, lookback, set_aside=True, label=label)
    log = wh.read("_runs")
    return log.select(F.col("label").alias("month"), "table_name", "rows_added")
