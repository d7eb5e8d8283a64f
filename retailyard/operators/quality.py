"""Data-quality rules of the branch tables, evaluated as Spark jobs.

Parquet enforces none of the branch schema's constraints, so each becomes a
job that returns the offending rows.  The single-rule reports
(:func:`null_violations`, :func:`range_violations`, :func:`bound_violations`,
:func:`duplicate_keys`, :func:`orphans`) look at current rows in isolation;
:func:`validate` combines every rule and propagates invalidity through the
references (a sale of an invalid customer is itself invalid), and
:func:`stage` splits current rows into a clean snapshot and a quarantine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailyard.functions.columns import fits_decimal, line_amount
from retailyard.model import LOAD_ORDER, TABLES, TableSpec
from retailyard.operators.current import MOST_EXCEPTIONS, Keep, current_rows, set_apart

VIOLATION = "struct<rule:string,column_name:string>"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _amount(spec: TableSpec, column: str) -> Column:
    return line_amount() if column == "line_total" else F.col(column)


def _flags(conds: list[tuple[Column, str, str]]) -> Column:
    """Array of (rule, column) structs for the conditions that hold."""
    if not conds:
        return F.array().cast(f"array<{VIOLATION}>")
    return F.array_compact(F.array(*[
        F.when(c, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for c, rule, col in conds]))


def row_rules(spec: TableSpec) -> list[tuple[Column, str, str]]:
    """Rules judged on a row alone: required, length, precision, range.

    A null value passes every rule but ``not_null``.
    """
    conds: list[tuple[Column, str, str]] = []
    for c in spec.required:
        conds.append((F.col(c).isNull(), "not_null", c))
    for c, n in spec.max_length.items():
        conds.append((F.coalesce(F.char_length(c) > n, F.lit(False)), "length", c))
    for c, p in spec.precision.items():
        conds.append((F.coalesce(~fits_decimal(_amount(spec, c), p), F.lit(False)), "precision", c))
    for c, pred in spec.ranges:
        conds.append((F.coalesce(~F.expr(pred), F.lit(False)), "range", c))
    return conds


def current_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Current version of every branch table present in ``tables``."""
    return {t: current_rows(df) for t, df in tables.items() if t in TABLES}


# --- single-rule reports -------------------------------------------------------------


def null_violations(current: dict[str, DataFrame]) -> DataFrame:
    """(table_name, branch_key, id, column_name) for each required column that is null."""
    frames = []
    for t, df in current.items():
        spec = TABLES[t]
        names = F.array_compact(F.array(*[
            F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]))
        frames.append(df.select(F.lit(t).alias("table_name"), "branch_key", "id",
                                F.explode(names).alias("column_name")))
    return _union(frames)


def range_violations(current: dict[str, DataFrame]) -> DataFrame:
    """(table_name, branch_key, id, column_name, value) for each failed CHECK."""
    frames = []
    for t, df in current.items():
        spec = TABLES[t]
        for c, pred in spec.ranges:
            frames.append(df.where(~F.expr(pred)).select(
                F.lit(t).alias("table_name"), "branch_key", "id",
                F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
    return _union(frames)


def bound_violations(current: dict[str, DataFrame]) -> DataFrame:
    """(table_name, branch_key, id, column_name, length): text over its length
    (with the length) and amounts over their precision (length null)."""
    frames = []
    for t, df in current.items():
        spec = TABLES[t]
        items = []
        for c, n in spec.max_length.items():
            items.append(F.when(F.char_length(c) > n, F.struct(
                F.lit(c).alias("column_name"), F.char_length(c).alias("length"))))
        for c, p in spec.precision.items():
            items.append(F.when(~fits_decimal(_amount(spec, c), p), F.struct(
                F.lit(c).alias("column_name"), F.lit(None).cast("int").alias("length"))))
        if not items:
            continue
        frames.append(df.select(F.lit(t).alias("table_name"), "branch_key", "id",
                                F.explode(F.array_compact(F.array(*items))).alias("v"))
                      .select("table_name", "branch_key", "id", "v.column_name", "v.length"))
    return _union(frames)


def duplicate_keys(current: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_name, branch_key, key_value, occurrences) for every
    branch-local unique key value held by more than one current row.

    A composite key is named and printed with its parts joined by ``:``.
    """
    frames = []
    for t, df in current.items():
        for _, cols in TABLES[t].unique:
            keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            frames.append(
                keyed.groupBy("branch_key", *cols).count().where("count > 1").select(
                    F.lit(t).alias("table_name"), F.lit(":".join(cols)).alias("key_name"),
                    "branch_key",
                    F.concat_ws(":", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                    F.col("count").alias("occurrences")))
    return _union(frames)


def orphans(current: dict[str, DataFrame]) -> DataFrame:
    """(table_name, branch_key, id, column_name, missing_id) for each reference
    whose parent id has no current row in the same branch."""
    frames = []
    for t, df in current.items():
        for fk in TABLES[t].references:
            if fk.parent not in current:
                continue
            parent = current[fk.parent].select("branch_key", F.col("id").alias(fk.column))
            frames.append(
                df.where(F.col(fk.column).isNotNull())
                .join(parent, ["branch_key", fk.column], "left_anti")
                .select(F.lit(t).alias("table_name"), "branch_key", "id",
                        F.lit(fk.column).alias("column_name"),
                        F.col(fk.column).alias("missing_id")))
    return _union(frames)


# --- full validation -----------------------------------------------------------------


def _with_unique_flags(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag rows repeating a unique value of a current row with a lower id.

    Only repeated values are collected (grouped with map-side combine), and
    the rows are joined to that list; when it is small AQE broadcasts it, so
    the table is not shuffled again for this rule.
    """
    for report_col, cols in spec.unique:
        cols = list(cols)
        first = f"_first_{report_col}"
        repeated = (df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                    .groupBy("branch_key", *cols)
                    .agg(F.min("id").alias(first), F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1").drop("_n"))
        # A null-safe match puts no filter on one side only, so both sides share one shuffle of the current rows.
        held = repeated.withColumnsRenamed({c: f"_held_{c}" for c in ("branch_key", *cols)})
        same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_held_{c}") for c in cols])
        later = F.col("branch_key").isNotNull() & (F.col("id") > F.col(first))
        df = (df.join(held, F.col("branch_key").eqNullSafe(F.col("_held_branch_key")) & same, "left")
              .withColumn("_violations", F.concat("_violations", _flags(
                  [(F.coalesce(later, F.lit(False)), "unique", report_col)])))
              .drop(first, "_held_branch_key", *[f"_held_{c}" for c in cols]))
    return df


def _with_reference_flags(df: DataFrame, spec: TableSpec,
                          valid_keys: dict[str, DataFrame]) -> DataFrame:
    """Flag references whose parent row is missing or invalid."""
    for fk in spec.references:
        ok = f"_ok_{fk.column}"
        parent = valid_keys[fk.parent].select(
            "branch_key", F.col("id").alias(fk.column), F.lit(True).alias(ok))
        df = (df.join(parent, ["branch_key", fk.column], "left")
              .withColumn("_violations", F.concat("_violations", _flags(
                  [(F.col(fk.column).isNotNull() & F.col(ok).isNull(), "foreign_key", fk.column)])))
              .drop(ok))
    return df


Materialise = Callable[[str, DataFrame], DataFrame]


def _judge_unique(stored: DataFrame, spec: TableSpec, keep: Keep) -> DataFrame:
    """Current rows of a table with the rules judged on a row alone or by unique values.

    Few rows have a second version or share a unique value, and just these
    are grouped and compared.
    """
    values = [F.struct("branch_key", "id")]
    for _, cols in spec.unique:
        there = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        values.append(F.when(there, F.struct("branch_key", *cols)))
    alone, shared = set_apart(stored, values, keep, f"{spec.name}-repeated")
    parts = []
    if alone is not None:
        parts.append(alone.withColumn("_violations", _flags(row_rules(spec))))
    if shared is not None:
        parts.append(_with_unique_flags(current_rows(shared).withColumn("_violations", _flags(row_rules(spec))), spec))
    return _union(parts)


def _judge_references(df: DataFrame, stored: DataFrame, spec: TableSpec, valid_keys: dict[str, DataFrame],
                      keep: Keep) -> DataFrame:
    """Flag references whose parent row is missing or invalid, found by a list of such parents.

    Only the different references are shuffled to make the list, not the rows.
    """
    for fk in spec.references:
        parent = valid_keys[fk.parent].select("branch_key", F.col("id").alias(fk.column))
        used = stored.select("branch_key", fk.column).where(F.col(fk.column).isNotNull()).distinct()
        missing, n_missing = keep(f"{spec.name}-{fk.column}-missing", used.join(parent, ["branch_key", fk.column], "left_anti"))
        if n_missing == 0:
            continue
        missing = missing.select(F.col("branch_key").alias("_branch"), F.col(fk.column).alias("_missing"))
        if n_missing <= MOST_EXCEPTIONS:
            missing = F.broadcast(missing)
        df = (df.join(missing, F.col("branch_key").eqNullSafe(F.col("_branch"))
                      & (F.col(fk.column) == F.col("_missing")), "left")
              .withColumn("_violations", F.concat("_violations", _flags(
                  [(F.col("_missing").isNotNull(), "foreign_key", fk.column)])))
              .drop("_branch", "_missing"))
    return df


def judge(current: dict[str, DataFrame], materialise: Materialise | None = None,
          stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every current row with ``_violations``: the (rule, column_name) pairs it breaks.

    Tables are judged parents first, so a reference to an invalid parent
    counts as broken.  A row is valid when the array is empty.  With
    ``materialise`` (for example a write and re-read, or ``checkpoint``) each
    table's judgement is stored before its children use it, so a parent's
    validation runs once instead of once per child.  If it can also keep short
    lists (a method ``keep``) and the ``stored`` rows behind ``current`` are
    given, rows that break no rule are not shuffled.
    """
    keep = getattr(materialise, "keep", None) if stored is not None else None
    judged: dict[str, DataFrame] = {}
    valid_keys: dict[str, DataFrame] = {}
    for level in reference_levels([t for t in LOAD_ORDER if t in current]):

        def plan(t: str) -> DataFrame:
            spec = TABLES[t]
            if keep is not None:
                return _judge_references(_judge_unique(stored[t], spec, keep), stored[t], spec, valid_keys, keep)
            df = current[t].withColumn("_violations", _flags(row_rules(spec)))
            return _with_reference_flags(_with_unique_flags(df, spec), spec, valid_keys)

        if materialise is None:
            plans = {t: plan(t) for t in level}
        else:
            # Tables of one level do not depend on each other: store them together.
            from retailyard.plans.concurrent import run_together
            plans = run_together({t: (lambda t=t: materialise(t, plan(t))) for t in level})
        for t, df in plans.items():
            judged[t] = df
            valid_keys[t] = df.where(F.size("_violations") == 0).select("branch_key", "id")
    return judged


def reference_levels(tables: list[str]) -> list[list[str]]:
    """Tables grouped by depth in the reference graph: tables that reference
    nothing first, then tables whose parents are all in earlier groups."""
    depth: dict[str, int] = {}
    for t in LOAD_ORDER:
        parents = [fk.parent for fk in TABLES[t].references]
        depth[t] = 1 + max((depth[p] for p in parents), default=-1)
    out: dict[int, list[str]] = {}
    for t in tables:
        out.setdefault(depth[t], []).append(t)
    return [out[d] for d in sorted(out)]


def validate(tables: dict[str, DataFrame], materialise: Materialise | None = None) -> DataFrame:
    """(table_name, branch_key, id, rule, column_name): one row per current row,
    rule and column it breaks.  A clean extract yields no rows."""
    judged = judge(current_tables(tables), materialise, tables)
    return _union([
        df.select(F.lit(t).alias("table_name"), "branch_key", "id",
                  F.explode("_violations").alias("v"))
        .select("table_name", "branch_key", "id", "v.rule", "v.column_name")
        for t, df in judged.items()])


@dataclass
class Staged:
    """Result of staging the extracts.

    ``valid`` holds the current rows that break no rule, ``rejected`` the
    current rows that break some, with ``violations`` listing the rules;
    ``stored`` is the raw input, for counting.
    """

    stored: dict[str, DataFrame]
    valid: dict[str, DataFrame]
    rejected: dict[str, DataFrame]
    registry: DataFrame | None = None


def stage(tables: dict[str, DataFrame], materialise: Materialise | None = None) -> Staged:
    """Split current rows into valid rows and rejected rows (with their rules)."""
    stored = {t: df for t, df in tables.items() if t in TABLES}
    judged = judge(current_tables(stored), materialise, stored)
    valid = {t: df.where(F.size("_violations") == 0).drop("_violations") for t, df in judged.items()}
    rejected = {t: df.where(F.size("_violations") > 0).withColumnRenamed("_violations", "violations")
                for t, df in judged.items()}
    return Staged(stored, valid, rejected, tables.get("branch_registry"))


def stage_counts(staged: Staged, registry: DataFrame) -> DataFrame:
    """(table_name, branch_key, rows_read, current_rows, valid_rows, rejected_rows)
    for every branch table and registered branch, zeros where a branch has no rows."""
    frames = []
    for t in staged.stored:
        cur = staged.valid[t].select("branch_key", F.lit(1).alias("v")).unionByName(
            staged.rejected[t].select("branch_key", F.lit(0).alias("v")))
        counts = cur.groupBy("branch_key").agg(
            F.count(F.lit(1)).alias("current_rows"), F.sum("v").alias("valid_rows"))
        read = staged.stored[t].groupBy("branch_key").agg(F.count(F.lit(1)).alias("rows_read"))
        frames.append(
            registry.select(F.lit(t).alias("table_name"), "branch_key")
            .join(read, "branch_key", "left").join(counts, "branch_key", "left")
            .select("table_name", "branch_key",
                    F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
                    F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
                    F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows")))
    return _union(frames).withColumn("rejected_rows", F.col("current_rows") - F.col("valid_rows"))
