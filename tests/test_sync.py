"""Regular runs: what they read and add, and how a stopped run is made good."""

from __future__ import annotations

import duckdb
import pytest
from comparison import ODD, SMALL
from retailyard.model import BRANCH_TABLES
from retailyard.plans import jobs, load
from retailyard.session import fresh_dir
from retailyard.sources.extracts import changed_before


def stored_and_read(folder: str) -> dict[tuple[int, int], tuple[int, int]]:
    """Rows seen and rows read per run and branch, counted from the files."""
    con, out = duckdb.connect(), {}
    con.execute("SET TimeZone = 'UTC'")
    for table in BRANCH_TABLES:
        con.execute(f"CREATE OR REPLACE TABLE t AS SELECT branch_key, modified_date m FROM read_parquet('{folder}/{table}.parquet')")
        before = None
        for run, until in enumerate(jobs.SYNC_UNTIL, 1):
            seen = f"m < '{until or '9999-01-01'}'"
            since = ("AND m >= coalesce((SELECT max(m) FROM t p WHERE p.branch_key = t.branch_key AND "
                     + before + "), TIMESTAMP '1900-01-01') - INTERVAL 2 DAY") if before else ""
            for column, where in enumerate((seen, f"{seen} {since}")):
                for branch, n in con.execute(f"SELECT branch_key, count(*) FROM t WHERE {where} GROUP BY 1").fetchall():
                    counts = out.setdefault((run, branch), [0, 0])
                    counts[column] += n
            before = seen
    return {k: tuple(v) for k, v in out.items()}


def loaded_in_full(spark, folder: str) -> dict[tuple[int, int], int]:
    """Facts that full loads of the same rows, one after another, add per run and branch."""
    t, root, out, before = jobs.tables(spark, folder), fresh_dir(spark, "test-full"), {}, 0
    for run, until in enumerate(jobs.SYNC_UNTIL[:3], 1):
        load.load_warehouse(spark, changed_before(t, until) if until else t, root, jobs.AS_OF, set_aside=True)
        facts = load.Warehouse(spark, root).read("fact_sales")
        out |= {(run, r["branch_key"]): r["count"]
                for r in facts.where(f"sale_item_key > {before}").groupBy("branch_key").count().collect()}
        before = facts.count()
    return out


@pytest.mark.parametrize("folder", [ODD])
def test_runs_read_and_add_only_what_is_new(spark, folder):
    got = {(r["run"], r["branch_key"]): r for r in jobs.sync_branches(spark, folder).collect()}
    assert len(got) == 4 * jobs.tables(spark, folder)["branch_registry"].count()
    counted = stored_and_read(folder)
    assert {k: (r["rows_stored"], r["rows_read"]) for k, r in got.items()} == {k: counted.get(k, (0, 0)) for k in got}
    assert all(r["facts_added"] == r["weeks_refreshed"] == 0 for (run, _), r in got.items() if run == 4)
    assert {k: r["facts_added"] for k, r in got.items() if r["facts_added"]} == loaded_in_full(spark, folder)
    waiting = jobs.held_back_lines(spark, folder).groupBy("branch_key").count().collect()
    assert {b: r["lines_waiting"] for (run, b), r in got.items() if run == 3 and r["lines_waiting"]} == {
        r["branch_key"]: r["count"] for r in waiting}


def test_held_back_lines_are_logged(spark):
    wh = jobs.warehouse(spark, SMALL)
    logged = {r["held_back"] for r in wh.read("_runs").collect()}
    assert logged == {jobs.held_back_lines(spark, SMALL).count()} != {0}
