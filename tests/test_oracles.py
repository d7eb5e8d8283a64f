"""Jobs compared with plain SQL over the same tables, on clean and odd data."""

from __future__ import annotations

import pytest

from comparison import ODD, SMALL, same_rows
from retailyard.operators import quality_sql as Q
from retailyard.operators import reports_sql as R
from retailyard.plans import jobs

CASES = {
    "check_not_null": (jobs.check_not_null, Q.NULL_VIOLATIONS_SQL),
    "check_ranges": (jobs.check_ranges, Q.RANGE_VIOLATIONS_SQL),
    "check_type_bounds": (jobs.check_type_bounds, Q.BOUND_VIOLATIONS_SQL),
    "check_unique": (jobs.check_unique, Q.DUPLICATE_KEYS_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, Q.ORPHANS_SQL),
    "validate_branch_extracts": (jobs.validate_branch_extracts, Q.BROKEN_RULES_SQL),
    "stage_branch_extracts": (jobs.stage_branch_extracts, Q.STAGE_COUNTS_SQL),
    "quarantine_summary": (jobs.quarantine_summary, Q.QUARANTINE_SUMMARY_SQL),
    "held_back_lines": (jobs.held_back_lines, R.HELD_BACK_LINES_SQL),
    "empty_sales": (jobs.empty_sales, R.EMPTY_SALES_SQL),
    "sale_totals": (jobs.sale_totals, R.SALE_TOTALS_SQL),
    "weeks_to_refresh": (jobs.weeks_to_refresh, R.WEEKS_TO_REFRESH_SQL),
    "weekly_discounts": (jobs.weekly_discounts, R.WEEKLY_DISCOUNTS_SQL),
    "refresh_horizon": (jobs.refresh_horizon, R.REFRESH_HORIZON_SQL),
    "late_arrivals": (jobs.late_arrivals, R.LATE_ARRIVALS_SQL),
    "cross_branch_uid_conflicts": (jobs.cross_branch_uid_conflicts,
                                   R.CROSS_BRANCH_UID_CONFLICTS_SQL),
    "dedupe_keep_first": (jobs.dedupe_keep_first, R.DEDUPE_KEEP_FIRST_SQL),
    "line_total": (jobs.line_total, R.LINE_TOTAL_SQL),
    "touch_modified": (jobs.touch_modified, R.TOUCH_MODIFIED_SQL),
    "audit_stamp": (jobs.audit_stamp, R.AUDIT_STAMP_SQL),
    "branch_scan": (jobs.branch_scan, R.BRANCH_SCAN_SQL),
    "branch_union": (jobs.branch_union, R.BRANCH_UNION_SQL),
    "incremental_extract": (jobs.incremental_extract, R.INCREMENTAL_EXTRACT_SQL),
    "high_water_marks": (jobs.high_water_marks, R.HIGH_WATER_MARKS_SQL),
    "merge_branch_snapshot": (jobs.merge_branch_snapshot, R.MERGE_BRANCH_SNAPSHOT_SQL),
    "stratified_thinning": (jobs.stratified_thinning, R.STRATIFIED_THINNING_SQL),
    "delete_restrict": (jobs.delete_restrict, R.DELETE_RESTRICT_SQL),
    "delete_cascade": (jobs.delete_cascade, R.DELETE_CASCADE_SQL),
    "conform_schema": (jobs.conform_schema, R.CONFORM_SCHEMA_SQL),
    "popularity_weight": (jobs.popularity_weight, R.POPULARITY_WEIGHT_SQL),
}


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    same_rows(job(spark, folder), sql, folder)
