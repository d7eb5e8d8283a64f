"""Estimated customers and sales over any weeks, from the weekly summaries."""

from __future__ import annotations

import pytest
from comparison import MEDIUM, ODD, SMALL, duck
from retailyard.operators.warehouse_sql import ACTIVE_CUSTOMERS_SQL
from retailyard.plans import jobs


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
def test_estimates_are_close_to_exact_counts(spark, folder):
    exact = {r[:2]: r[2:] for r in duck(ACTIVE_CUSTOMERS_SQL, folder)}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.active_customers(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for key, counts in found.items():
        assert counts == pytest.approx(exact[key], rel=0.05), key
