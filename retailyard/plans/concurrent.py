"""Submitting independent Spark jobs together.

A load has steps that do not depend on each other (judging the customer,
category and product tables; appending several dimensions).  Submitting them
from separate threads lets Spark schedule their tasks side by side instead of
leaving the cluster idle between small jobs.  Steps that depend on each other
are still run in order by the caller.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(steps: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run the steps concurrently and return their results by name.

    The first failure is raised after all steps have finished.
    """
    if len(steps) <= 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}
