"""Run the declared data tests against the warehouse tables."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from bookmart.plans import assertions
from bookmart.plans.assertions import MART_TESTS, SOURCE_TESTS, DataTest
from bookmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Outcome(NamedTuple):
    """The result of one test. `failures` is None if a required table is missing."""

    table_name: str
    column_name: str
    test_name: str
    failures: int | None = None
    passed: bool = False


def run_data_tests(
    warehouse: Warehouse, tests: Sequence[DataTest] = SOURCE_TESTS + MART_TESTS
) -> list[Outcome]:
    """Run all tests in a single Spark query, so a failing test does not block the others."""
    runnable = [test for test in tests if all(map(warehouse.exists, test.tables))]
    rows = assertions.outcomes(runnable, warehouse.read).collect() if runnable else []
    results_by_label = {row[:3]: Outcome(*row) for row in rows}
    results = [results_by_label.get(test.label, Outcome(*test.label)) for test in tests]
    for table, column, name, failures, passed in results:
        if not passed:
            log.warning(
                "Test %s of %s.%s failed: %s",
                name,
                table,
                column,
                failures or "no table",
            )
    return results


def all_passed(results: Sequence[Outcome]) -> bool:
    return all(result.passed for result in results)
