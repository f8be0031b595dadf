"""Test that jobs return the same rows when Spark recomputes lost shuffle output."""

import pytest

from bookmart.queries import loads, models, reports
from tests.outages import assert_recovers_from_failures

QUERIES = [
    loads.upsert_batches_in_order,
    models.fact_bookings_merge,
    reports.customer_identity_groups,
    reports.worker_busy_spells,
]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    assert_recovers_from_failures(query, spark, str(data_root / "sf0.001"))
