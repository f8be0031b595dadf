"""Test that operators that number rows stay deterministic when Spark recomputes their shuffles."""

import pytest

from bookmart.llm import queries
from tests.outages import assert_recovers_from_failures

QUERIES = [
    queries.exact_duplicate_groups,
    queries.near_duplicate_components,
    queries.source_mixture,
    queries.packed_pieces,
    queries.token_file_index,
]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    assert_recovers_from_failures(query, spark, str(data_root / "sf0.001"))
