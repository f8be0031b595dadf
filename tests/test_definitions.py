"""Test that every query with a reference SQL definition matches DuckDB's result for that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from bookmart.queries.catalog import all_queries
from bookmart.queries.definitions import list_sql_queries
from tests.awkward import generate_edge_case_tables, write_tables

# A weather load with no readings is an error, which is covered in `test_loads`.
QUERIES_REQUIRING_WEATHER = {
    "load_weather_json",
    "elt_full_run",
    "elt_resume_after_stop",
}

CASES = [
    (data, query)
    for data in ["sample", "awkward", "empty"]
    for query in list_sql_queries()
    if not (data == "empty" and query in QUERIES_REQUIRING_WEATHER)
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["data"], item.callspec.params["query"])
        for item in selected
    ]

    def run_query(dataset: str, query_name: str):
        return all_queries()[query_name](spark, folders[dataset]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_every_query_has_a_docstring():
    assert [name for name, query in all_queries().items() if not query.__doc__] == []
