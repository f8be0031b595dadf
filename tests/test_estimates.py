"""Test that approximate metrics stay within tolerance and exact metrics match exactly."""

import math
from collections import Counter, defaultdict

import pytest

from bookmart.queries import health
from bookmart.schemas import RAW_TABLES
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import run_reference_query, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def fact(data_dir) -> list[dict]:
    rows = run_reference_query(data_dir, "fact_bookings").to_pylist()
    return [row for row in rows if row["requested_date"]]


@pytest.fixture(scope="module")
def customers_by_day(fact) -> dict[tuple, list[str]]:
    customers = defaultdict(list)
    for row in fact:
        if row["city"] is not None and row["customer_id"] is not None:
            customers[row["city"], row["requested_date"]].append(row["customer_id"])
    return dict(customers)


def approx_distinct_count(values: list):
    return pytest.approx(len(set(map(repr, values))), rel=0.04, abs=1)


def test_dominant_accounts_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    id_columns = (
        "trim(customer_id, ' ') AS customer_id, trim(worker_id, ' ') AS worker_id"
    )
    rows = run_sql(data_dir, f"SELECT {id_columns}, city FROM raw_bookings").to_pylist()
    counts = Counter(
        item for row in rows for item in row.items() if item[1] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in health.approx_dominant_accounts(spark, data_dir).collect()
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * len(rows)
    }
    for key, (estimate, total) in actual.items():
        assert total == len(rows)
        assert counts[key] >= 0.005 * total
        assert math.isclose(estimate, counts[key], abs_tol=0.002 * total)


def test_column_profile(spark, data_dir):
    expected = {}
    for table in RAW_TABLES:
        for column, values in run_sql(data_dir, f"FROM {table}").to_pydict().items():
            strings = [value for value in values if isinstance(value, str)]
            expected[table, column] = (
                len(values),
                values.count(None),
                sum(not text.strip(" ") for text in strings),
                sum(text.strip(" ") not in ("", text) for text in strings),
                approx_distinct_count([value for value in values if value is not None]),
            )
    actual = health.approx_column_profile(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected
