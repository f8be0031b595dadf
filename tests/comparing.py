"""Helpers for comparing query results against reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bookmart.queries.definitions import load_query_sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, load_query_sql(query_name))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and using a tolerance for doubles."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    actual, expected = _sort_for_comparison(
        actual, double_columns
    ), _sort_for_comparison(expected, double_columns)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in double_columns:
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not left.equals(right):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(left, right)) if not a.equals(b)
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_for_comparison(table: pa.Table, double_columns: list[str]) -> pa.Table:
    """Sort by the non-double columns, then by rounded doubles, then by full-precision doubles."""
    sort_keys = table.drop_columns(double_columns)
    for name in double_columns:
        sort_keys = sort_keys.append_column(
            name, pc.round(pc.multiply(table[name], 1e6))
        )
    for name in double_columns:
        sort_keys = sort_keys.append_column(f"{name} in full", table[name])
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(indices)
