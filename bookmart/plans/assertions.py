"""Declarative data quality tests: not null, unique and relationships."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmart.functions.names import literal, quoted
from bookmart.functions.predicates import all_not_null
from bookmart.operators.joins import unmatched
from bookmart.operators.union import union_all

type Reader = Callable[[str], DataFrame]

_TEST_LABEL_COLUMNS = ("table_name", "column_name", "test_name")
_RELATIONSHIP_LABEL_COLUMNS = (
    "table_name",
    "column_name",
    "parent_table",
    "parent_column",
)


@dataclass(frozen=True)
class DataTest(ABC):
    """Base class for a data quality test on one column of a table."""

    name: ClassVar[str]
    table: str
    column: str

    @property
    def label(self) -> tuple[str, str, str]:
        return self.table, self.column, self.name

    @property
    def tables(self) -> list[str]:
        return [self.table]

    @abstractmethod
    def violations(self, read_table: Reader) -> DataFrame:
        """Return the rows or values that fail the test, each with a `failures` count."""

    def _value_counts(self, read_table: Reader) -> DataFrame:
        grouped = (
            read_table(self.table).where(all_not_null(self.column)).groupBy(self.column)
        )
        return grouped.agg(expr("count(*) AS row_count"))


class NotNull(DataTest):
    """Counts rows where the column is null. Parquet statistics let the scan skip null-free data."""

    name = "not_null"

    def violations(self, read_table: Reader) -> DataFrame:
        null_rows = read_table(self.table).where(f"{quoted(self.column)} IS NULL")
        return null_rows.selectExpr("*", "1L AS failures")


class Unique(DataTest):
    """Counts the non-null values that occur more than once."""

    name = "unique"

    def violations(self, read_table: Reader) -> DataFrame:
        return (
            self._value_counts(read_table)
            .where("row_count > 1")
            .selectExpr("*", "1L AS failures")
        )


@dataclass(frozen=True)
class Relationship(DataTest):
    """Counts rows whose non-null foreign key has no match in the `parent` table.

    `parent_column` defaults to the name of the child column.
    """

    name = "relationships"
    parent: str
    parent_column: str | None = None

    @property
    def link(self) -> tuple[str, str, str, str]:
        return self.table, self.column, self.parent, self.parent_column or self.column

    @property
    def tables(self) -> list[str]:
        return [self.table, self.parent]

    def violations(self, read_table: Reader) -> DataFrame:
        parent_keys = (
            read_table(self.parent).selectExpr(quoted(self.link[-1])).toDF(self.column)
        )
        orphans = unmatched(self._value_counts(read_table), parent_keys, [self.column])
        return orphans.withColumnRenamed("row_count", "failures")


def primary_key_tests(table: str, column: str) -> tuple[DataTest, ...]:
    return NotNull(table, column), Unique(table, column)


SOURCE_TESTS = (
    *primary_key_tests("raw_customers", "customer_id"),
    *primary_key_tests("raw_workers", "worker_id"),
    *primary_key_tests("raw_bookings", "booking_id"),
    NotNull("raw_bookings", "updated_at"),
)

MART_TESTS = (
    *primary_key_tests("dim_customer", "customer_id"),
    *primary_key_tests("dim_worker", "worker_id"),
    *primary_key_tests("fact_bookings", "booking_id"),
    Relationship("fact_bookings", "customer_id", "dim_customer"),
    Relationship("fact_bookings", "worker_id", "dim_worker"),
    NotNull("fact_bookings", "requested_date"),
    NotNull("metrics_daily", "date"),
    NotNull("metrics_daily", "city"),
    NotNull("dim_worker_history", "worker_id"),
    NotNull("dim_worker_history", "valid_from"),
    *primary_key_tests("dim_worker_current", "worker_id"),
)


def outcomes(tests: Sequence[DataTest], read_table: Reader) -> DataFrame:
    """Return one row per test with its failure count and a `passed` flag."""
    return _count_failures(
        {test: test.label for test in tests}, _TEST_LABEL_COLUMNS, read_table
    )


def run_relationship_tests(
    tests: Sequence[Relationship], read_table: Reader
) -> DataFrame:
    """Like `outcomes`, but label each row by child and parent column instead of test name."""
    return _count_failures(
        {test: test.link for test in tests}, _RELATIONSHIP_LABEL_COLUMNS, read_table
    )


def _count_failures(
    labels_by_test: Mapping[DataTest, Sequence[str]],
    label_columns: Sequence[str],
    read_table: Reader,
) -> DataFrame:
    read_table = cache(read_table)
    label_literals = [list(map(literal, label)) for label in labels_by_test.values()]
    violations = union_all(
        test.violations(read_table)
        .selectExpr(*label, "failures")
        .toDF(*label_columns, "failures")
        for test, label in zip(labels_by_test, label_literals)
    )
    stack_args = ", ".join(", ".join([*label, "0L"]) for label in label_literals)
    zero_counts = violations.sparkSession.range(1, numPartitions=1).selectExpr(
        f"stack({len(labels_by_test)}, {stack_args})"
    )
    counts = (
        violations.union(zero_counts)
        .groupBy(*label_columns)
        .agg(expr("sum(failures) AS failures"))
    )
    return counts.selectExpr("*", "failures = 0 AS passed")
