"""Skew-safe running aggregates per key.

A window partitioned by key sends all rows of a hot key to one task. Here the rows are instead
range-partitioned by key and sort order, which gives partitions of similar size regardless of skew.
A window runs within each range, and a key that spans several ranges carries its aggregate over
from one to the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, expr, struct

from bookmart.operators.joins import lookup
from bookmart.scratch import Materializer, materialize

# `monotonically_increasing_id` stores a row's offset within its partition in the lower 33 bits.
_ROW_IDS_PER_PARTITION = 2**33


class RunningAggregate(NamedTuple):
    """A SQL expression, its aggregate function, and a template to merge two nullable partials."""

    value: str
    function: str
    combination: str


def total(value_sql: str) -> RunningAggregate:
    """Define a running sum that is 0 if there are no values."""
    return RunningAggregate(value_sql, "sum", "zeroifnull({}) + zeroifnull({})")


def running_max(value_sql: str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value_sql, "max", "greatest({}, {})")


def running_min(value_sql: str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value_sql, "min", "least({}, {})")


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Rows that tie on key and sort order share a partition."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]
    _opening_keys: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        store: Materializer = materialize,
    ) -> Self:
        partitioned_df = _range_partition(df, [*keys, *order_by], store)
        return cls(
            partitioned_df.drop("_place"),
            keys,
            order_by,
            partitioned_df.where("_place = 0").select(*keys),
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_range")

    def where(self, condition: str) -> Self:
        return replace(self, _rows=self._rows.where(condition))

    def with_earlier(self, **aggregates: RunningAggregate) -> Self:
        """Add running aggregates over each key's preceding rows, excluding the current row."""
        partition_cols = [*self._keys, "_range"]
        local_window = _preceding_rows(
            Window.partitionBy(*partition_cols).orderBy(*self._order)
        )
        local_aggs, combined_aggs = {}, {}
        for name, agg in aggregates.items():
            local_aggs[name] = expr(f"{agg.function}({agg.value})").over(local_window)
            combined_aggs[name] = expr(agg.combination.format(name, f"_carry.{name}"))
        local_df = self._rows.withColumns(local_aggs)
        joined_df = lookup(
            local_df, self._carry(aggregates), partition_cols, match_nulls=True
        )
        return replace(self, _rows=joined_df.withColumns(combined_aggs).drop("_carry"))

    def _carry(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates that each key carries over from its preceding ranges.

        Only the first key of a range can have rows in an earlier range, so both broadcasts hold
        at most two rows per range, regardless of data volume.
        """
        boundary_keys_df = broadcast(self._opening_keys)
        boundary_rows_df = lookup(
            self._rows, boundary_keys_df, self._keys, how="semi", match_nulls=True
        )
        partial_aggs_df = boundary_rows_df.groupBy(*self._keys, "_range").agg(
            *[
                expr(f"{agg.function}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            ]
        )
        preceding_window = _preceding_rows(
            Window.partitionBy(*self._keys).orderBy("_range")
        )
        carry_cols = [
            expr(f"{agg.function}({name})").over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_struct = struct(*carry_cols).alias("_carry")
        return broadcast(partial_aggs_df.select(*self._keys, "_range", carry_struct))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number in the given order without a single-partition sort.

    Only one count per range is collected to the driver.
    """
    partitioned_df = _range_partition(df, order_by, materialize)
    counts_by_range = dict(partitioned_df.groupBy("_range").count().collect())
    range_sizes = [
        counts_by_range.get(range_id, 0)
        for range_id in range(max(counts_by_range, default=0) + 1)
    ]
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(range_sizes, initial=1)
    )
    numbered_df = partitioned_df.withColumn(
        name, expr(f"array({offsets_sql})[_range] + _place")
    )
    return numbered_df.drop("_range", "_place")


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], store: Materializer
) -> DataFrame:
    """Range-partition the rows, adding the partition id `_range` and the row offset `_place`.

    The result is materialized so that every read sees the same partition boundaries.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset_sql = (
        f"monotonically_increasing_id() % {_ROW_IDS_PER_PARTITION} AS _place"
    )
    return store(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range", row_offset_sql)
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
