"""Test helpers for building small DataFrames and files and inspecting query plans."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookmart.schemas import BOOKINGS
from bookmart.sources.weather import ARCHIVE_FIELD_NAMES

type Rows = Iterable[Sequence | Mapping]


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session in a DST time zone, to expose results that depend on the time zone."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn512m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "256")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def day(day_number: float) -> datetime:
    """Return midnight on the given day of January 2025, rolling over into later months."""
    return datetime(2025, 1, 1) + timedelta(days=day_number - 1)


def arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing keys become nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def make_archive_body(dates: Sequence, values: Sequence, **others) -> str:
    """Build a weather archive response body. Measures not set in `others` default to `values`."""
    daily = {
        "time": dates,
        **dict.fromkeys(ARCHIVE_FIELD_NAMES.values(), values),
        **others,
    }
    return json.dumps({"elevation": 5.0, "daily": daily})


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def shuffled_rows(*columns: str) -> Iterator[list[int]]:
    """Record the number of shuffled rows containing all `columns`, per Parquet write."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        count = sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        if node_type == "ShuffleExchangeExec" and set(columns) <= set(
            node.schema().fieldNames()
        ):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    def write_with_metrics(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.collect()
        counts.append(
            count_shuffle_records(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield counts


def make_simple_bookings(spark: SparkSession, count: int) -> DataFrame:
    """Create bookings with one version each, spread over four days and fifty cities."""
    rows = [
        {
            "booking_id": f"B{n}",
            "city": f"city {n % 50}",
            "requested_at": day(1 + n // 50 % 4),
        }
        for n in range(count)
    ]
    return create_df(spark, BOOKINGS, [row | {"updated_at": day(5)} for row in rows])
