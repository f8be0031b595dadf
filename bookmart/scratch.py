"""Materialize intermediate results to shared storage.

Plans that reuse a DataFrame many times read it back from Parquet. Unlike a cache, the materialized
copy survives executor loss, supports column pruning, and has a known size that Spark uses to choose
join strategies. Each scratch folder is newly created under the cluster's checkpoint directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from bookmart.functions.names import quoted
from bookmart.sources.files import FileSystem, literal_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Materializer(Protocol):
    """Callable that writes a DataFrame, optionally partitioned by a column, and reads it back."""

    def __call__(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame: ...


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    folder = _new_scratch_path(spark)
    fs, hadoop_path = FileSystem(spark).locate(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame until the application exits, for plans the caller evaluates later."""
    return _materialize(
        rows.sparkSession, create_scratch_folder(rows.sparkSession), rows, partition_by
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `Materializer` whose files are deleted when the context exits."""
    folder = _new_scratch_path(spark)
    try:
        yield partial(_materialize, spark, folder)
    finally:
        fs, hadoop_path = FileSystem(spark).locate(folder)
        fs.delete(hadoop_path, True)


def _materialize(
    spark: SparkSession, folder: str, rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(literal_path(path))
    return (
        materialized_df.selectExpr(*map(quoted, rows.columns))
        if partition_by
        else materialized_df
    )


def _new_scratch_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _create_local_temp_folder()).rstrip('/')}/bookmart-{uuid.uuid4().hex}"


@cache
def _create_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='bookmart-')}"
