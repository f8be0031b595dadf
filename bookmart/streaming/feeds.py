"""File stream sources and helpers for processing them in micro-batches.

Spark's checkpoint in `<warehouse>/_streams/<job>/` records the files in each micro-batch and
replays an unfinished batch after a restart. Every write carries the batch ID, so replays are
idempotent. The checkpoint and the job's tables must therefore be kept or dropped together.

No job depends on file arrival order or modification times, but files must appear atomically.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from bookmart.scratch import Materializer, workspace
from bookmart.session import (
    ROCKSDB_STATE_STORE_PROVIDER,
    STATE_STORE_SETTING,
    cap_size_setting,
    transfer_to_session,
    clone_session,
)
from bookmart.sources.files import literal_path
from bookmart.sources.warehouse import IdempotencyToken, Warehouse

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BYTES_PER_MICRO_BATCH = 64 * 2**30
# Sorting a micro-batch partition takes about 15 times its size in Parquet.
BYTES_PER_PARTITION = 16 * 2**20

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"

_stream_start_lock = Lock()


class MicroBatch(NamedTuple):
    """A micro-batch's rows, its idempotency token, and a materializer scoped to the batch.

    Every action on `rows` recomputes the stream's transformations. Materialize the rows first if
    those parse text or are stateful. Doing so also moves them out of a stateful stream's session,
    where Spark cannot apply skew join optimization.
    """

    rows: DataFrame
    receipt: IdempotencyToken
    store: Materializer


@dataclass(frozen=True)
class Feed:
    """A file stream source with its trigger and sizing options.

    `every` is the trigger interval, such as "5 minutes". Without it, a job processes the available
    files and stops. A micro-batch reads whole files: at least one, up to `bytes_per_increment`.

    State uses `state_partitions` partitions, defaulting to the session's shuffle partitions. Spark
    fixes that number on the first start, so it is raised until no partition gets more than
    `bytes_per_partition` of the input present at that time. If the input exceeds one such partition
    per core, state is kept on disk in RocksDB, unless the session configures a state store.
    """

    folder: str
    bytes_per_increment: int | None = BYTES_PER_MICRO_BATCH
    every: str | None = None
    state_partitions: int | None = None
    bytes_per_partition: int = BYTES_PER_PARTITION

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = (
            {"maxBytesPerTrigger": self.bytes_per_increment}
            if self.bytes_per_increment
            else {}
        )
        return spark.readStream.options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit)

    def parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream Parquet in splits of at most `bytes_per_partition`, as a task may sort its input.

        In every micro-batch, a scan takes its split size from the session that created it rather
        than from the stream's copy of the settings, so the scan is created in a dedicated session.
        """
        scan_session = clone_session(
            spark,
            cap_size_setting(
                spark, MAX_PARTITION_BYTES_SETTING, self.bytes_per_partition
            ),
        )
        reader = self.reader(scan_session).schema(schema)
        return transfer_to_session(
            reader.parquet(literal_path(self.folder), recursiveFileLookup=True), spark
        )

    def write_options(self) -> dict[str, int]:
        """Return Parquet write options with small row groups, as splits read whole row groups."""
        return {"parquet.block.size": math.ceil(self.bytes_per_partition / 2)}

    def session_for(self, spark: SparkSession, input_bytes: int) -> SparkSession:
        """Return a session that reads and shuffles `input_bytes` at this feed's partition size."""
        target_bytes = self.bytes_per_partition
        min_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        size_settings = cap_size_setting(
            spark, MAX_PARTITION_BYTES_SETTING, target_bytes
        ) | cap_size_setting(spark, ADVISORY_PARTITION_SIZE_SETTING, target_bytes)
        num_partitions = max(min_partitions, math.ceil(input_bytes / target_bytes))
        return clone_session(
            spark, {**size_settings, SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}
        )

    def start(
        self,
        warehouse: Warehouse,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        mode: str = "append",
        own_output: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch of a stream from this feed.

        A stream that also reads its `own_output` directories must list files before every
        micro-batch, so it does not terminate on its own; `await_stream` stops it.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with workspace(warehouse.spark) as materialize:
                process_batch(
                    MicroBatch(
                        batch_df,
                        IdempotencyToken(f"stream-{name}", batch_id),
                        materialize,
                    )
                )

        interval = self.every or ("0 seconds" if own_output else None)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(run_batch)
            .trigger(**trigger)
        )
        input_bytes = sum(map(warehouse.files.size, [self.folder, *own_output]))
        with _stream_start_lock, _override_settings(
            warehouse.spark, self._state_for(warehouse.spark, input_bytes)
        ):
            return writer.start(checkpointLocation=warehouse.path("_streams", name))

    def _state_for(self, spark: SparkSession, input_bytes: int) -> dict[str, str]:
        """Return state settings sized for `input_bytes`. Checkpointed settings take precedence."""
        required_partitions = math.ceil(input_bytes / self.bytes_per_partition)
        min_partitions = self.state_partitions or int(
            spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )
        settings = {
            SHUFFLE_PARTITIONS_SETTING: str(max(min_partitions, required_partitions))
        }
        if required_partitions > spark.sparkContext.defaultParallelism:
            settings[STATE_STORE_SETTING] = spark.conf.get(
                STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER
            )
        return settings


def has_started(warehouse: Warehouse, name: str) -> bool:
    return warehouse.files.exists(warehouse.path("_streams", name))


def write_once(
    warehouse: Warehouse,
    output_dir: str,
    token: IdempotencyToken,
    write_fn: Callable[[str], None],
) -> None:
    """Idempotently write a micro-batch's side output to its own directory."""
    batch_dir = warehouse.path(output_dir, f"{token.source}-{token.position:08d}")
    warehouse.files.create_once(batch_dir, write_fn)


def await_stream(query: StreamingQuery, keep_waiting: bool = False) -> None:
    """Process all available input and stop the query, raising its error if it fails.

    With `keep_waiting`, the query runs until it fails or is interrupted.
    """
    try:
        if keep_waiting:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A stream copies the settings when it starts, so they can be restored immediately afterwards.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
