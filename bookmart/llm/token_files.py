"""Store a corpus as a single stream of token ids, in patched frame-of-reference (PFOR) blocks.

    <folder>/segments   one shard per doc_id range, each a sequence of segments
    <folder>/shards     the start offset of each shard in the stream; written last

A segment contains the encoded blocks of one or more whole documents (see `pfor`), an index of block
offsets, and the document ids and lengths. Parquet is only the container format: it lets Spark write
the shards to any storage and retry a failed task without leaving a partial file.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookmart.llm import pfor
from bookmart.llm.arrays import to_binary_array, sizes_to_bounds, iter_batch_slices
from bookmart.llm.shipping import ship_package
from bookmart.llm.tokens import EncodedBatch, Vocabulary, map_encoded
from bookmart.sources.files import literal_path

_SEGMENTS_SCHEMA = (
    "shard long, start_in_shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " block_starts array<int>, blocks binary"
)
_SHARDS_SCHEMA = "shard long, shard_start long, shard_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    percentile: float = 90,
    segment_tokens: int = 2**17,
) -> None:
    """Write the token ids of all rows in `doc_id` order. Fails if the folder already contains a stream.

    An empty or null text is written as just the end id. Null ids sort last, and rows with duplicate
    ids are all written, ordered by text hash. An empty table produces an empty stream.
    """
    spark = docs.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))

    def encode_segments(batches: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for doc_ids, token_ids, bounds in batches:
            for rows in iter_batch_slices(bounds, segment_tokens):
                segment_token_ids = token_ids[bounds[rows.start] : bounds[rows.stop]]
                blocks, block_starts = pfor.encode(segment_token_ids, percentile)
                doc_fields = doc_ids[rows].to_pylist(), np.diff(bounds)[rows]
                segment = (
                    shard,
                    shard_offset,
                    len(segment_token_ids),
                    *doc_fields,
                    block_starts.astype(np.int32),
                    blocks,
                )
                yield pa.record_batch([[value] for value in segment], schema=schema)
                shard_offset += len(segment_token_ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    segments = map_encoded(sorted_df, vocabulary, encode_segments, _SEGMENTS_SCHEMA)
    segments.write.parquet(f"{folder}/segments", compression="none")

    # Only one row per shard (i.e. per task) is collected to the driver.
    totals_df = (
        _read_parquet(spark, folder, "segments", _SEGMENTS_SCHEMA)
        .groupBy("shard")
        .sum("n_tokens")
    )
    shard_ids, token_counts = (
        column.to_numpy() for column in totals_df.toArrow().sort_by("shard").columns
    )
    index = {
        "shard": shard_ids,
        "shard_start": sizes_to_bounds(token_counts)[:-1],
        "shard_tokens": token_counts,
    }
    spark.createDataFrame(pa.table(index)).coalesce(1).write.parquet(f"{folder}/shards")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            doc_lengths = segment["doc_tokens"].values.to_numpy()
            bounds = sizes_to_bounds(doc_lengths)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + bounds[:-1],
                    "n_tokens": doc_lengths,
                    "ids": to_binary_array(_decode_segment(segment), bounds),
                }
            )

    segments = _read_segments(
        spark, folder, _read_parquet(spark, folder, "shards", _SHARDS_SCHEMA)
    )
    return segments.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`) as chunks, each with its own `start` and `ids`.

    Shards outside the range are pruned using file statistics, and blocks using the block index.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            segment_start = segment["start"].as_py()
            token_ids = _decode_segment(
                segment, max(start - segment_start, 0), stop - segment_start
            )
            yield pa.record_batch(
                {"start": [max(start, segment_start)], "ids": [token_ids.tobytes()]}
            )

    def overlaps(start_column: str, size_column: str) -> str:
        return f"greatest({start_column}, {start}) < least({start_column} + {size_column}, {stop})"

    shards = _read_parquet(spark, folder, "shards", _SHARDS_SCHEMA).where(
        overlaps("shard_start", "shard_tokens")
    )
    shard_filter = col("shard").between(
        *shards.selectExpr("min(shard)", "max(shard)").first()
    )
    segments = (
        _read_segments(spark, folder, shards)
        .where(shard_filter)
        .where(overlaps("start", "n_tokens"))
    )
    return segments.mapInArrow(decode_range, "start long, ids binary")


def _read_segments(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Read the segments and add their `start` offset in the stream. Broadcasts one row per shard."""
    ship_package(spark)
    joined_df = _read_parquet(spark, folder, "segments", _SEGMENTS_SCHEMA).join(
        broadcast(shards), "shard"
    )
    return joined_df.withColumn("start", expr("shard_start + start_in_shard"))


def _read_parquet(
    spark: SparkSession, folder: str, subfolder: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(literal_path(f"{folder}/{subfolder}"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_segment(
    segment: pa.StructScalar, start: int = 0, stop: int | None = None
) -> np.ndarray:
    block_starts = segment["block_starts"].values.to_numpy()
    return pfor.decode(segment["blocks"].as_py(), block_starts, start, stop)
