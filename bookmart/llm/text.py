"""Run vectorised NumPy code over a DataFrame's text column, one block of documents at a time.

Block size is capped unless a single text exceeds the cap, so task memory scales with the longest
text rather than with the partition size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookmart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    iter_batch_slices,
    concat_ranges,
    find_runs,
)
from bookmart.llm.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2**19
LINE_FEED = ord("\n")

# Estimated per-row overhead on top of the text. It also caps the row count for very short texts.
_ROW_OVERHEAD_BYTES = 256
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class TextBlock:
    """UTF-8 texts concatenated in `data`, each terminated by a line feed.

    `eights[i]` is the little-endian uint64 read from the eight bytes starting at offset i.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.bounds = sizes_to_bounds([len(text) + 1 for text in texts])
        padded = b"\n".join([*texts, bytes(8)])
        self.data = np.frombuffer(padded, np.uint8)[:-8]
        self.eights = np.ndarray(len(self.data), "<u8", padded, strides=1)

    def __len__(self) -> int:
        return len(self.texts)

    def lowered(self) -> Self:
        """Return a copy with only the ASCII letters A-Z lowercased."""
        return type(self)([text.lower() for text in self.texts])

    def is_space(self) -> np.ndarray:
        return (self.data == 0x20) | self.is_between("\t", "\r")

    def is_between(self, first: str, last: str) -> np.ndarray:
        return self.data - ord(first) <= ord(last) - ord(first)

    def is_one_of(self, characters: str) -> np.ndarray:
        mask = np.zeros(len(self.data), bool)
        for character in characters:
            mask |= self.data == ord(character)
        return mask

    def continues_character(self) -> np.ndarray:
        return (self.data & 0xC0) == 0x80

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the `WORD_PATTERN` matches."""
        return find_runs(~self.is_space())

    def split(self, positions: np.ndarray) -> np.ndarray:
        """Return the bounds that group the ascending `positions` by text."""
        return np.searchsorted(positions, self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def code_points_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the block to code point offsets within each text."""
        continuation_offsets = np.flatnonzero(self.continues_character())
        starts = self.bounds[self.text_at(positions)]
        n_continuations = np.searchsorted(
            continuation_offsets, positions
        ) - np.searchsorted(continuation_offsets, starts)
        return positions - starts - n_continuations

    def first_bytes(self, starts, sizes) -> np.ndarray:
        """Read up to eight bytes from each start offset as a uint64."""
        return self.eights[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        sizes = ends - starts
        digests = mix64(self.first_bytes(starts, sizes)) + sizes.view(np.uint64)
        long_spans = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        span_idx = np.repeat(long_spans, n_tail_chunks)
        tail_chunks = self.first_bytes(
            starts[span_idx] + offsets, sizes[span_idx] - offsets
        )
        np.add.at(
            digests,
            span_idx,
            mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(digests)


def text_bytes() -> Column:
    """Return the `text` column as non-null binary, the input format for `TextBlock`."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Split a batch of `text_bytes` values into blocks, yielding each row slice and its block."""
    row_sizes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    for rows in iter_batch_slices(sizes_to_bounds(row_sizes), block_bytes):
        yield rows, TextBlock(texts[rows].to_pylist())
    # Spark reuses Python workers, whose allocators would otherwise retain peak memory in later stages.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    spark: SparkSession, func: Callable[[TextBlock], Mapping], schema_ddl: str
) -> Column:
    """Apply `func` to blocks of `text` as an Arrow UDF and return a struct matching `schema_ddl`.

    `func` returns one array per field. Only the text is sent to Python, and only the struct is returned.
    """
    ship_package(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(block), schema=arrow_schema)
            for _, block in iter_text_blocks(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it per filter.
    return arrow_udf(apply, schema).asNondeterministic()(text_bytes())
