"""Pack documents into fixed-capacity sequences using minimum bin slack bin packing.

A document is split into chunks only if it exceeds the capacity. Each sequence starts with the
longest remaining chunk, and a subset-sum search picks the lengths that best fill the remaining
space (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

The search needs only a histogram of chunk lengths, which has at most `capacity` rows for any
corpus. Spark computes the histogram, numbers the chunks of each length, and joins them to their
slots. Packing is therefore global, and the result does not depend on the input partitioning.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from bookmart.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    sequence_indices,
    concat_ranges,
)
from bookmart.llm.tokens import TOKEN_ID_DTYPE, EncodedBatch, Vocabulary, map_encoded
from bookmart.operators.timeline import with_global_row_number
from bookmart.scratch import materialize

SEQUENCE_CAPACITY = 2048

_PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "ids"]
_SLOT_COLUMNS = [
    "_length",
    "_first",
    "_last",
    "_per_sequence",
    "_first_sequence",
    "_offset",
]


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, each with `counts[length]` chunks of each length."""

    counts: Mapping[int, int]
    repeats: int


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Chunk documents with `split_documents`, then pack the chunks with `assign_sequences`."""
    return assign_sequences(split_documents(docs, vocabulary, capacity), capacity)


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each document and split it into chunks of `capacity` tokens plus a remainder.

    Each chunk has a `doc_id`, its `start` offset in the document, its `length`, the document's
    total `doc_tokens`, and its token `ids`. An empty or null text yields one chunk containing only
    the end-of-document token. Duplicate rows are split and packed independently.
    """

    def split_batches(batches: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, bounds in batches:
            doc_lengths = np.diff(bounds)
            chunk_counts = -(-doc_lengths // capacity)
            doc_index = sequence_indices(sizes_to_bounds(chunk_counts))
            start = concat_ranges(0, chunk_counts) * capacity
            length = np.minimum(doc_lengths[doc_index] - start, capacity)
            token_bytes = to_binary_array(token_ids, sizes_to_bounds(length))
            columns = [
                doc_ids.take(doc_index),
                start,
                length,
                doc_lengths[doc_index],
                token_bytes,
            ]
            yield pa.record_batch(columns, _PIECE_COLUMNS)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_encoded(docs, vocabulary, split_batches, schema)


def assign_sequences(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset` in that sequence, both zero-based with no gaps.

    Requires `doc_id`, `start` and `length`; other columns are preserved. Chunks of equal length
    are assigned to slots deterministically, ordered by a hash of `doc_id` and `start`.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = materialize(
        chunks.withColumn("_piece", monotonically_increasing_id())
    )
    histogram = (
        indexed_chunks.groupBy("length").count().orderBy("length").take(capacity + 1)
    )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(dict(histogram), capacity))
    )
    sort_keys = indexed_chunks.selectExpr(
        "length", "xxhash64(doc_id, start) AS _draw", "_piece"
    )
    join_condition = expr("length = _length AND _number BETWEEN _first AND _last")
    assignments = (
        with_global_row_number(sort_keys, sort_keys.columns, "_number")
        .join(broadcast(slots), join_condition)
        .selectExpr(
            "_piece",
            "_first_sequence + (_number - _first) DIV _per_sequence AS sequence_id",
            "_offset + (_number - _first) % _per_sequence * length AS offset",
        )
    )
    return indexed_chunks.join(assignments, "_piece").drop("_piece")


def assemble_sequences(
    placed: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, unpadded `n_tokens` and chunks (`pieces`).

    Sequences are padded to `capacity` unless their length is already a power of two.
    """
    sorted_chunks = (
        "array_sort(collect_list(struct(offset, doc_id, start, length, ids))) AS parts"
    )
    pad_length = f"if(bit_count(n_tokens) = 1, 0, {capacity} - int(n_tokens))"
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    return (
        placed.groupBy("sequence_id")
        .agg(expr(sorted_chunks), expr("sum(length) AS n_tokens"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "concat(aggregate(parts.ids, X'', (head, part) -> concat(head, part)),"
            f" unhex(repeat('{pad_hex}', {pad_length}))) AS ids",
            "transform(parts, p -> struct(p.offset, p.doc_id, p.start, p.length)) AS pieces",
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover all `histogram[length]` chunks of each length.

    Each pattern is repeated until too few chunks of one of its lengths remain. The number of
    patterns is therefore bounded by the capacity rather than by the number of chunks.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must hold 1 to {capacity} tokens")
    available = Counter(histogram)
    lengths = sorted(histogram)
    patterns = []
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        counts = find_best_fill(capacity - longest, lengths, available)
        available[longest] += 1
        counts[longest] += 1
        repeats = min(available[length] // count for length, count in counts.items())
        patterns.append(PackingPattern(counts, repeats))
        for length, count in counts.items():
            available[length] -= count * repeats
            if not available[length]:
                del lengths[bisect_right(lengths, length) - 1]
    return patterns


def find_best_fill(
    free_space: int, lengths: Sequence[int], available: Mapping[int, int]
) -> Counter:
    """Return the chunk counts per length that best fill `free_space` without exceeding it.

    `lengths` must be ascending. This is a bitset subset-sum search: bit n of `reachable` is set if
    some chunks sum to n. Long chunks are tried first and the search stops at an exact fit, which
    saves the short chunks for the sequences that need them.
    """
    reachable = 1
    mask = (2 << free_space) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, free_space))):
        length = lengths[index]
        for _ in range(min(available[length], free_space // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    counts = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            counts[length] += 1
            total -= length
    return counts


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Map ranges of chunk row numbers (1-based, ordered by length) to slots in each pattern."""
    slots, sequence_id = [], 0
    for counts, repeats in patterns:
        offset = 0
        for length, count in sorted(counts.items(), reverse=True):
            slots.append((length, sequence_id, offset, count, count * repeats))
            offset += length * count
        sequence_id += repeats
    length, sequence_id, offset, count, n_chunks = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    bounds = sizes_to_bounds(n_chunks)
    return pa.table(
        [length, bounds[:-1] + 1, bounds[1:], count, sequence_id, offset], _SLOT_COLUMNS
    )
