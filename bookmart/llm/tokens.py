"""Encode texts as token ids with a pretrained tokenizer.

Words repeat across a corpus, so each Python worker caches token ids per word and calls the
tokenizer only on cache misses. The result is identical to encoding each text as a whole.
"""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from bookmart.llm.arrays import to_binary_array, sizes_to_bounds, concat_ranges
from bookmart.llm.shipping import ship_package
from bookmart.llm.text import TextBlock, iter_text_blocks, text_bytes

# Token ids are serialised in binary columns as little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

_BLOCK_BYTES = 2**21
_MEMORY_BYTES = 12 * 2**20
_WORDS_PER_CALL = 4096

# If encoding this text word by word changes its ids, the encoder falls back to whole texts.
_PROBE_TEXT = "It's one of the 12345 tests, e.g. this.\n\nOf the  rest,\tnone\r\n  is. .. à côté \n"


class Vocabulary(NamedTuple):
    """The path to a `tokenizers` JSON file, and the end-of-document token id.

    A relative path is resolved against the TOKENIZER_DIR environment variable.
    The file is read on the driver, so executors do not need a copy.
    """

    path: str
    end_id: int


class EncodedBatch(NamedTuple):
    """The concatenated token ids of a batch of documents, each terminated by the end id."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def map_encoded(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Iterator[EncodedBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Encode each partition's documents in order, and map the batches to output rows with `func`."""
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_path = Path(os.environ.get("TOKENIZER_DIR", ""), vocabulary.path)
    definition = spark.sparkContext.broadcast(tokenizer_path.read_text("utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in batches:
            encoder = _get_shared_encoder(definition.value, vocabulary.end_id)
            for rows, block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                yield EncodedBatch(batch["doc_id"][rows], *encoder.encode(block))

    texts_df = docs.select(col("doc_id").cast("long").alias("doc_id"), text_bytes())
    return texts_df.mapInArrow(lambda batches: func(encode(batches)), schema)


class Encoder:
    """A tokenizer with a size-bounded word cache. Entry 0 is reserved for the end-of-document token."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([b""])
        self._ids = np.array([end_id], TOKEN_ID_DTYPE)
        self._bounds = sizes_to_bounds([1])
        self._by_words = True
        probe_ids = self.encode(TextBlock([_PROBE_TEXT.encode()]))[0][:-1].tolist()
        self._by_words = (
            probe_ids
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the bounds of each text."""
        self._forget_some()
        is_boundary = (
            _mark_word_boundaries(block)
            if self._by_words
            else np.zeros(len(block.data) + 1, bool)
        )
        is_boundary[block.bounds] = is_boundary[block.bounds[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(block.data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary).take(words.indices.to_numpy())
        text_bounds = block.split(boundaries)
        cache_indices[text_bounds[1:] - 1] = 0
        starts = self._bounds.take(cache_indices)
        sizes = self._bounds.take(cache_indices + 1) - starts
        return (
            self._ids.take(concat_ranges(starts, sizes)),
            sizes_to_bounds(sizes)[text_bounds],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, adding any that are missing."""
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids, sizes = [self._ids], [np.diff(self._bounds)]
        for offset in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[offset : offset + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            texts = [word.decode("utf-8", "replace") for word in word_batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            ids.append(id_lists.values.to_numpy())
            sizes.append(id_lists.value_lengths().to_numpy())
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._bounds = np.concatenate(ids), sizes_to_bounds(
            np.concatenate(sizes)
        )

    def _forget_some(self) -> None:
        """Shrink the cache to its size limit by evicting the newest words, which are mostly rare."""
        while self._words.nbytes > _MEMORY_BYTES:
            n_retained = max(len(self._words) * 3 // 4, 1)
            self._words, self._bounds = (
                self._words[:n_retained],
                self._bounds[: n_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]


@lru_cache(maxsize=2)
def _get_shared_encoder(definition: str, end_id: int) -> Encoder:
    # Spark allocates one core per task, but by default the tokenizer starts a thread for every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, end_id)


def _mark_word_boundaries(block: TextBlock) -> np.ndarray:
    """Mark the offsets no token can cross: the start of whitespace, and `.` or `,` after a-z."""
    data = block.data
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1-E3.
    may_be_space = (
        (data <= 0x20) | (np.roll(data, 1) == 0xC2) | (np.roll(data, 2) - 0xE1 <= 2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = block.is_space()[1:] & ~may_be_space[:-1]
    is_boundary[1:-1] |= block.is_one_of(".,")[1:] & block.is_between("a", "z")[:-1]
    return is_boundary
