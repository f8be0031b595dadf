"""Exact deduplication using content-defined chunking.

Texts are duplicates if they are identical after lowercasing A-Z. Each text is split at
content-defined boundaries and represented by a manifest (`recipe`), the ordered list of its chunk
IDs. Chunk bytes are shuffled once to detect hash collisions. Later stages shuffle only manifests,
and equal manifests guarantee equal texts even when digests collide.
"""

import hashlib
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number

from bookmart.llm.arrays import GOLDEN_GAMMA
from bookmart.llm.rows import row_key, join_documents
from bookmart.llm.text import TextBlock, apply_text_udf
from bookmart.operators.joins import lookup
from bookmart.scratch import Materializer, materialize, workspace

_HASH_WINDOW_BYTES = 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A chunk ends where the hash of its last 16 bytes is below a threshold, about once every
    `spacing` bytes. `digest_bits` affects only the collision rate, never the result.
    """

    min_bytes: int = 512
    spacing: int = 2048
    max_bytes: int = 16_384
    digest_bits: int = 63

    def __post_init__(self):
        if (
            not _HASH_WINDOW_BYTES <= self.min_bytes <= self.max_bytes
            or not 0 <= self.digest_bits <= 63
        ):
            raise ValueError(
                f"Chunks need {_HASH_WINDOW_BYTES} bytes or more, and digests 63 bits or fewer"
            )

    def cut(self, block: TextBlock) -> list[list[bytes]]:
        """Split each text into chunks. An empty text produces no chunks."""
        hashes = block.eights[:-8] * GOLDEN_GAMMA
        hashes += block.eights[8:]
        hashes *= GOLDEN_GAMMA
        boundaries = [
            *(
                np.flatnonzero(hashes < 2**64 // self.spacing) + _HASH_WINDOW_BYTES
            ).tolist(),
            2**62,
        ]
        chunks_per_text = []
        for text, offset in zip(block.texts, block.bounds.tolist()):
            chunks, start = [], 0
            while start < len(text):
                boundary = (
                    boundaries[bisect_left(boundaries, offset + start + self.min_bytes)]
                    - offset
                )
                chunks.append(text[start : min(boundary, start + self.max_bytes)])
                start += len(chunks[-1])
            chunks_per_text.append(chunks)
        return chunks_per_text

    def digest(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.digest_bits)


def find_duplicate_groups(
    docs_df: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Each group keeps exactly one row, the one with the largest ID. Null IDs sort lowest, and
    repeated rows count as duplicates. Null and empty texts all fall into one group. `text_sha256`
    is the hash of the lowercased text.
    """
    with workspace(docs_df.sparkSession) as store:
        manifests_df = build_chunk_manifests(docs_df, config, store)
        groups_df = manifests_df.groupBy("recipe").agg(
            expr("max(struct(key, row)) AS keeper"), expr("count(*) AS group_size")
        )
        result_df = lookup(
            manifests_df, groups_df, ["recipe"], match_nulls=True
        ).selectExpr(
            "key.doc_id",
            "keeper.key.doc_id AS keep_id",
            "group_size",
            "row = keeper.row AS kept",
            "text_sha256",
        )
        return materialize(result_df)


def drop_exact_duplicates(
    docs_df: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all their columns."""
    with workspace(docs_df.sparkSession) as store:
        manifests_df = build_chunk_manifests(docs_df, config, store)
        retained_keys_df = materialize(
            manifests_df.groupBy("recipe").agg(F.max("key").alias("key")).select("key")
        )
    return join_documents(retained_keys_df, docs_df, row_key()).select("doc.*")


def build_chunk_manifests(
    docs_df: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    store: Materializer = materialize,
) -> DataFrame:
    """Return each row's `key`, unique `row` ID, `text_sha256`, `chunks` and manifest (`recipe`).

    A chunk ID consists of a `digest` and a `variant` that disambiguates digest collisions. Two
    chunks have the same ID if and only if they have the same bytes.
    """

    def chunk_and_hash(block: TextBlock) -> dict:
        block = block.lowered()
        chunks_per_text = config.cut(block)
        return {
            "text_sha256": [hashlib.sha256(text).hexdigest() for text in block.texts],
            "digests": [list(map(config.digest, chunks)) for chunks in chunks_per_text],
            "chunks": chunks_per_text,
        }

    schema = "text_sha256 string, digests array<long>, chunks array<binary>"
    chunked_df = docs_df.select(
        row_key(),
        apply_text_udf(docs_df.sparkSession, chunk_and_hash, schema).alias("cut"),
    )
    indexed_df = store(
        chunked_df.select("key", "cut.*", monotonically_increasing_id().alias("row"))
    )
    chunk_id_expr = (
        "named_struct('digest', digest, 'variant', zeroifnull(variants[place]))"
    )
    return indexed_df.join(
        store(_resolve_digest_collisions(indexed_df, store)), "row", "left"
    ).selectExpr(
        "key",
        "row",
        "text_sha256",
        "chunks",
        f"transform(digests, (digest, place) -> {chunk_id_expr}) AS recipe",
    )


def _resolve_digest_collisions(indexed_df: DataFrame, store: Materializer) -> DataFrame:
    """Return a `variants` map, keyed by chunk position, for each `row` with a digest collision.

    The result is usually empty. Each task deduplicates its chunks before the shuffle, so a common
    passage does not become a hot key.
    """
    chunks_df = indexed_df.selectExpr(
        "row", "posexplode(arrays_zip(digests, chunks)) AS (place, pair)"
    )
    chunks_df = chunks_df.selectExpr(
        "row", "place", "pair.digests AS digest", "pair.chunks AS chunk"
    )
    digest_counts_df = (
        chunks_df.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    colliding_digests_df = store(digest_counts_df.where("count > 1").select("digest"))
    colliding_chunks_df = lookup(
        chunks_df, colliding_digests_df, ["digest"], how="semi"
    )
    variant = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants_df = (
        colliding_chunks_df.select("digest", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    variants_expr = "map_from_entries(collect_list(struct(place, variant))) AS variants"
    return (
        lookup(colliding_chunks_df, variants_df, ["digest", "chunk"])
        .groupBy("row")
        .agg(expr(variants_expr))
    )
