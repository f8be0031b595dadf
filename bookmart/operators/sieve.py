"""Bloom filter that avoids shuffling rows that a join or window would leave unchanged.

A key set may be too large to broadcast yet match only a small part of a table. Its Bloom filter
has a bounded size: each key sets four bits in one of `SLOTS` 64-bit words. A row whose bits are not
all set cannot match any key. The other rows may match, and go on to the exact join or window. A very
large key set raises the false positive rate, which reduces the savings but never changes a result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from bookmart.functions.names import quote_identifiers
from bookmart.scratch import Materializer

SLOTS = 2**20

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
    for shift in (0, 6, 12, 18)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that treats null as a regular key. Key types must match across all inputs."""

    keys: Sequence[str]
    slots: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], store: Materializer) -> Self:
        """Build a filter from all keys in `rows`."""
        return cls(keys, store(_build_slot_masks(_with_key_hash(rows, keys))))

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, keys: Sequence[str], store: Materializer
    ) -> Self:
        """Build a filter from the duplicate keys in `rows`. Only key hashes are shuffled."""
        duplicate_hashes_df = (
            _with_key_hash(rows, keys).groupBy("_key_hash").count().where("count > 1")
        )
        return cls(keys, store(_build_slot_masks(duplicate_hashes_df)))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Equal keys stay together."""
        slots_df = broadcast(self.slots)
        joined_df = _with_key_hash(rows, self.keys).join(
            slots_df, _slot() == col("_slot"), "left"
        )
        might_contain = expr(f"(({_BIT_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
        temp_cols = ["_key_hash", *slots_df.columns]
        return joined_df.where(might_contain).drop(*temp_cols), joined_df.where(
            ~might_contain
        ).drop(*temp_cols)


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", f"xxhash64({quote_identifiers(keys)}) AS _key_hash")


def _slot() -> Column:
    return expr(f"pmod(shiftright(_key_hash, 24), {SLOTS})")


def _build_slot_masks(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.groupBy(_slot().alias("_slot")).agg(
        expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")
    )
