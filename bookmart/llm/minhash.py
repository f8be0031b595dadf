"""Word shingles and their b-bit MinHash signatures (Li and König, 2010).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity J. A signature stores only the low b bits of each minimum. These can also collide by
chance, so the match rate estimates c + (1 - c) * J with c = 2**-b, which is then solved for J.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from bookmart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    sequence_indices,
    concat_ranges,
    window_hashes,
)
from bookmart.llm.text import TextBlock


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity threshold and MinHash LSH parameters for finding similar pairs.

    For a pair exactly at `threshold`, LSH banding and the signature estimate each have a false
    negative rate of at most `miss_rate`. Both rates drop quickly as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "A signature must fill 64-bit words with 1, 2, 4 or 8 bits a place"
            )
        if not 0 < self.threshold <= 1 or self._bands_needed(1) > self.permutations:
            raise ValueError(
                "The threshold must be at most 1, and high enough for the signature"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH (bands, rows per band), using the largest band size that meets `miss_rate`."""
        band_sizes = range(1, self.permutations + 1)
        rows_per_band = max(
            size
            for size in band_sizes
            if size * self._bands_needed(size) <= self.permutations
        )
        return self._bands_needed(rows_per_band), rows_per_band

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimate cutoff that a pair at `threshold` fails with probability <= `miss_rate`."""
        n = self.permutations
        collision_prob = 2.0**-self.bits
        mismatch_prob = (1 - collision_prob) * (1 - self.threshold)
        tail_prob = 0.0
        for k in range(n, 0, -1):
            tail_prob += (
                math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            )
            if tail_prob > self.miss_rate:
                return self.corrected(k)
        return 1.0

    def shingles(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the bounds of each set.

        Only A-Z is lowercased. A text shorter than `shingle_words` yields one shingle, and a text
        with no words yields none.
        """
        block = block.lowered()
        starts, ends = block.words()
        word_bounds = block.split(starts)
        padding = self.shingle_words - 1
        padded = np.zeros(len(starts) + padding * len(block), np.uint64)
        padded[np.arange(len(starts)) + padding * sequence_indices(word_bounds)] = (
            block.hashes(starts, ends)
        )
        counts = np.maximum(np.diff(word_bounds) - padding, np.diff(word_bounds) > 0)
        text_starts = word_bounds[:-1] + padding * np.arange(len(block))
        hashes = window_hashes(padded, self.shingle_words)[
            concat_ranges(text_starts, counts)
        ].view(np.int64)
        bounds = sizes_to_bounds(counts)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_duplicate = np.zeros(len(hashes) + 1, bool)
        is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
        is_duplicate[bounds] = False
        return hashes[~is_duplicate[:-1]], bounds - np.searchsorted(
            np.flatnonzero(is_duplicate), bounds
        )

    def sketch(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed signatures and LSH band keys, with one int64 row per shingle set."""
        seeds = mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        permuted = np.empty_like(values)
        raw_minima = np.empty((self.permutations, len(non_empty)), np.uint32)
        for multiplier, row in zip(seeds.astype(np.uint32) | 1, raw_minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        # The low bits of a product are not random, so rehash the minima before truncating them.
        minima = np.zeros((len(bounds) - 1, self.permutations), np.uint64)
        minima[non_empty] = mix64(raw_minima.T + seeds)

        low_bits = (minima & (2**self.bits - 1)).reshape(
            len(minima), -1, 64 // self.bits
        )
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        n_bands, rows_per_band = self.banding
        band_keys = (
            minima[:, : n_bands * rows_per_band]
            .reshape(-1, n_bands, rows_per_band)
            .sum(axis=2)
        )
        return signatures.view(np.int64), band_keys.view(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between `signature` and each row of `others`."""
        diff_bits = (others ^ signature).view(np.uint64)
        mismatch_bits = np.bitwise_or.reduce(
            [diff_bits >> shift for shift in range(self.bits)]
        )
        return self.corrected(
            np.bitwise_count(mismatch_bits & self._lowest_bits).sum(axis=-1)
        )

    def estimate_sql(self, left: str, right: str) -> str:
        """Return the SQL equivalent of `estimate` for two signature columns."""
        mismatch_bits = " | ".join(
            f"shiftrightunsigned(a ^ b, {shift})" for shift in range(self.bits)
        )
        mask = np.uint64(self._lowest_bits).view(np.int64)
        counts = f"zip_with({left}, {right}, (a, b) -> bit_count(({mismatch_bits}) & {mask}L))"
        return f"1 - aggregate({counts}, 0, (total, n) -> total + n) / {self._telling_places}D"

    def corrected(self, n_mismatches):
        """Convert a mismatch count to a similarity estimate, correcting for chance collisions."""
        return 1 - n_mismatches / self._telling_places

    def is_similar(self, intersection_size, size, other_size):
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        threshold = self._exact_threshold
        return (
            intersection_size * threshold.denominator
            >= (size + other_size - intersection_size) * threshold.numerator
        )

    def largest_partner(self, intersection_size, size):
        """Return the unrounded upper bound on `other_size` for which `is_similar` holds."""
        threshold = self._exact_threshold
        return (
            intersection_size
            * (threshold.numerator + threshold.denominator)
            / threshold.numerator
            - size
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _telling_places(self) -> float:
        """The expected number of mismatched signature positions for disjoint sets."""
        return self.permutations * (1 - 2.0**-self.bits)

    @property
    def _lowest_bits(self) -> int:
        """A mask selecting the lowest bit of each b-bit field in a 64-bit word."""
        return (2**64 - 1) // (2**self.bits - 1)

    def _bands_needed(self, rows_per_band: int) -> int:
        match_prob = min(max(self.threshold**rows_per_band, 1e-12), 1 - 1e-12)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-match_prob))
