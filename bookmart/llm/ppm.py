"""Prediction by partial matching, method C with exclusion (Cleary and Witten, 1984; Moffat, 1990).

A byte is predicted from the longest context in which it was observed. Each longer context observed
without it incurs an escape, whose count is the number of distinct bytes that followed that context.
Bytes excluded by an escape get no probability mass in the shorter context, so the probabilities of
all 256 bytes sum to 1 and the code lengths match those an arithmetic coder would achieve.

An n-gram of order k is a k-byte context plus the next byte, packed into one little-endian integer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from bookmart.llm.arrays import sizes_to_bounds


class _Level(NamedTuple):
    """N-gram and context statistics for one order.

    `ruled_out` is the total count of a context's successor bytes at the next lower order, which is
    excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    ruled_out: np.ndarray


class ContextTree:
    """A static PPM model for one language."""

    def __init__(self, ngram_counts: Sequence[tuple[np.ndarray, np.ndarray]]):
        """Build the model from `ngram_counts[k]`, the sorted n-grams of order k and their counts.

        Every n-gram, with its first byte removed, must also appear in the next lower order.
        """
        self._levels: list[_Level] = []
        for order, (ngrams, counts) in enumerate(ngram_counts):
            sort_indices = np.argsort(_context(ngrams, order))
            contexts, escapes = np.unique(_context(ngrams, order), return_counts=True)
            lower_counts = np.ones_like(counts)
            if order:
                lower_level = self._levels[-1]
                lower_counts = lower_level.counts[
                    np.searchsorted(lower_level.grams, ngrams >> 8)
                ]
            totals, excluded_counts = (
                np.add.reduceat(values[sort_indices], sizes_to_bounds(escapes)[:-1])
                for values in (counts, lower_counts)
            )
            self._levels.append(
                _Level(ngrams, counts, contexts, totals, escapes, excluded_counts)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        The n-grams must be of the model's highest order.
        """
        code_lengths = np.zeros(len(ngrams))
        excluded_counts = np.zeros(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self._levels))):
            context_hits, context_index = _find_in_sorted(
                level.contexts, _context(ngrams, order)
            )
            ngram_hits, ngram_index = _find_in_sorted(level.grams, ngrams[context_hits])
            frequency = level.escapes[context_index]
            total = (
                level.totals[context_index]
                - excluded_counts[pending[context_hits]]
                + frequency
            )
            frequency[ngram_hits] = level.counts[ngram_index]
            code_lengths[pending[context_hits]] += np.log2(total / frequency)
            excluded_counts[pending[context_hits]] = level.ruled_out[context_index]
            pending = np.delete(pending, context_hits[ngram_hits])
            ngrams = np.delete(ngrams, context_hits[ngram_hits]) >> 8
        code_lengths[pending] += np.log2(256 - excluded_counts[pending])
        return code_lengths


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (256**order - 1)


def _find_in_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `values` in a sorted `table`, returning the indices of the matches in each array."""
    positions = np.searchsorted(table, values)
    in_bounds = np.flatnonzero(positions < len(table))
    matches = in_bounds[table[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]
