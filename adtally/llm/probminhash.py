"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it (Ertl, 2020)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.words import GOLDEN, Words, mix64, find_run_starts

# The row index and shingle hash are packed into one 64-bit key, so a single sort counts the shingles of all texts.
SHINGLE_BITS = 50
MAX_TEXTS = 1 << 64 - SHINGLE_BITS


class ShingleBags:
    """The distinct lowercased shingles of each text, weighted by 1 + ln(term frequency).

    Entries use a CSR layout: text ``i`` occupies ``first[i]:first[i + 1]``, which is never empty.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"cannot take {len(texts)} texts at once")
        rows, shingles = Words(pc.utf8_lower(texts)).shingles(shingle_words)
        keys = np.sort(
            rows.view(np.uint64) << SHINGLE_BITS | mix64(shingles) >> 64 - SHINGLE_BITS
        )
        run_starts = find_run_starts(keys)
        self.weights = 1 + np.log(np.diff(run_starts, append=len(keys)))
        self.row = (keys[run_starts] >> SHINGLE_BITS).view(np.int64)
        self.shingles = keys[run_starts] & (1 << SHINGLE_BITS) - 1
        self.first = np.searchsorted(self.row, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)
        self.totals = np.add.reduceat(self.weights, self.first[:-1])

    def entries(self, row: int) -> slice:
        """Return the slice of ``shingles`` and ``weights`` for the text at ``row``."""
        return slice(self.first[row], self.first[row + 1])

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature of ``size`` slots per text. A slot's collision probability equals the texts' similarity.

        Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a random slot,
        and each slot keeps the earliest shingle. A shingle stops early once it can no longer improve any slot of its
        text, so a long text costs about one arrival per shingle instead of ``size``.
        """
        min_times = np.full((len(self.sizes), size), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        rows = self.row
        shingles = self.shingles
        rates = self.weights
        last_times = np.zeros(len(self.row))
        num_drawn = 0
        while len(rows):
            arrival_ids = np.arange(
                num_drawn + 1, num_drawn + 2 + num_drawn // 2, dtype=np.uint64
            )
            times, slots = _sample_poisson_arrivals(
                mix64(shingles + arrival_ids[:, None] * GOLDEN), size
            )
            times /= rates
            times += last_times
            slots += rows * size
            np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times.ravel()[slots])
            signatures.ravel()[slots.ravel()[min_indices]] = shingles[
                min_indices % len(shingles)
            ]

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[rows])
            rows = rows[active]
            shingles = shingles[active]
            rates = rates[active]
            last_times = times[-1][active]
            num_drawn += len(arrival_ids)
        return signatures

    def bitmaps(self, lengths: np.ndarray) -> np.ndarray:
        """Return concatenated XOR bitmaps, ``lengths[i]`` uint64 values for text ``i``. Each shingle flips one bit."""
        num_bits = 64 * lengths
        starts = np.cumsum(num_bits) - num_bits
        flips = np.zeros(num_bits.sum(), np.uint8)
        np.add.at(
            flips,
            starts[self.row] + self.shingles.view(np.int64) % num_bits[self.row],
            np.uint8(1),
        )
        return np.packbits(flips & 1).view(np.uint64)


@dataclass(frozen=True)
class BitmapSummaries:
    """Per-text shingle counts, total weights and fixed-width ``bitmaps`` (one row per text)."""

    sizes: np.ndarray
    totals: np.ndarray
    bitmaps: np.ndarray

    def ceilings(self, row: int, others: np.ndarray | slice) -> np.ndarray:
        """Return a guaranteed upper bound on the similarity between the text at ``row`` and each of ``others``.

        A shared shingle flips the same bit in both bitmaps, so each differing bit implies a shingle that occurs in
        only one of the two texts and has a weight of at least 1.
        """
        hamming_distance = np.bitwise_count(
            self.bitmaps[others] ^ self.bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        left, right = self.sizes[row], self.sizes[others]
        common = np.minimum(
            (left + right - hamming_distance) // 2, np.minimum(left, right)
        )
        return similarity_upper_bound(
            1 - (left - common) / self.totals[row],
            1 - (right - common) / self.totals[others],
        )


def probability_jaccard(
    left: np.ndarray, right: np.ndarray, left_total: float, right_total: float
) -> float:
    """Compute the exact similarity from each text's shared shingle weights and total weight.

    This is the sum of ``1 / sum_j max(left_j / left_i, right_j / right_i)`` over the shared shingles ``i``. It reduces
    to the standard Jaccard similarity when all weights are equal.
    """
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_sum = left_total - (np.cumsum(left) - left)
    right_prefix_sum = right_total - right.sum() + (np.cumsum(right) - right)
    return float(np.sum(1 / (left_suffix_sum / left + right_prefix_sum / right)))


def similarity_upper_bound(
    left_overlap: np.ndarray, right_overlap: np.ndarray
) -> np.ndarray:
    """Return an upper bound on similarity, given the fraction of each text's weight that is in shared shingles."""
    product = left_overlap * right_overlap
    return product / np.maximum(
        left_overlap + right_overlap - product, np.finfo(float).tiny
    )


def _sample_poisson_arrivals(
    bits: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each column of random ``bits`` to unit-rate arrival times and slots. Modifies ``bits`` in place."""
    times = (bits >> 24).view(np.int64) + 0.5
    times *= 2.0**-40
    np.negative(np.log(times, out=times), out=times)
    # Adding row by row is much faster than a cumulative sum over many short columns.
    for previous, current in pairwise(times):
        current += previous
    bits &= 0xFFFFFF
    bits *= num_slots
    bits >>= 24
    return times, bits.view(np.int64)
