"""Compact document fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in each bin.
Optimal densification (Shrivastava, 2017) fills the empty bins, and only a few bits of each bin are stored (Li and
König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import with_batch_columns
from adtally.llm.words import GOLDEN, Words, mix64

MAX_BINS = 1024


@dataclass(frozen=True)
class Fingerprinter:
    """MinHash fingerprints of ``bins * bits`` bits over shingles of ``shingle_words`` whitespace-separated words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins * self.bits % 64
            or not 0 < self.bins <= MAX_BINS
        ):
            raise ValueError(
                f"need 1, 2, 4 or 8 bits in up to {MAX_BINS} bins that fill whole 64-bit words: {self}"
            )

    def add_to(
        self, docs: DataFrame, text: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of each full ``text`` as an array of 64-bit words, without a shuffle.

        A fingerprint depends only on the words, so duplicate rows get the same one. A text shorter than a shingle is
        treated as a single shingle. Null, empty and blank texts all have the same fingerprint.
        """
        probes = self._probe_table()
        return with_batch_columns(
            docs,
            lambda batch: {output: self._compute(batch[text.lower()], probes)},
            f"{output} array<bigint>",
            text,
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints.

        The stored bits of two different bin values collide once in ``2 ** bits`` times. This bias is corrected for.
        """
        low_bit_mask = int(
            np.uint64(sum(1 << shift for shift in range(0, 64, self.bits))).view(
                np.int64
            )
        )

        def add_mismatches(acc: Column, xor_word: Column) -> Column:
            any_bit_set = reduce(
                lambda a, b: a.bitwiseOR(b),
                (F.shiftright(xor_word, n) for n in range(self.bits)),
            )
            return acc + F.bit_count(
                any_bit_set.bitwiseAND(F.lit(low_bit_mask).cast("long"))
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b)),
            F.lit(0),
            add_mismatches,
        )
        return F.greatest(
            1 - mismatches / self.bins / (1 - 2.0**-self.bits), F.lit(0.0)
        )

    def _compute(self, texts: pa.Array, probes: np.ndarray) -> pa.Array:
        row, shingles = Words(texts).shingles(self.shingle_words)
        hashes = mix64(shingles)
        slots = row * self.bins + ((hashes >> 32) * self.bins >> 32).view(np.int64)
        minima = np.full((len(texts), self.bins), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(minima.ravel(), slots, hashes)
        filled = np.zeros(minima.shape, bool)
        filled.ravel()[slots] = True

        sources = np.array([probes[mask].min(axis=0) for mask in filled]) % self.bins
        # Mix in the bin index so that bins copied from the same source bin do not all collide together.
        values = mix64(
            np.take_along_axis(minima, sources, axis=1)
            + np.arange(self.bins, dtype=np.uint64) * GOLDEN
        )
        bit_fields = (values & (1 << self.bits) - 1).reshape(-1, 64 // self.bits)
        packed = np.bitwise_or.reduce(
            bit_fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=1
        )
        return pa.FixedSizeListArray.from_arrays(
            packed.view(np.int64), self.bins * self.bits // 64
        )

    def _probe_table(self) -> np.ndarray:
        """Build the lookup table used for densification.

        ``table[source, bin]`` is ``attempt * bins + source`` for the first attempt at which ``bin`` probes ``source``.
        Each bin probes itself and then its own random sequence of bins until it finds a non-empty one. Taking the
        minimum over the rows of a document's non-empty bins resolves the source of every bin at once.
        """
        unprobed = np.iinfo(np.int32).max
        table = np.full((self.bins, self.bins), unprobed, np.int32)
        bin_ids = np.arange(self.bins)
        sources, attempt = bin_ids, 0
        while table.max() == unprobed:
            for _ in range(self.bins):
                table[sources, bin_ids] = np.minimum(
                    table[sources, bin_ids], attempt * self.bins + sources
                )
                attempt += 1
                sources = (
                    mix64((attempt * self.bins + bin_ids).astype(np.uint64) * GOLDEN)
                    % self.bins
                ).astype(np.int64)
        return table
