"""Vectorised tokenisation and n-gram hashing for batches of text, without creating a Python object per word."""

from collections.abc import Callable
from functools import cached_property
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def make_translation_table(characters: str, beyond_ascii: bool) -> bytes:
    """Build a translation table that keeps the ASCII ``characters`` and maps all other ASCII bytes to spaces."""
    return bytes(
        byte if (beyond_ascii if byte > 127 else chr(byte) in characters) else SPACE
        for byte in range(256)
    )


NON_BLANK = bytes.maketrans(whitespace.encode(), b" " * len(whitespace))
LOWER_ALPHANUMERIC = make_translation_table(
    ascii_letters + digits, beyond_ascii=True
).lower()


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class Words:
    """A tokenised batch of ``texts``. A word is a run of bytes that ``table`` does not map to spaces.

    The texts share one buffer, ``data``, and word indices are global to the batch. Text ``i`` starts at byte offset
    ``text_starts[i]`` and contains the words from ``first[i]`` to ``first[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, table: bytes = NON_BLANK):
        self.texts = encode_utf8(texts)
        # Pad the buffer so that an 8-byte read from any position in a text stays in bounds.
        self._untranslated = b" ".join([b"", *self.texts, b" " * 8])
        self.data = self._untranslated.translate(table)
        self.codes = np.frombuffer(self.data, np.uint8)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in self.texts)])

    @cached_property
    def _edges(self) -> np.ndarray:
        is_word_byte = self.codes != SPACE
        return np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1

    @property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word."""
        return self._edges[::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end byte offset of each word."""
        return self._edges[1::2]

    @cached_property
    def first(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self._edges, self.text_starts) // 2

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    @cached_property
    def row(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts

        def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN
            )

        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunk(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every sliding window of ``width`` words within a single text."""
        hashes = sliding_reduce(self.hashes, width, chain_hashes)
        window_starts = np.flatnonzero(self.row[: len(hashes)] == self.row[width - 1 :])
        return window_starts, hashes[window_starts]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every ``width``-word shingle. Shorter or empty texts yield one shingle."""
        padded_counts = np.maximum(self.counts, width)
        offsets = np.cumsum(padded_counts) - padded_counts
        padded = np.zeros(padded_counts.sum(), np.uint64)
        padded[concat_ranges(offsets, self.counts)] = self.hashes
        shingle_counts = padded_counts - width + 1
        return (
            np.repeat(np.arange(len(shingle_counts)), shingle_counts),
            sliding_reduce(padded, width, chain_hashes)[
                concat_ranges(offsets, shingle_counts)
            ],
        )

    def passage(self, start: int, count: int) -> bytes:
        """Return ``count`` words starting at word index ``start``, including the spaces between them."""
        return self.data[self._edges[2 * start] : self._edges[2 * (start + count) - 1]]

    def spans(
        self, row: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert word ranges, indexed within their own text, to ``start`` and ``end`` code point offsets."""
        return {
            "start": self.code_points(row, self.starts[self.first[row] + start]),
            "end": self.code_points(row, self.ends[self.first[row] + end - 1]),
        }

    def code_points(self, row: np.ndarray, byte_offset: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their own text."""
        start = self.text_starts[row]
        return (
            byte_offset
            - start
            - (
                np.searchsorted(self._trailing, byte_offset)
                - np.searchsorted(self._trailing, start)
            )
        )

    @cached_property
    def _trailing(self) -> np.ndarray:
        return np.flatnonzero(
            np.frombuffer(self._untranslated, np.uint8) & 0xC0 == 0x80
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit ``values``."""
    values = (values ^ values >> 30) * MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    combined = left * GOLDEN
    combined += right
    combined ^= combined >> 29
    return combined


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes. The combined subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of ``columns`` differs from its previous value, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)
