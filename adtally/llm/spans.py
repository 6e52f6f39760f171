"""Rule-based detection, merging and replacement of text spans.

A span is a struct with at least ``start`` (inclusive) and ``end`` (exclusive), as code point offsets into its text.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adtally.llm.batches import with_batch_columns


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of ``pattern``, filtered by ``accepts``.

    ``hint`` is a prefilter regex that must match every text with an accepted match. Arrow evaluates it in linear
    time, so only the few candidate texts are scanned in Python.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[re.Match], object] = bool

    def matches(self, text: str) -> Iterator[re.Match]:
        """Return the accepted matches in a single text."""
        return filter(self.accepts, re.finditer(self.pattern, text))

    def hinted(self, texts: pa.Array) -> list[int]:
        """Return the indices of the texts that pass the ``hint`` prefilter."""
        return pc.indices_nonzero(
            pc.match_substring_regex(texts, self.hint)
        ).to_pylist()

    def find(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield a (row index, match) pair for each accepted match in ``texts``."""
        return (
            (row, match)
            for row in self.hinted(texts)
            for match in self.matches(texts[row].as_py())
        )


def merge_ranges(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per row. Return each merged range's first input index and end offset."""
    order = np.lexsort((start, row))
    row_offset = row[order].astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(row_offset + end[order])
    is_new_range = np.ones(len(order), bool)
    is_new_range[1:] = (row_offset + start[order])[1:] > running_max_end[:-1]
    return (
        order[is_new_range],
        (running_max_end - row_offset)[np.roll(is_new_range, -1)],
    )


def replace_ranges(
    text: str, spans: Iterable[tuple[int, int]], replacement: Callable[[int], str]
) -> str:
    """Merge overlapping or adjacent ``spans`` and replace each range in ``text`` with ``replacement(length)``."""
    merged_ranges: list[list[int]] = []
    for start, end in sorted(spans):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    parts, cursor = [], 0
    for start, end in merged_ranges:
        parts += text[cursor:start], replacement(end - start)
        cursor = end
    return "".join([*parts, text[cursor:]])


def replace_spans(
    texts: pa.Array, spans: pa.ListArray, placeholder: str = "", start: str = "start"
) -> pa.Array:
    """Replace each text's ``spans`` with ``placeholder``. ``start`` names the field that holds the start offset."""
    has_spans = pc.greater(spans.value_lengths(), 0).fill_null(False)
    replaced_texts = [
        replace_ranges(
            text,
            ((span[start], span["end"]) for span in text_spans),
            lambda _: placeholder,
        )
        for text, text_spans in zip(
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
            strict=True,
        )
    ]
    return pc.replace_with_mask(texts, has_spans, pa.array(replaced_texts, texts.type))


def redact(
    docs: DataFrame, spans: str, placeholder: str = "", start: str = "start"
) -> DataFrame:
    """Redact ``text`` by replacing the ranges in the ``spans`` column with ``placeholder``, merging overlaps first."""
    return with_batch_columns(
        docs,
        lambda batch: {
            "text": replace_spans(batch["text"], batch[spans], placeholder, start)
        },
        "text string",
    )
