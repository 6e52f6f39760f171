"""Benchmark decontamination of training documents, using a broadcast hash set of the benchmark's word n-grams."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import Columns, with_batch_columns, nest, unnest
from adtally.llm.frames import alias_passthrough_columns, salt_bucket
from adtally.llm.spans import merge_ranges, redact
from adtally.llm.words import LOWER_ALPHANUMERIC, Words
from adtally.scratch import materialize

HIT_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
CONTAMINATION_COLUMNS = ("n_words", "n_hit", "item_ids", "hit_spans", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each ``text`` that match a sliding window of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than
    ``window_words`` is treated as a single window. Adds ``n_words``, ``n_hit``, the sorted matching ``item_ids``,
    ``hit_spans``, and ``contaminated``: whether at least one word and at least ``min_hit_percent`` of the words match.

    Null and empty texts have no words, in either input. Duplicate documents get the same results and duplicate items
    count once; an item with a null id produces hits but is omitted from ``item_ids``. The benchmark's size is computed
    first. If its text exceeds ``shard_bytes``, it is broadcast in shards of about that size, with one pass over the
    documents per shard.
    """
    items = (
        benchmark.select("item_id", F.col("text").cast("string"))
        .filter(F.length("text") > 0)
        .distinct()
    )
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    schema = f"n_words bigint, n_hit bigint, item_ids {ids_type}, hit_spans {HIT_SPANS_SCHEMA}"

    annotated = docs.withColumns(
        {
            "item_ids": F.array().cast(ids_type),
            "hit_spans": F.array().cast(HIT_SPANS_SCHEMA),
        }
    )
    for shard in range(num_shards):
        in_shard = salt_bucket(F.lit(num_shards), "item_id", "text") == shard
        index = WindowIndex.of(items.filter(in_shard).collect(), window_words)
        mark_hits = partial(
            _mark_shard_hits,
            index_fields=docs.sparkSession.sparkContext.broadcast(vars(index)),
        )
        # Materialize the previous passes so that an executor does not hold several shards at once.
        annotated = with_batch_columns(
            materialize(annotated) if shard else annotated, mark_hits, schema
        )
    n_hit = F.col("n_hit")
    return annotated.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, leaving the input columns unchanged."""
    annotated = find_contamination(
        alias_passthrough_columns(docs, "text"), benchmark, **options
    )
    return (
        annotated.filter(~F.col("contaminated"))
        .drop(*CONTAMINATION_COLUMNS)
        .toDF(*docs.columns)
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Remove the passages that ``find_contamination`` matches, keeping all rows and the input columns."""
    annotated = find_contamination(
        alias_passthrough_columns(docs, "text"), benchmark, **options
    )
    return (
        redact(annotated, "hit_spans").drop(*CONTAMINATION_COLUMNS).toDF(*docs.columns)
    )


@dataclass(frozen=True)
class WindowIndex:
    """Sorted ``hashes`` of every window in a set of benchmark items, plus the data needed to verify a hit.

    ``places`` holds each window's item index and its byte range in ``data``. Most document windows do not match, so
    the ``occupied`` bitmap acts as a prefilter that rejects them with a single lookup.
    """

    item_ids: list
    widths: list[int]
    data: bytes
    hashes: np.ndarray
    places: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, items: Sequence[tuple], window_words: int) -> "WindowIndex":
        """Build an index from ``(item_id, text)`` pairs."""
        words = Words(
            pa.array([text for _, text in items], pa.large_string()), LOWER_ALPHANUMERIC
        )
        item_widths = np.minimum(words.counts, window_words)
        widths = np.unique(item_widths[item_widths > 0]).tolist()
        chunks = [np.empty((0, 4), np.int64)]
        for width in widths:
            first, hashes = words.windows(width)
            columns = (
                hashes.view(np.int64),
                words.row[first],
                words.starts[first],
                words.ends[first + width - 1],
            )
            chunks.append(
                np.column_stack(columns)[item_widths[words.row[first]] == width]
            )
        entries = np.concatenate(chunks)
        order = np.argsort(entries[:, 0])
        hashes = entries[order, 0]
        locations = entries[:, 1:].astype(np.int32)[order]
        occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        occupied[hashes & len(occupied) - 1] = True
        return cls(
            [item_id for item_id, _ in items],
            widths,
            words.data,
            hashes,
            locations,
            occupied,
        )

    def hits(self, words: Words) -> Iterator[tuple[int, int, set]]:
        """Yield the first word index, width and item ids of each window in ``words`` with an exact benchmark match."""
        match_cache: dict[bytes, set] = {}
        for width in self.widths:
            first, hashes = words.windows(width)
            hashes = hashes.view(np.int64)
            candidates = np.flatnonzero(self.occupied[hashes & len(self.occupied) - 1])
            lows, highs = (
                np.searchsorted(self.hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            for start, low, high in np.column_stack([first[candidates], lows, highs])[
                lows < highs
            ].tolist():
                window = words.passage(start, width)
                if window not in match_cache:
                    match_cache[window] = {
                        self.item_ids[item_index]
                        for item_index, byte_start, byte_end in self.places[
                            low:high
                        ].tolist()
                        if self.data[byte_start:byte_end].split() == window.split()
                    }
                if match_cache[window]:
                    yield start, width, match_cache[window]


def _mark_shard_hits(part: pa.RecordBatch, index_fields: Broadcast) -> Columns:
    """Match a batch against one benchmark shard and merge the hits with those from previous shards."""
    words = Words(part["text"], LOWER_ALPHANUMERIC)
    new_spans, ids_by_row = [], defaultdict(set)
    for first, width, item_ids in WindowIndex(**index_fields.value).hits(words):
        row = int(words.row[first])
        start = first - words.first[row]
        new_spans.append((row, start, start + width))
        ids_by_row[row] |= item_ids - {None}

    previous_spans = np.column_stack(unnest(part["hit_spans"])[:3])
    row, start, end = np.concatenate(
        [previous_spans, np.array(new_spans, np.int64).reshape(-1, 3)]
    ).T
    first_indices, end = merge_ranges(row, start, end)
    row, start = row[first_indices], start[first_indices]
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(row, end - start, len(part)).astype(np.int64),
        "item_ids": [
            sorted(ids_by_row[row].union(ids))
            for row, ids in enumerate(part["item_ids"].to_pylist())
        ],
        "hit_spans": nest(
            row,
            len(part),
            first_word=start,
            end_word=end,
            **words.spans(row, start, end),
        ),
    }
