"""Exact substring deduplication across documents, using relative Lempel-Ziv parsing.

A document's reference is every document with a smaller id. That would not fit in one task, so documents are split into
overlapping blocks, each keyed by its anchor (minimizer): the minimum n-gram hash within each of its windows. Identical
windows have the same anchor, so all possible matches for a block share its key. Within each key, blocks are greedily
factorized against those of earlier documents. Anchor hashes only group candidates; matches compare the actual words.
"""

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.batches import (
    Columns,
    with_batch_columns,
    map_groups,
    nest,
    map_slices,
    unnest,
)
from adtally.llm.frames import salt_bucket, salted_join
from adtally.llm.spans import merge_ranges, replace_spans
from adtally.llm.words import (
    Words,
    chain_hashes,
    mix64,
    find_run_starts,
    sliding_reduce,
)
from adtally.scratch import materialize

INDEX_ENTRY_SCHEMA = "anchor bigint, doc_id bigint, n_words bigint"
BLOCK_SCHEMA = "anchor bigint, shares bigint, doc_id bigint, revision bigint, start int, words binary"
FACTOR_SCHEMA = "doc_id bigint, revision bigint, start int, length int, source_id bigint, digest binary"
OUTPUT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint, source_id: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    group_documents: int = 512,
    group_words: int = 200_000,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed`` and ``removed_spans``.
    Each span has offsets into the original text and the id of an earlier document that contains its opening words.

    Null text stays null and has zero words. Duplicates within a document are kept, including across rows that share a
    ``doc_id``; each such row is deduplicated on its own text. Rows with a null id are neither modified nor used as
    sources. An anchor with more than ``group_documents`` documents or ``group_words`` words is salted into several
    groups. This bounds memory per task and does not affect what is removed.
    """
    docs = docs.drop("removed_spans")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shared_anchors = _find_shared_anchors(
        texts, min_words, group_documents, group_words
    )

    # Both joins are left joins that keep every document, so Spark can reuse a single shuffle of the texts.
    blocks = map_slices(
        texts.join(shared_anchors, "doc_id", "left"),
        partial(_extract_shared_blocks, min_words=min_words),
        BLOCK_SCHEMA,
    )
    blocks = blocks.withColumn("share", salt_bucket("shares", "doc_id", "start"))
    parse = partial(_parse_group, min_words=min_words)
    factors = _match_across_salt_buckets(
        map_groups(
            blocks,
            ["anchor", "share"],
            ["doc_id", "revision", "start"],
            parse,
            FACTOR_SCHEMA,
        )
    )
    factor = F.struct("revision", "start", "length", "source_id")
    factors_by_doc = factors.groupBy("doc_id").agg(
        F.collect_set(factor).alias("removed_spans")
    )
    return with_batch_columns(
        docs.join(factors_by_doc, "doc_id", "left"),
        _remove_duplicate_spans,
        OUTPUT_SCHEMA,
    )


class ReferenceIndex:
    """An index that maps each window of ``min_words`` words to its first occurrence in the blocks parsed so far."""

    def __init__(self, min_words: int):
        self.min_words = min_words
        self._windows: dict[tuple, tuple[int, tuple, int]] = {}

    def factorize(
        self, doc_id: int, words: tuple[bytes, ...]
    ) -> Iterator[tuple[int, int, int | None]]:
        """Parse ``words`` greedily and add them to the index. Calls must be in non-decreasing ``doc_id`` order.

        Yields the start, length and source document id of each factor. The source is None for an unmatched window.
        """
        position = 0
        while position + self.min_words <= len(words):
            window = words[position : position + self.min_words]
            source_id, source_words, offset = self._windows.setdefault(
                window, (doc_id, words, position)
            )
            length = self.min_words
            if source_id == doc_id:
                yield position, length, None
            else:
                max_length = min(len(words) - position, len(source_words) - offset)
                while (
                    length < max_length
                    and words[position + length] == source_words[offset + length]
                ):
                    length += 1
                yield position, length, source_id
            # Another source may match across the factor's boundary, so resume at the first window that crosses it.
            position += length - self.min_words + 1


def _split_into_blocks(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first word index and word count of each maximal run of windows with the same anchor."""
    ngram_size = max(1, min_words // 4)
    ngram_hashes = mix64(sliding_reduce(words.hashes, ngram_size, chain_hashes))
    anchors = sliding_reduce(ngram_hashes, min_words - ngram_size + 1, np.minimum).view(
        np.int64
    )
    window_starts = np.flatnonzero(
        words.row[: len(anchors)] == words.row[min_words - 1 :]
    )
    run_starts = find_run_starts(anchors[window_starts], words.row[window_starts])
    return (
        anchors[window_starts[run_starts]],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)) + min_words - 1,
    )


def _find_shared_anchors(
    texts: DataFrame, min_words: int, group_documents: int, group_words: int
) -> DataFrame:
    """Return each document's ``anchors`` that occur in other documents, with their salt bucket counts (``shares``)."""
    index = materialize(
        map_slices(
            texts.dropna(),
            partial(_build_index_entries, min_words=min_words),
            INDEX_ENTRY_SCHEMA,
        )
    )
    num_buckets = F.ceil(
        F.greatest(F.count("*") / group_documents, F.sum("n_words") / group_words)
    )
    anchor_stats = index.groupBy("anchor").agg(
        F.count("*").alias("count"), num_buckets.alias("shares")
    )
    shared_entries = salted_join(
        index.drop("n_words"), materialize(anchor_stats.filter("count > 1")), "anchor"
    )
    return shared_entries.groupBy("doc_id").agg(
        F.collect_set(F.struct("anchor", "shares")).alias("anchors")
    )


def _build_index_entries(part: pa.RecordBatch, min_words: int) -> Columns:
    words = Words(part["text"])
    anchors, block_starts, lengths = _split_into_blocks(words, min_words)
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order]
    doc_ids = part["doc_id"].to_numpy()[words.row[block_starts[order]]]
    run_starts = find_run_starts(anchors, doc_ids)
    return {
        "anchor": anchors[run_starts],
        "doc_id": doc_ids[run_starts],
        "n_words": np.add.reduceat(lengths[order], run_starts),
    }


def _extract_shared_blocks(part: pa.RecordBatch, min_words: int) -> Columns:
    part = part.drop_null()
    words = Words(part["text"])
    _, shared_anchors, bucket_counts = unnest(part["anchors"])
    shared_anchors, entry_indices = np.unique(shared_anchors, return_index=True)
    blocks = _split_into_blocks(words, min_words)
    is_shared = np.isin(blocks[0], shared_anchors)
    anchors, block_starts, lengths = (column[is_shared] for column in blocks)
    row = words.row[block_starts]
    return {
        "anchor": anchors,
        "shares": bucket_counts[
            entry_indices[np.searchsorted(shared_anchors, anchors)]
        ],
        "doc_id": part["doc_id"].to_numpy()[row],
        "revision": _compute_revision_ids(words)[row],
        "start": block_starts - words.first[row],
        "words": list(map(words.passage, block_starts.tolist(), lengths.tolist())),
    }


def _parse_group(blocks: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    """Yield the factors of one group's blocks, plus digests of unmatched windows if the anchor is salted."""
    reference = ReferenceIndex(min_words)
    first_doc_by_text = {}
    for num_buckets, doc_id, revision, block_start, text in blocks:
        words = tuple(text.split())
        if (first_doc_id := first_doc_by_text.setdefault(text, doc_id)) < doc_id:
            yield doc_id, revision, block_start, len(words), first_doc_id, None
            continue
        for start, length, source_id in reference.factorize(doc_id, words):
            if source_id is not None:
                yield doc_id, revision, block_start + start, length, source_id, None
            elif num_buckets > 1:
                digest = hashlib.sha256(
                    b" ".join(words[start : start + length])
                ).digest()
                yield doc_id, revision, block_start + start, length, None, digest


def _match_across_salt_buckets(factors: DataFrame) -> DataFrame:
    """Match the remaining windows across salt buckets by digest. Each bucket has at most one document per window."""
    digest_window = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.col("doc_id"))
    )
    source_id = F.coalesce("source_id", F.min("doc_id").over(digest_window))
    return factors.withColumn("source_id", source_id).filter("source_id < doc_id")


def _remove_duplicate_spans(part: pa.RecordBatch) -> Columns:
    words = Words(part["text"])
    factors = unnest(part["removed_spans"])
    is_same_revision = factors[1] == _compute_revision_ids(words)[factors[0]]
    row, _, start, length, source_id = (column[is_same_revision] for column in factors)
    first_indices, end = merge_ranges(row, start, start + length)
    row = row[first_indices]
    start = start[first_indices]
    spans = nest(
        row,
        len(part),
        **words.spans(row, start, end),
        source_id=source_id[first_indices],
    )
    return {
        "text": replace_spans(part["text"], spans),
        "n_words": words.counts,
        "n_removed": np.bincount(row, end - start, len(part)).astype(np.int64),
        "removed_spans": spans,
    }


def _compute_revision_ids(words: Words) -> np.ndarray:
    """Compute a CRC32 checksum of each text to distinguish rows that share a ``doc_id``."""
    return np.array([zlib.crc32(text) for text in words.texts], np.int64)
