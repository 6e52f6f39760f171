"""Document quality classifier that applies attention pooling over all passages and trains on document-level labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm import attention
from adtally.llm.batches import Columns, with_batch_columns, map_slices
from adtally.llm.frames import bounded_sample
from adtally.llm.words import SPACE, Words, concat_ranges, find_run_starts
from adtally.operators.joins import join_dimension
from adtally.scratch import materialize

# Passage features: histograms of bytes, word lengths and hashed words, the word repetition rate at each lag in
# REPEAT_DISTANCES, the fraction of distinct words, and the passage length.
BYTE_CLASSES = 129
LENGTH_CLASSES = 20
WORD_CLASSES = 128
REPEAT_DISTANCES = (1, 2, 3)
NUM_FEATURES = BYTE_CLASSES + LENGTH_CLASSES + WORD_CLASSES + len(REPEAT_DISTANCES) + 2


@dataclass(frozen=True)
class QualityModel:
    """A trained network and the passage length, in words, that it was trained with."""

    network: attention.GatedAttention
    passage_words: int


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = 8_000,
    max_passages: int = 80_000,
    steps: int = 1_000,
) -> QualityModel:
    """Train a quality classifier on ``docs`` using ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    The model is fitted on a hash-based sample of whole documents, capped at ``max_documents`` documents and
    ``max_passages`` total passages. Null and unmatched labels are skipped, and multiple labels for one document are
    averaged. With no usable labels, every text scores 0.5. Features come only from the ``text`` column.
    """
    targets = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
    )
    targets = targets.agg(F.avg("quality").alias("target")).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_targets = materialize(bounded_sample(targets, max_documents, "doc_id"))
    examples = join_dimension(
        docs.select("doc_id", "text"), sampled_targets, ["doc_id"]
    )
    examples = examples.select(
        F.xxhash64("doc_id", "text").alias("key"), "target", "text"
    ).distinct()

    def encode_batch(part: pa.RecordBatch) -> Columns:
        features, sizes = encode_passages(part["text"], passage_words)
        bags = np.split(features.astype(np.float16), np.cumsum(sizes)[:-1])
        return {
            "key": part["key"],
            "target": part["target"],
            "size": sizes,
            "bag": [bag.tobytes() for bag in bags],
        }

    encoded = materialize(
        map_slices(
            examples, encode_batch, "key bigint, target double, size bigint, bag binary"
        )
    )
    sizes = (
        encoded.filter(F.col("size") <= max_passages)
        .select("key", "size")
        .orderBy("key")
        .take(max_documents)
    )
    num_docs = np.searchsorted(
        np.cumsum([row.size for row in sizes]), max_passages, "right"
    )
    in_sample = (
        (F.col("size") <= max_passages) & (F.col("key") <= sizes[num_docs - 1].key)
        if sizes
        else F.lit(False)
    )
    sample = sorted(encoded.filter(in_sample).collect())
    bags = [
        np.frombuffer(row.bag, np.float16).reshape(-1, NUM_FEATURES) for row in sample
    ]
    return QualityModel(
        attention.fit(
            bags, np.array([row.target for row in sample]), NUM_FEATURES, steps
        ),
        passage_words,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that the full ``text`` is high quality, and ``passage_attention``.

    ``passage_attention`` holds each passage's attention weight. A null, empty or blank text counts as one empty
    passage. Identical texts get identical scores regardless of other columns. Does not trigger a shuffle.
    """

    def score_batch(part: pa.RecordBatch) -> Columns:
        features, sizes = encode_passages(part["text"], model.passage_words)
        result = model.network.forward(features, sizes)
        weights = pa.ListArray.from_arrays(
            np.cumsum([0, *sizes], dtype=np.int32), result.attention[:, 0]
        )
        # Round for determinism: the low-order bits of a matrix product depend on the other rows in the batch.
        return {"quality_score": result.scores.round(9), "passage_attention": weights}

    return with_batch_columns(
        docs, score_batch, "quality_score double, passage_attention array<float>"
    )


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of up to ``passage_words`` words.

    Returns the passage feature matrix and the number of passages per text.
    """
    words = Words(texts)
    sizes = np.maximum(-(-words.counts // passage_words), 1)
    positions = concat_ranges(np.zeros_like(sizes), words.counts)
    passage_ids = (np.cumsum(sizes) - sizes)[words.row] + positions * sizes[
        words.row
    ] // words.counts[words.row]
    num_passages = sizes.sum()
    word_lengths = words.ends - words.starts
    num_words = np.bincount(passage_ids, minlength=num_passages)

    def encode_histogram(
        ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def compute_word_ratio(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=num_passages) / np.maximum(num_words, 1)

    word_keys = passage_ids << 32 | (words.hashes >> 32).view(np.int64)
    sorted_keys = np.sort(word_keys)
    word_bytes = words.codes[words.codes != SPACE]
    columns = [
        encode_histogram(
            passage_ids.repeat(word_lengths),
            np.minimum(word_bytes, BYTE_CLASSES - 1),
            BYTE_CLASSES,
        ),
        encode_histogram(
            passage_ids, np.minimum(word_lengths, LENGTH_CLASSES) - 1, LENGTH_CLASSES
        ),
        encode_histogram(
            passage_ids, (words.hashes % WORD_CLASSES).view(np.int64), WORD_CLASSES
        ),
        *(
            compute_word_ratio(passage_ids[lag:][word_keys[lag:] == word_keys[:-lag]])
            for lag in REPEAT_DISTANCES
        ),
        compute_word_ratio(sorted_keys[find_run_starts(sorted_keys)] >> 32),
        num_words / passage_words,
    ]
    return np.column_stack(columns), sizes
