"""Tests for the attention-based quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import attention
from adtally.llm.attention import GatedAttention
from adtally.llm.quality import encode_passages, score_quality, train_quality_model
from tests.llm.corpus import by_id, make_documents, make_text, table

LABEL = "doc_id bigint, quality int"


def make_corrupted_text(seed, num_passages, corrupted_index):
    """Generate synthetic text, replacing the passage at ``corrupted_index`` (if any) with spam."""
    return " ".join(
        "$$$ buy!!! " * 32 if i == corrupted_index else make_text(64, f"{seed}/{i}")
        for i in range(num_passages)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention.untrained(5, rng)
    network.layers["output"] += rng.normal(size=network.layers["output"].shape)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 3, 5])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - network.forward(instances, bag_sizes).scores)
        ).mean()

    for name, gradient in network.gradients(instances, bag_sizes, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.layers[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_passages_cover_each_word_once_and_blank_text_yields_one_passage():
    features, passage_counts = encode_passages(
        pa.array([None, " ", make_text(64, 0), make_text(65, 0), make_text(6400, 0)]),
        64,
    )
    assert passage_counts.tolist() == [1, 1, 1, 2, 100]
    assert features[:, -1].sum() * 64 == 64 + 65 + 6400
    assert not features[:2].any()


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    rng = random.Random(0)
    corrupted_indices = [
        rng.randrange(8) if doc_id % 2 else None for doc_id in range(200)
    ]
    docs_df = make_documents(
        spark,
        [
            make_corrupted_text(doc_id, 8, index)
            for doc_id, index in enumerate(corrupted_indices)
        ],
    )
    model = train_quality_model(
        docs_df,
        table(
            spark,
            [
                (doc_id, int(index is None))
                for doc_id, index in enumerate(corrupted_indices)
            ],
            LABEL,
        ),
    )
    predictions = by_id(
        score_quality(
            make_documents(
                spark,
                [make_corrupted_text("new", 30, index) for index in (None, 29, 29)],
            ),
            model,
        )
    )
    assert (
        predictions[0].quality_score > 0.9
        and 0.5 > predictions[1].quality_score == predictions[2].quality_score
    )
    assert np.argmax(predictions[1].passage_attention) == 29
    assert sum(predictions[1].passage_attention) == pytest.approx(1)


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(attention, "fit", lambda bags, *_: [len(bag) for bag in bags])
    docs_df = make_documents(spark, [make_text(128, seed) for seed in range(50)])
    labels_df = table(spark, [(doc_id, 1) for doc_id in range(500)], LABEL)
    assert train_quality_model(docs_df, labels_df, max_documents=10).network == [2] * 10
    assert train_quality_model(docs_df, labels_df, max_passages=7).network == [2] * 3


def test_scores_default_to_half_without_valid_labels(spark):
    docs_df = make_documents(spark, [None, "", "Some words."])
    model = train_quality_model(
        docs_df, table(spark, [(0, None), (None, 1), (99, 0)], LABEL)
    )
    assert [row.quality_score for row in score_quality(docs_df, model).collect()] == [
        0.5
    ] * 3
