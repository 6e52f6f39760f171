"""Bayesian language identification that combines a document's text with metadata about its source.

    P(language | document) ~ P(text | language) * P(declared language | language) * P(language | host)

The first term is a byte trigram model. The second weights the declared language by how accurate declarations are
across the corpus. The third is the language distribution of the host's other documents, smoothed hierarchically: host
towards domain, domain towards top-level domain (suffix), and suffix towards the whole corpus.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import (
    Columns,
    with_batch_columns,
    map_slices,
    aggregate_partitions,
)
from adtally.llm.words import SPACE, Words, make_translation_table
from adtally.operators.joins import join_dimension, get_unused_column_name
from adtally.scratch import materialize

UNDETERMINED = "und"

# Number of hash buckets per language. Bucket 0 is reserved for positions between words.
NUM_TRIGRAM_BUCKETS = (1 << 16) + 1
MAX_LANGUAGES = 256

# Country-code top-level domains that have one dominant language.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_LETTERS = make_translation_table(ascii_letters, beyond_ascii=True)
_HOST_LEVELS = ("suffix", "domain", "host")
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log-probabilities of hashed trigrams. The last language, undetermined, is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language. Texts without letters get 0."""
        buckets, starts = _hash_trigrams(texts)
        buffer = np.empty(len(buckets))
        rows = (row.astype(np.float64) for row in self.log_probabilities)
        # Bucket indices are always in range; mode="wrap" only avoids NumPy's bounds check and an extra buffer.
        sums = [
            np.add.reduceat(row.take(buckets, out=buffer, mode="wrap"), starts[:-1])
            for row in rows
        ]
        # Each byte appears in three trigrams, so divide to avoid triple-counting the evidence.
        return np.column_stack(sums) / 3

    def indicator(self, tags: Sequence[str | None]) -> np.ndarray:
        """One-hot encode language tags. Unknown tags map to undetermined, and nulls to a row of zeros."""
        columns = {language: column for column, language in enumerate(self.languages)}
        one_hot = np.zeros((len(tags), len(columns)))
        for row, tag in enumerate(tags):
            if tag is not None:
                one_hot[row, columns.get(tag, -1)] = 1
        return one_hot


def train_trigram_model(labelled: DataFrame) -> TrigramModel:
    """Train a model from the trigram counts of ``text`` per ``lang``. Rows missing either value are skipped.

    Unseen trigrams share the probability mass reserved by Witten-Bell smoothing.
    """
    labelled = labelled.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang") != UNDETERMINED
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    partial_counts = aggregate_partitions(
        labelled, _count_trigrams, "lang string, cell int, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    counts = np.zeros((len(languages) + 1, NUM_TRIGRAM_BUCKETS))
    rows = pc.index_in(totals["lang"], pa.array(languages, totals["lang"].type))
    counts[rows.to_numpy(), totals["cell"].to_numpy()] = totals["count"].to_numpy()
    num_seen = np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1)
    log_probs = np.log(
        (counts + num_seen / NUM_TRIGRAM_BUCKETS)
        / (counts.sum(axis=1, keepdims=True) + num_seen)
    )
    log_probs[:, 0] = 0
    return TrigramModel((*languages, UNDETERMINED), log_probs.astype(np.float32))


def identify_language(
    docs: DataFrame,
    model: TrigramModel,
    host: str | None = None,
    declared: str | None = None,
    min_confidence: float = 0.8,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Add each document's likeliest ``language`` and its posterior probability as ``language_confidence``.

    ``host`` and ``declared`` name the columns, if any, that hold a host name or other origin and a declared language
    tag. Each level of the prior leans on the one above as if on ``prior_strength`` documents.

    The language is 'und' where the posterior is below ``min_confidence`` or the text is like none that the model
    knows. A null or empty text, or one without letters, is 'und' with confidence 0. A null declaration is no
    evidence, and null hosts form one host. Repeated rows all count towards the priors and get the same result. Ties
    go to the language that sorts first.
    """
    host_key, tag_col, votes_col = (
        get_unused_column_name(docs, name)
        for name in ("host_key", "declared_tag", "language_mixes")
    )
    primary_tag = F.nullif(
        F.regexp_extract(_lower_or_empty(declared), "^ *([a-z]{2,3})(?![a-z])", 1),
        F.lit(""),
    )
    keyed = docs.withColumns({host_key: _lower_or_empty(host), tag_col: primary_tag})

    def compute_votes(batch: pa.RecordBatch) -> Columns:
        votes = _compute_language_votes(model.log_likelihoods(batch["text"]))
        tag_mask = model.indicator(batch["tag"].to_pylist())
        return {
            "host": batch["host"],
            "votes": pa.FixedSizeListArray.from_arrays(votes.ravel(), votes.shape[1]),
            "claimed": votes.sum(axis=1) * tag_mask.sum(axis=1),
            "confirmed": (votes * tag_mask).sum(axis=1),
        }

    doc_votes = keyed.select(
        F.col(host_key).alias("host"), F.col(tag_col).alias("tag"), "text"
    )
    doc_votes = map_slices(
        doc_votes,
        compute_votes,
        "host string, votes array<double>, claimed double, confirmed double",
    )
    vote_sums = F.array(
        *(F.sum(F.col("votes")[column]) for column in range(len(model.languages)))
    )
    agg_exprs = (
        vote_sums.alias("votes"),
        F.sum("claimed").alias("claimed"),
        F.sum("confirmed").alias("confirmed"),
    )
    hosts = materialize(doc_votes.groupBy("host").agg(*agg_exprs))
    corpus_totals = hosts.agg(*agg_exprs).first()
    corpus_votes = np.array([votes or 0 for votes in corpus_totals.votes])
    # Smooth with a prior of 9 correct declarations out of 10.
    tag_accuracy = ((corpus_totals.confirmed or 0) + 9) / (
        (corpus_totals.claimed or 0) + 10
    )

    def predict_language(batch: pa.RecordBatch) -> Columns:
        log_likelihoods = model.log_likelihoods(batch["text"])
        tag_mask = model.indicator(batch[tag_col].to_pylist())
        prior = _host_prior(
            model,
            _compute_language_votes(log_likelihoods),
            corpus_votes,
            batch[votes_col],
            prior_strength,
        )
        tag_likelihoods = np.where(
            tag_mask,
            tag_accuracy,
            (1 - tag_accuracy) / max(len(model.languages) - 1, 1),
        )
        posterior = _softmax(log_likelihoods + np.log(tag_likelihoods) + np.log(prior))
        confidence = posterior.max(axis=1) * log_likelihoods.any(axis=1)
        is_confident = (confidence >= min_confidence) & (confidence > 0)
        language = np.array(model.languages)[
            np.where(is_confident, posterior.argmax(axis=1), -1)
        ]
        return {"language": language, "language_confidence": confidence}

    joined = join_dimension(
        keyed,
        materialize(_aggregate_votes_by_host_level(hosts, vote_sums)).toDF(
            host_key, votes_col
        ),
        [host_key],
    )
    return with_batch_columns(
        joined, predict_language, "language string, language_confidence double"
    ).drop(host_key, tag_col, votes_col)


def _lower_or_empty(column: str | None) -> Column:
    return (
        F.coalesce(F.lower(F.col(column).cast("string")), F.lit(""))
        if column
        else F.lit("")
    )


def _aggregate_votes_by_host_level(hosts: DataFrame, vote_sums: Column) -> DataFrame:
    """Return each host with its per-language vote totals at the suffix, domain and host levels."""
    keys = {
        "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
    }
    joined = keyed = hosts.withColumns({**keys, "host_votes": F.col("votes")})
    for level in keys:
        joined = join_dimension(
            joined, keyed.groupBy(level).agg(vote_sums.alias(f"{level}_votes")), [level]
        )
    return joined.select(
        "host",
        F.struct("suffix", *(f"{level}_votes" for level in _HOST_LEVELS)).alias(
            "mixes"
        ),
    )


def _host_prior(
    model: TrigramModel,
    doc_votes: np.ndarray,
    corpus_votes: np.ndarray,
    level_votes: pa.StructArray,
    strength: float,
) -> np.ndarray:
    """Compute the leave-one-out language prior, smoothing from the corpus down to the host.

    Each document's own vote (``doc_votes``) is excluded to avoid double-counting its text.
    """

    def smooth(votes: np.ndarray, parent_prior: np.ndarray | float) -> np.ndarray:
        other_votes = np.maximum(votes - doc_votes, 0)
        return (other_votes + strength * parent_prior) / (
            other_votes.sum(axis=1, keepdims=True) + strength
        )

    prior = smooth(corpus_votes, 1 / doc_votes.shape[1])
    # For a country-code suffix, start from an equal blend of the corpus prior and that country's language.
    prior += model.indicator(
        [
            COUNTRY_LANGUAGES.get(suffix)
            for suffix in level_votes.field("suffix").to_pylist()
        ]
    )
    prior /= prior.sum(axis=1, keepdims=True)
    for level in _HOST_LEVELS:
        prior = smooth(
            level_votes.field(f"{level}_votes")
            .flatten()
            .to_numpy()
            .reshape(doc_votes.shape),
            prior,
        )
    return prior


def _compute_language_votes(log_likelihoods: np.ndarray) -> np.ndarray:
    """Normalize each text's likelihoods into soft votes that sum to 1. Texts without letters get all zeros."""
    return _softmax(log_likelihoods) * log_likelihoods.any(axis=1, keepdims=True)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each byte of the lowercased texts, and each text's start offset."""
    words = Words(pc.utf8_lower(texts), _LETTERS)
    starts = words.text_starts - 1
    buckets = np.ndarray(starts[-1], "<u4", words.data, strides=1) & 0xFFFFFF
    buckets *= np.uint32(0x9E3779B1)
    buckets >>= 16
    buckets += 1
    buckets *= words.codes[1 : starts[-1] + 1] != SPACE
    return buckets.astype(np.intp), starts


def _count_trigrams(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(NUM_TRIGRAM_BUCKETS, np.int64))
    for batch in parts:
        for language in batch["lang"].unique():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[language.as_py()] += np.bincount(
                buckets, minlength=NUM_TRIGRAM_BUCKETS
            )
    for language, bucket_counts in counts.items():
        seen_buckets = np.flatnonzero(bucket_counts[1:]) + 1
        yield {
            "lang": [language] * len(seen_buckets),
            "cell": seen_buckets,
            "count": bucket_counts[seen_buckets],
        }
