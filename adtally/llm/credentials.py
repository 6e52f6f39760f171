"""Secret detection in text using three regex rules and token formats inferred from labelled credentials.

Each format is a probabilistic automaton. Every sufficiently long token is scored under each format and compared
against a background model of the corpus's tokens.
"""

import math
import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.automata import END_SYMBOL, ALPHABET_SIZE, Automaton, infer_automaton
from adtally.llm.batches import (
    Columns,
    with_batch_columns,
    map_slices,
    aggregate_partitions,
)
from adtally.llm.frames import bounded_sample
from adtally.llm.spans import Rule, replace_spans
from adtally.llm.words import Words, make_translation_table
from adtally.scratch import materialize

_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "(?P<value>AKIA[A-Z0-9]{14,})"
_HEX_PATTERN = "(?P<value>[0-9a-f]{16,})"

# Check an assignment's value length after matching, so that a short value is never parsed as another assignment's key.
RULES = (
    Rule(
        "assign",
        f"(?ai){_ASSIGNMENT_PATTERN}",
        hint=f"(?i){_ASSIGNMENT_PATTERN}",
        accepts=lambda match: len(match["value"]) >= 12,
    ),
    Rule("access", _ACCESS_KEY_PATTERN, hint=_ACCESS_KEY_PATTERN),
    Rule("hex", _HEX_PATTERN, hint=_HEX_PATTERN),
)
LEARNED_KIND = "learned"

# Published token formats as (prefix, alphabet of the random part, length of the random part).
PUBLISHED_FORMATS = {
    "aws_temporary_key": ("ASIA", ascii_uppercase + "234567", 16),
    "github_token": ("ghp_", ascii_letters + digits, 36),
    "gitlab_token": ("glpat-", ascii_letters + digits + "_-", 20),
    "google_api_key": ("AIza", ascii_letters + digits + "_-", 35),
    "hugging_face_token": ("hf_", ascii_letters, 34),
    "npm_token": ("npm_", ascii_letters + digits, 36),
    "stripe_key": ("sk_live_", ascii_letters + digits, 24),
}

MIN_TOKEN_LENGTH = 16
MAX_EXAMPLE_LENGTH = 512
MAX_FORMATS = 256

_TOKEN_CHARACTERS = make_translation_table(
    ascii_letters + digits + "+/_.=-", beyond_ascii=False
)
# Candidates are runs of token characters with surrounding periods stripped, plus each long segment between separators.
_CANDIDATE_PATTERNS = tuple(
    re.compile(pattern) for pattern in (rb"[^.](?:.*[^.])?", rb"[A-Za-z0-9_-]+")
)

SPAN_SCHEMA = "struct<kind: string, start: bigint, end: bigint, value_start: bigint, format: string, bits: double>"


@dataclass(frozen=True)
class Format:
    """A credential format, with the length range and minimum per-symbol log-likelihood derived from its examples."""

    name: str
    automaton: Automaton
    lengths: range
    least_per_symbol: float

    @classmethod
    def infer(cls, name: str, examples: Sequence[bytes]) -> "Format":
        """Infer a format from ``examples``."""
        automaton = infer_automaton(examples)
        lengths = np.array([len(example) for example in examples])
        per_symbol_scores = automaton.log_likelihoods(examples) / (lengths + 1)
        return cls(
            name,
            automaton,
            range(lengths.min() * 3 // 4, lengths.max() * 2 + 1),
            1.1 * per_symbol_scores.min(),
        )

    def log_likelihoods(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Return each token's log-likelihood, or ``-inf`` if its length or per-symbol score is out of range."""
        lengths = np.array([len(token) for token in tokens], np.int64)
        valid_indices = np.flatnonzero(
            (lengths >= self.lengths.start) & (lengths < self.lengths.stop)
        )
        scores = np.full(len(tokens), -np.inf)
        scores[valid_indices] = self.automaton.log_likelihoods(
            [tokens[index] for index in valid_indices]
        )
        return np.where(
            scores >= self.least_per_symbol * (lengths + 1), scores, -np.inf
        )


@dataclass(frozen=True)
class SecretModel:
    """Flags tokens at least ``2 ** min_bits`` times as likely under their best format as under the background model."""

    formats: tuple[Format, ...]
    background: Automaton
    min_bits: float = 20.0

    def spans(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's secret spans sorted by start offset. Ties follow ``RULES`` order, then learned spans."""
        spans_by_row: list[list[dict]] = [[] for _ in range(len(texts))]
        for rule in RULES:
            for row, match in rule.find(texts):
                offsets = {
                    "start": match.start(),
                    "end": match.end(),
                    "value_start": match.start("value"),
                }
                spans_by_row[row].append({"kind": rule.kind, **offsets})
        for row, start, end, name, bits in self._recognise(texts):
            offsets = {"start": start, "end": end, "value_start": start}
            spans_by_row[row].append(
                {"kind": LEARNED_KIND, **offsets, "format": name, "bits": bits}
            )
        return [sorted(spans, key=lambda span: span["start"]) for spans in spans_by_row]

    def _recognise(self, texts: pa.Array) -> Iterator[tuple]:
        words = Words(texts, _TOKEN_CHARACTERS)
        candidate_spans = _find_candidate_spans(words)
        if not candidate_spans or not self.formats:
            return
        tokens = [words.data[start:end] for start, end in candidate_spans]
        scores = np.array(
            [token_format.log_likelihoods(tokens) for token_format in self.formats]
        )
        matched_indices = np.flatnonzero(np.isfinite(scores.max(axis=0)))
        background_scores = self.background.log_likelihoods(
            [tokens[index] for index in matched_indices]
        )
        for index, bits in zip(
            matched_indices,
            (scores.max(axis=0)[matched_indices] - background_scores) / math.log(2),
            strict=True,
        ):
            if bits >= self.min_bits:
                row = (
                    np.searchsorted(
                        words.text_starts, candidate_spans[index][0], "right"
                    )
                    - 1
                )
                start, end = words.code_points(
                    row, np.array(candidate_spans[index])
                ).tolist()
                yield row, start, end, self.formats[
                    scores[:, index].argmax()
                ].name, bits


def extract_credentials_by_rules(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of regex rule matches, as training data that needs no manual labelling."""

    def extract_matches(batch: pa.RecordBatch) -> Columns:
        matches = {
            (rule.kind, match["value"])
            for rule in RULES
            for _, match in rule.find(batch["text"])
        }
        return {
            "kind": [kind for kind, _ in matches],
            "value": [value for _, value in matches],
        }

    return map_slices(docs.select("text"), extract_matches, "kind string, value string")


def train_secret_model(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    published_formats: Mapping[str, tuple[str, str, int]] = PUBLISHED_FORMATS,
    max_examples: int = 256,
) -> SecretModel:
    """Infer a format for each ``kind`` in ``credentials`` and train the background model on all ``docs``.

    ``credentials`` defaults to ``extract_credentials_by_rules(docs)``. Each format is learned from at most
    ``max_examples`` distinct values consisting of up to ``MAX_EXAMPLE_LENGTH`` token characters; rows with nulls are
    skipped. Each entry in ``published_formats`` is learned from ``max_examples`` randomly generated tokens.
    """
    labelled = (
        (extract_credentials_by_rules(docs) if credentials is None else credentials)
        .select("kind", "value")
        .dropna()
    )
    is_valid = F.col("value").rlike(rf"\A[A-Za-z0-9+/_.=-]{{1,{MAX_EXAMPLE_LENGTH}}}\z")
    labelled = materialize(labelled.filter(is_valid).distinct())
    kinds = [
        row.kind
        for row in labelled.select("kind").distinct().limit(MAX_FORMATS + 1).collect()
    ]
    if len(kinds) > MAX_FORMATS:
        raise ValueError(f"the credentials have more than {MAX_FORMATS} kinds")

    examples = {
        name: _generate_random_tokens(*spec, count=max_examples)
        for name, spec in published_formats.items()
    }
    for kind in kinds:
        sample = bounded_sample(
            labelled.filter(F.col("kind") == kind), max_examples, "value"
        )
        examples[kind] = [row.value.encode() for row in sample.collect()]
    return SecretModel(
        tuple(Format.infer(name, examples[name]) for name in sorted(examples)),
        _train_background_model(docs),
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secret_spans`` column with regex rule matches over the full ``text`` and tokens detected by ``model``.

    Spans of different kinds may overlap. ``value_start`` is the offset of the secret itself, after the key in an
    assignment. Learned spans also include their ``format`` and log-likelihood ratio in ``bits``. Null and empty texts
    produce an empty list, and duplicate rows produce identical lists. Does not trigger a shuffle.
    """
    return with_batch_columns(
        docs,
        lambda batch: {"secret_spans": model.spans(batch["text"])},
        f"secret_spans array<{SPAN_SCHEMA}>",
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace the values that ``find_secrets`` detects in ``text`` with ``placeholder``. Nulls are preserved."""

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "text": replace_spans(
                batch["text"],
                pa.array(model.spans(batch["text"])),
                placeholder,
                "value_start",
            )
        }

    return with_batch_columns(docs, redact_batch, "text string")


def _find_candidate_spans(words: Words) -> list[tuple[int, int]]:
    has_min_length = words.ends - words.starts >= MIN_TOKEN_LENGTH
    word_spans = zip(
        words.starts[has_min_length].tolist(),
        words.ends[has_min_length].tolist(),
        strict=True,
    )
    candidate_spans = {
        match.span()
        for span in word_spans
        for pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(words.data, *span)
    }
    return sorted(
        (start, end)
        for start, end in candidate_spans
        if end - start >= MIN_TOKEN_LENGTH
    )


def _generate_random_tokens(
    prefix: str, alphabet: str, length: int, count: int
) -> list[bytes]:
    rng = random.Random(prefix)
    return [
        (prefix + "".join(rng.choices(alphabet, k=length))).encode()
        for _ in range(count)
    ]


def _train_background_model(docs: DataFrame) -> Automaton:
    """Fit a character-level Markov chain to all tokens in the corpus."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(ALPHABET_SIZE**2, np.int64)
        for batch in batches:
            codes = Words(batch["text"], _TOKEN_CHARACTERS).codes
            counts += np.bincount(
                codes[:-1] * np.uint16(ALPHABET_SIZE) + codes[1:], minlength=len(counts)
            )
        yield {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}

    counts = np.zeros((ALPHABET_SIZE, ALPHABET_SIZE))
    partition_counts = aggregate_partitions(
        docs.select("text"), count_bigrams, "pair int, count bigint"
    )
    for bigram, count in partition_counts.groupBy("pair").sum("count").collect():
        counts.flat[bigram] = count
    counts[END_SYMBOL, END_SYMBOL] = 0
    # Each state is the previous character. Tokens follow a space, so the initial state copies the space's counts.
    counts[0] = counts[END_SYMBOL]
    return Automaton.from_counts(
        np.tile(np.arange(ALPHABET_SIZE), (ALPHABET_SIZE, 1)), counts
    )
