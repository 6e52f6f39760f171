"""Finding personal data: four fixed rules, and further identifiers discovered from the words around known ones.

The rules' matches are the seeds. Every identifier-like token is linked to the patterns that it occurs in: its shape
together with the words before or after it. Scores then flow back and forth in that graph. A pattern is trusted for a
kind when most of its distinct identifiers are of that kind, and a trusted pattern vouches for its other identifiers.
"""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import Columns, map_slices
from adtally.llm.frames import join_findings, document_key
from adtally.llm.spans import Rule, replace_ranges
from adtally.operators.joins import join_dimension
from adtally.scratch import materialize


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The email and IP regexes also consume incomplete matches, which their validators then reject. Otherwise the engine
# would retry from every character of such a run, taking quadratic time without finding anything new.
RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        "@",
        lambda match: match[1],
    ),
    Rule("ip", r"[0-9]+(?:(?:\.[0-9]+){3})?", r"[0-9](\.[0-9]+){3}", _is_ipv4_address),
    Rule("card", "[0-9](?:[ -]?[0-9])++", "[0-9]([ -]?[0-9]){12}", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)

# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_CANDIDATE_RULE = Rule(
    "candidate",
    r"(?<![\w@.+/-])(?:[+(]?[0-9](?:[ ()./-]{0,2}[0-9])+(?![.+/-]?[\w@])|(?=[\w.+/-]*[0-9@])\w+(?:[@.+/-]\w+)*)",
    "[0-9@]",
    lambda match: len(match[0]) >= 6,
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

CONTEXT_CHARACTERS = 64

# The z-score for the Wilson lower bound on a pattern's precision. With millions of patterns, a smaller value would
# accept many of them by chance.
MARGIN = 3.0

SPAN_SCHEMA = "struct<start: bigint, end: bigint, kind: string, learned: boolean, confidence: double>"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.5,
    generations: int = 4,
) -> DataFrame:
    """Add ``personal_spans``: the rule-based and learned PII spans in the full ``text``, sorted by position.

    ``seeds`` optionally supplies known identifiers of any kind, such as account numbers, as ``kind`` and ``value``.
    Bootstrapping stops when no new identifiers are found, or after ``generations`` iterations to limit semantic drift.
    Every mention of a known identifier is tagged. Pass the result to ``spans.redact`` to remove them.

    Null and empty texts get an empty array. Rows with a duplicate or null ``doc_id`` each get the spans of their own
    text, and duplicates add no evidence. If two kinds tie for an identifier, the one that sorts last is used.
    """
    keyed = docs.select(document_key().alias("document"), "text")
    fields = (
        "start bigint, end bigint, kind string, value string, patterns array<string>"
    )
    mentions = materialize(
        map_slices(
            keyed,
            _extract_mentions,
            f"document {keyed.schema[0].dataType.simpleString()}, {fields}",
        )
    )
    rule_matches = mentions.filter(F.isnotnull("kind"))
    candidates = mentions.filter(F.isnull("kind")).drop("kind")
    all_seeds = rule_matches.select("kind", "value")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("kind", "value").dropna())

    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    learned = join_dimension(
        candidates,
        bootstrap_labels(edges, all_seeds, min_confidence, generations),
        ["value"],
    )
    spans = rule_matches.withColumns(
        {"learned": F.lit(False), "confidence": F.lit(1.0)}
    ).unionByName(learned.withColumn("learned", F.lit(True)))
    span = F.struct("start", "end", "kind", "learned", "confidence")
    findings = spans.groupBy("document").agg(
        F.array_sort(F.collect_set(span)).alias("personal_spans")
    )
    empty_spans = F.array().cast(f"array<{SPAN_SCHEMA}>")
    return join_findings(docs, findings).withColumn(
        "personal_spans", F.coalesce("personal_spans", empty_spans)
    )


def bootstrap_labels(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, generations: int
) -> DataFrame:
    """Propagate seed labels over the pattern-value ``edges``, which must be distinct.

    Returns ``value``, ``kind`` and ``confidence`` for the seeds and all learned identifiers.
    """
    edges = materialize(edges)
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    # Prune patterns with too few identifiers to reach min_confidence even at 100% precision.
    sizes = materialize(
        sizes.filter(_wilson_lower_bound(F.lit(1.0), F.col("size")) >= min_confidence)
    )
    edges = materialize(join_dimension(edges, sizes, ["pattern"]))
    entities = materialize(
        _select_most_confident(seeds.withColumn("confidence", F.lit(1.0)), "value")
    )

    for _ in range(generations):
        support = join_dimension(edges, entities, ["value"]).groupBy(
            "pattern", "size", "kind"
        )
        scored = support.agg(
            _wilson_lower_bound(
                F.sum("confidence") / F.col("size"), F.col("size")
            ).alias("confidence")
        )
        trusted = materialize(
            _select_most_confident(
                scored.filter(F.col("confidence") >= min_confidence), "pattern"
            )
        )
        propagated = join_dimension(edges, trusted, ["pattern"]).select(
            *entities.columns
        )
        previous = entities
        entities = materialize(
            _select_most_confident(entities.union(propagated), "value")
        )
        if entities.count() == previous.count():
            break
    return entities


def _select_most_confident(scored: DataFrame, key: str) -> DataFrame:
    return (
        scored.groupBy(key)
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select(key, "best.*")
    )


def _wilson_lower_bound(precision: Column, size: Column) -> Column:
    """Return the lower bound of the Wilson score interval, rounded so that summation order does not affect it."""
    spread = MARGIN * F.sqrt(precision * (1 - precision) * size + MARGIN**2 / 4)
    return F.round((precision * size + MARGIN**2 / 2 - spread) / (size + MARGIN**2), 6)


def _extract_mentions(part: pa.RecordBatch) -> Columns:
    rule_matches = defaultdict(list)
    for rule in RULES:
        for row, match in rule.find(part["text"]):
            rule_matches[row].append((rule.kind, match))
    mentions = []
    for row in _CANDIDATE_RULE.hinted(part["text"]):
        rule_spans = [match.span() for _, match in rule_matches[row]]
        masked = replace_ranges(
            part["text"][row].as_py(), rule_spans, lambda length: "\0" * length
        )
        matches = rule_matches[row] + [
            (None, match) for match in _CANDIDATE_RULE.matches(masked)
        ]
        mentions += [
            (
                row,
                *match.span(),
                kind,
                match[0],
                _extract_context_patterns(masked, match),
            )
            for kind, match in matches
        ]
    names = ("document", "start", "end", "kind", "value", "patterns")
    columns = {
        name: [mention[index] for mention in mentions]
        for index, name in enumerate(names)
    }
    return columns | {
        "document": part["document"].take(pa.array(columns["document"], pa.int64()))
    }


def _extract_context_patterns(text: str, match: re.Match) -> list[str]:
    """Combine the identifier's shape with each context window: 1-3 words before, 1 on each side, and 2 after."""
    shape = (
        "<address>"
        if "@" in match[0]
        else "<code>" if _WORD_PATTERN.search(match[0]) else "<number>"
    )
    before = _WORD_PATTERN.findall(
        text[max(0, match.start() - CONTEXT_CHARACTERS) : match.start()].lower()
    )
    after = _WORD_PATTERN.findall(
        text[match.end() : match.end() + CONTEXT_CHARACTERS].lower()
    )
    return [
        " ".join([*before[len(before) - left :], shape, *after[:right]])
        for left, right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if left <= len(before) and right <= len(after)
    ]
