"""License notice detection using only DataFrame functions.

A logistic regression over each paragraph's unigrams and bigrams predicts the license family. The probability that the
paragraph is a notice at all is calibrated on held-out examples. A prediction is confirmed if the paragraph also
contains most of the n-grams of one of that family's known notices.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.frames import (
    join_findings,
    bounded_sample,
    constant_table,
    document_key,
    salt_bucket,
)
from adtally.llm.license_notices import HARD_NEGATIVES, build_standard_notices
from adtally.scratch import materialize

UNKNOWN = "unknown"

# Like numbers, stop words carry no signal alone. They only count in bigrams, so ordinary paragraphs get no features.
STOP_WORDS = frozenset(
    "a an and any are as at be by for from in is it no not of on or that the this to was with you".split()
)

# Long paragraphs contain many vocabulary words by chance. Synthetic negatives mimic this by taking every n-th word.
SCATTER_STEPS = (3, 7, 13, 29)

REG_PARAM = 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """License classifier parameters.

    The classes are ``UNKNOWN`` followed by the families. ``weights`` has one row per n-gram and one column per class.
    """

    templates: Mapping[str, list[list[str]]]
    weights: Mapping[str, list[float]]
    intercepts: list[float]
    slope: float = 1.0
    shift: float = 0.0


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 2_000,
    separator: str = "\n",
) -> LicenseModel:
    """Train a classifier to distinguish the families in ``notices`` from each other and from ordinary paragraphs.

    ``notices`` defaults to the standard notices. The unknown class is trained on hard negatives, synthetic negatives,
    and at most ``max_paragraphs`` paragraphs from ``docs`` that share vocabulary with the notices but match none. A
    quarter of the examples is held out of an initial fit to calibrate that class (Platt scaling). The final weights
    are fitted on all examples.
    """
    spark, notices = docs.sparkSession, notices or build_standard_notices()
    templates = {
        family: list(filter(None, map(_extract_ngrams, notices[family])))
        for family in sorted(notices)
    }
    vocabulary = sorted(
        {
            ngram
            for family in templates.values()
            for template in family
            for ngram in template
        }
    )

    sampled = bounded_sample(docs.select("doc_id", "text"), max_paragraphs, "doc_id")
    sampled = _vectorize_paragraphs(sampled, vocabulary, separator).withColumn(
        "family", F.explode(F.lit(list(templates)))
    )
    scored = (
        _with_template_match(sampled, templates)
        .groupBy("place", "ngrams")
        .agg(F.max("template_match").alias("closest"))
    )
    negatives = scored.filter("closest < 0.5")
    negatives = (
        negatives.orderBy(F.xxhash64("place"))
        .limit(max_paragraphs)
        .select(F.lit(0).alias("label"), "ngrams")
    )
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]
    synthetic_negatives = [
        unigrams[start::step]
        for step in (*SCATTER_STEPS, len(unigrams))
        for start in range(step)
    ]
    seed_negatives = [*map(_extract_ngrams, HARD_NEGATIVES), *synthetic_negatives]
    seed_rows = [
        (label, ngrams)
        for label, examples in enumerate([seed_negatives, *templates.values()])
        for ngrams in examples
    ]
    examples = constant_table(
        spark, seed_rows, "label int, ngrams array<string>"
    ).union(negatives)
    examples = materialize(
        examples.groupBy("label", "ngrams")
        .agg(F.sqrt(F.count("*")).alias("weight"))
        .repartition(1)
    )

    is_holdout = salt_bucket(F.lit(4), "ngrams") == 0
    slope, shift = _fit_calibration(
        _fit(examples.filter(~is_holdout), templates, vocabulary),
        examples.filter(is_holdout),
    )
    return replace(_fit(examples, templates, vocabulary), slope=slope, shift=shift)


def find_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_template_match: float = 0.6,
    separator: str = "\n",
) -> DataFrame:
    """Split each full ``text`` into paragraphs on the ``separator`` regex and classify every paragraph.

    Adds ``license_notices``, the paragraphs with a notice probability of at least 0.5: their zero-based index,
    ``family``, ``probability``, ``template_match`` and ``confirmed`` flag. ``licenses`` lists the confirmed families
    sorted by name, and ``license`` is the most likely of them, or 'unknown'.

    Null and empty texts have no notices. Rows with a duplicate or null ``doc_id`` each get the notices for their own
    text. Ties are broken by the earliest paragraph.
    """
    classified = _classify_paragraphs(
        _vectorize_paragraphs(docs, list(model.weights), separator), model
    ).filter("is_notice >= 0.5")
    is_confirmed = F.col("template_match") >= min_template_match
    notice = F.struct(
        "place.paragraph",
        "family",
        "probability",
        "template_match",
        is_confirmed.alias("confirmed"),
    )
    family = F.when(is_confirmed, F.col("family"))
    findings = (
        _with_template_match(classified, model.templates)
        .groupBy(F.col("place.document").alias("document"))
        .agg(
            F.min_by(
                family,
                F.struct(~is_confirmed, -F.col("probability"), "place.paragraph"),
            ).alias("license"),
            F.array_sort(F.collect_set(family)).alias("licenses"),
            F.array_sort(F.collect_list(notice)).alias("license_notices"),
        )
    )
    defaults = {
        "license": F.lit(UNKNOWN),
        "licenses": F.array(),
        "license_notices": F.array(),
    }
    return join_findings(docs, findings).withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _extract_ngrams(notice: str) -> list[str]:
    """Extract the n-grams of a labelled sentence, using the same tokenization as ``_vectorize_paragraphs``."""
    words = re.findall(r"[^\W_]+", notice.lower().replace("licenc", "licens"))
    content_words = {
        word for word in words if word not in STOP_WORDS and not word.isdigit()
    }
    return sorted(
        content_words
        | {
            " ".join(pair)
            for pair in pairwise(words)
            if content_words.intersection(pair)
        }
    )


def _vectorize_paragraphs(
    docs: DataFrame, vocabulary: Sequence[str], separator: str
) -> DataFrame:
    """Return each paragraph's key (``place``) and its ``ngrams`` in ``vocabulary``, omitting paragraphs with none."""
    text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    keyed = docs.select(
        document_key().alias("document"), F.split(text, separator).alias("paragraphs")
    )
    # Use the *_outer generators so that Spark does not evaluate their input a second time for an emptiness check.
    paragraphs = keyed.select(
        "document", F.posexplode_outer("paragraphs").alias("paragraph", "text")
    )
    tokenized = paragraphs.select(
        "document", "paragraph", F.split("text", r"[^\p{L}\p{N}]+").alias("words")
    )
    pairs = F.inline_outer(
        F.arrays_zip("words", F.slice("words", 2, F.size("words")))
    ).alias("word", "next")
    first_words = sorted({ngram.partition(" ")[0] for ngram in vocabulary})
    unigram_and_bigram = F.array("word", F.concat("word", F.lit(" "), "next"))
    return (
        tokenized.select("document", "paragraph", pairs)
        .filter(_is_in_ngrams("word", first_words))
        .select("document", "paragraph", F.explode(unigram_and_bigram).alias("ngram"))
        .filter(_is_in_ngrams("ngram", vocabulary))
        .groupBy(F.struct("document", "paragraph").alias("place"))
        .agg(F.array_sort(F.collect_set("ngram")).alias("ngrams"))
    )


def _is_in_ngrams(column: str, ngrams: Sequence[str]) -> Column:
    """Build an ``IN`` predicate that runs as a hash set lookup.

    N-grams contain no quotes, and a single SQL expression is much faster to build than one literal per n-gram.
    """
    return F.expr(f"{column} IN ({', '.join(map(repr, ngrams))})")


def _classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add each paragraph's most likely ``family``, its ``probability``, and the notice probability ``is_notice``."""
    weights = _create_model_table(
        paragraphs.sparkSession, model.weights, "ngram string, weights array<double>"
    )
    terms = paragraphs.select("place", F.explode("ngrams").alias("ngram")).join(
        weights, "ngram"
    )
    logits = [
        F.sum(F.col("weights")[index]) + intercept
        for index, intercept in enumerate(model.intercepts)
    ]
    scored = terms.groupBy("place").agg(
        F.collect_list("ngram").alias("ngrams"),
        logits[0].alias("unknown"),
        F.array(*logits[1:]).alias("logits"),
    )
    max_logit = F.array_max("logits")
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    log_odds = max_logit + F.log(sum_exp) - F.col("unknown")
    p_notice = 1 / (1 + F.exp(-(model.slope * log_odds + model.shift)))
    family = F.element_at(
        F.lit(list(model.templates)), F.array_position("logits", max_logit).cast("int")
    )
    return scored.withColumns(
        {
            "log_odds": log_odds,
            "is_notice": p_notice,
            "family": family,
            "probability": F.round(p_notice / sum_exp, 6),
        }
    )


def _with_template_match(
    paragraphs: DataFrame, templates: Mapping[str, list[list[str]]]
) -> DataFrame:
    """Add ``template_match``: the highest fraction of n-grams a paragraph contains from any template of its family."""
    lookup = _create_model_table(
        paragraphs.sparkSession,
        templates,
        "family string, templates array<array<string>>",
    )
    scores = F.transform(
        "templates",
        lambda template: F.size(F.array_intersect(template, "ngrams"))
        / F.size(template),
    )
    return (
        paragraphs.join(lookup, "family")
        .withColumn("template_match", F.array_max(scores))
        .drop("templates")
    )


def _create_model_table(
    spark: SparkSession, entries: Mapping, schema: str
) -> DataFrame:
    """Create a broadcast lookup table of model data. Its size depends on the notices, not on the corpus."""
    return F.broadcast(constant_table(spark, entries.items(), schema))


def _fit(
    examples: DataFrame, templates: Mapping[str, list[list[str]]], vocabulary: list[str]
) -> LicenseModel:
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    ).transform(examples)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(templates) + 1}}
    lr_model = _build_logistic_regression("multinomial").fit(
        vectors.withMetadata("label", label_metadata)
    )
    weights = dict(
        zip(
            vocabulary,
            lr_model.coefficientMatrix.toArray().T.round(4).tolist(),
            strict=True,
        )
    )
    return LicenseModel(
        templates, weights, lr_model.interceptVector.toArray().round(4).tolist()
    )


def _fit_calibration(model: LicenseModel, holdout: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to the model's notice log-odds on ``holdout`` and return the slope and intercept."""
    scored = _classify_paragraphs(holdout.withColumn("place", F.struct("*")), model)
    scored = materialize(
        scored.select(
            F.sign("place.label").alias("label"), "place.weight", "log_odds"
        ).repartition(1)
    )
    vectors = VectorAssembler(inputCols=["log_odds"], outputCol="features").transform(
        scored
    )
    lr_model = _build_logistic_regression("binomial").fit(vectors)
    return float(lr_model.coefficients[0]), lr_model.intercept


def _build_logistic_regression(family: str) -> LogisticRegression:
    return LogisticRegression(
        family=family,
        weightCol="weight",
        regParam=REG_PARAM,
        standardization=False,
        tol=1e-3,
    )
