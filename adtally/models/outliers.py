"""Multivariate outlier scoring of segments within each campaign type."""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_, mul, sub

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.cleaning import get_recent_records
from adtally.operators.joins import join_dimension
from adtally.operators.performance import compute_exact_totals
from adtally.periods import Lookback
from adtally.schemas import MEASURES, SEGMENT_KEY
from adtally.scratch import materialize

MIN_SEGMENTS = 20
MIN_CORRELATION_DETERMINANT = 1e-9

_FEATURE_INDICES = range(len(MEASURES))


def score_segments(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Score each segment by the squared Mahalanobis distance of its log totals from its campaign type's mean.

    The score is null if the campaign type has too few segments, or if its measures are constant or nearly
    collinear.
    """
    totals = compute_exact_totals(get_recent_records(campaigns, lookback), SEGMENT_KEY)
    features = [
        F.log1p(F.greatest(name, F.lit(0)).cast("double")).alias(f"x{i}")
        for i, name in enumerate(MEASURES)
    ]
    segments = materialize(totals.select(*SEGMENT_KEY, *features))

    models = materialize(_with_ldl_factors(_compute_moments(segments)))
    scored = join_dimension(
        segments, models, ["campaign_type"], "left", nulls_match=True
    )
    # Forward substitution: each residual is the part of a feature not explained by the preceding features.
    for i in _FEATURE_INDICES:
        explained_terms = [
            F.col(f"loading{i}{j}") * F.col(f"residual{j}") for j in range(i)
        ]
        scored = scored.withColumn(
            f"residual{i}",
            reduce(sub, explained_terms, F.col(f"x{i}") - F.col(f"mean{i}")),
        )
    score = reduce(
        add,
        (F.col(f"residual{i}") ** 2 / F.col(f"spread{i}") for i in _FEATURE_INDICES),
    )
    return scored.select(*SEGMENT_KEY, score.alias("score"))


def _compute_moments(segments: DataFrame) -> DataFrame:
    """Compute means and covariances for each campaign type with enough segments and no constant feature."""
    all_features_vary = reduce(
        and_, (F.min(f"x{i}") < F.max(f"x{i}") for i in _FEATURE_INDICES)
    )
    moments = segments.groupBy("campaign_type").agg(
        ((F.count("*") >= MIN_SEGMENTS) & all_features_vary).alias("is_scorable"),
        *(F.avg(f"x{i}").alias(f"mean{i}") for i in _FEATURE_INDICES),
        *(
            F.covar_pop(f"x{i}", f"x{j}").alias(f"covariance{i}{j}")
            for j, i in combinations_with_replacement(_FEATURE_INDICES, 2)
        ),
    )
    return moments.filter("is_scorable")


def _with_ldl_factors(moments: DataFrame) -> DataFrame:
    """Add the covariance matrix's LDL factors by Gaussian elimination, dropping types where it is nearly singular."""
    models = moments.withColumns(
        {f"variance{i}": F.col(f"covariance{i}{i}") for i in _FEATURE_INDICES}
    )
    for pivot in _FEATURE_INDICES:
        remaining_indices = _FEATURE_INDICES[pivot + 1 :]
        pivot_variance = F.col(f"covariance{pivot}{pivot}")
        loadings = {
            i: F.try_divide(f"covariance{i}{pivot}", pivot_variance)
            for i in remaining_indices
        }
        schur_complement = {
            f"covariance{i}{j}": F.col(f"covariance{i}{j}")
            - loadings[i] * F.col(f"covariance{j}{pivot}")
            for j, i in combinations_with_replacement(remaining_indices, 2)
        }
        factors = {
            f"spread{pivot}": pivot_variance,
            **{f"loading{i}{pivot}": loading for i, loading in loadings.items()},
        }
        models = models.withColumns({**factors, **schur_complement})
    determinant = reduce(
        mul, (F.try_divide(f"spread{i}", f"variance{i}") for i in _FEATURE_INDICES)
    )
    return models.filter(determinant >= MIN_CORRELATION_DETERMINANT)
