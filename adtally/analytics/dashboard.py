"""Extracts that feed the campaign dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import ratios
from adtally.functions.numbers import to_hundredths
from adtally.operators.cleaning import get_recent_records
from adtally.operators.performance import sum_columns
from adtally.periods import Lookback
from adtally.schemas import AMOUNTS, COUNTS, DIMENSIONS, MEASURES, RATIOS

AUDIENCE_DIMENSIONS = ("age_group", "gender", "device_type", "campaign_type")


def mean_ctr_by_country(analysis: DataFrame) -> DataFrame:
    """Compute the mean CTR of each country's analysis rows. This is a mean of ratios, not clicks over impressions."""
    return (
        analysis.groupBy("country").agg(*_ctr_totals()).select("country", _mean_ctr())
    )


def mean_ctr_by_geography(analysis: DataFrame) -> DataFrame:
    """Roll up mean CTR by city, by country and overall. ``geo_level`` distinguishes subtotals from null locations."""
    city_totals = analysis.groupBy("country", "city").agg(*_ctr_totals())
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    rollup = city_totals.rollup("country", "city").agg(
        level.alias("geo_level"), *sum_columns(["segments", "ctr_hundredths"])
    )
    return rollup.select("geo_level", "country", "city", "segments", _mean_ctr())


def totals_by_dimension(
    analysis: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum every metric of the analysis rows, including the ratios, for each value of each dimension."""
    decimal_columns = (*AMOUNTS, *RATIOS)
    scaled = analysis.withColumns(
        {name: to_hundredths(F.col(name)) for name in decimal_columns}
    )
    unpivoted = scaled.unpivot(
        ["name", *COUNTS, *decimal_columns],
        list(dimensions),
        "dimension",
        "dimension_value",
    )
    return unpivoted.groupBy("dimension", "dimension_value").agg(
        F.count("*").alias("segments"),
        F.count("name").alias("name_count"),
        *sum_columns(COUNTS),
        *((F.sum(name) / 100).alias(name) for name in decimal_columns),
    )


def build_audience_cube(
    campaigns: DataFrame,
    lookback: Lookback,
    dimensions: Sequence[str] = AUDIENCE_DIMENSIONS,
) -> DataFrame:
    """Aggregate performance for every subset of ``dimensions``; ``grouped_by`` identifies the grouping set.

    Records are pre-aggregated at the finest grain, so the cube does not replicate them once per grouping set.
    """
    preaggregated = (
        get_recent_records(campaigns, lookback).groupBy(*dimensions).agg(*sum_columns())
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    cube = preaggregated.cube(*dimensions).agg(
        grouped_by.alias("grouped_by"), *sum_columns()
    )
    return cube.select("grouped_by", *dimensions, *MEASURES).withColumns(ratios())


def _ctr_totals() -> list[Column]:
    return [
        F.count("*").alias("segments"),
        F.sum(to_hundredths(F.col("ctr"))).alias("ctr_hundredths"),
    ]


def _mean_ctr() -> Column:
    return (F.col("ctr_hundredths") / F.col("segments") / 100).alias("avg_ctr")
