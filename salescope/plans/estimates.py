"""Approximate jobs built on sketches, for cluster-scale inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import sketches
from salescope.plans import inputs


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per category, product and country."""
    return sketches.approx_unique_buyers(inputs.enriched(spark, data_dir))


def amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of amounts per category."""
    return sketches.amount_quantiles(inputs.cleaned(spark, data_dir))


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of the cleaned purchases."""
    return sketches.heavy_hitters(inputs.cleaned(spark, data_dir))


def monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per month, rolled up from daily sketches."""
    return sketches.monthly_active_buyers(
        sketches.daily_buyer_sketches(inputs.cleaned(spark, data_dir)))
