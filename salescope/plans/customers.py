"""Customer, time and product jobs over the cleaned and enriched purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import customers as ops
from salescope.operators.windows import running_percentile as _running_percentile
from salescope.operators.windows import running_total as _running_total
from salescope.operators.windows import slices_for
from salescope.plans import inputs
from salescope.session import materialize
from salescope.sources.feeds import load_table

_RUNNING_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "amount")


def _slices(spark: SparkSession, data_dir: str) -> int:
    """Slices for the enriched view, by the rows of the purchase feed: Parquet files say
    theirs without a scan."""
    return slices_for(load_table(spark, data_dir, "purchase_feed").count())


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend of each customer over time, on every enriched row."""
    en = inputs.enriched(spark, data_dir).select(*_RUNNING_COLUMNS)
    return _running_total(en, slices=_slices(spark, data_dir))


def running_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 90th percentile of each customer's amounts, on every enriched row."""
    en = inputs.enriched(spark, data_dir).select(*_RUNNING_COLUMNS)
    return _running_percentile(en, slices=_slices(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and customers per month and category."""
    return ops.monthly_category_revenue(inputs.cleaned(spark, data_dir))


def lifecycle_value_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each lifecycle stage split over the value tiers."""
    return ops.lifecycle_value_mix(inputs.enriched(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every buying customer."""
    return ops.customer_rfm(inputs.cleaned(spark, data_dir), inputs.customers(spark, data_dir))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-spending customers of each country."""
    return ops.top_customers_per_country(inputs.cleaned(spark, data_dir),
                                         inputs.customers(spark, data_dir))


def category_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of revenue within each country."""
    return ops.category_share_by_country(inputs.enriched(spark, data_dir))


def hourly_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per weekday and hour."""
    return ops.hourly_revenue_profile(inputs.cleaned(spark, data_dir))


def monthly_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New buyers per first-purchase month and their first-month spend."""
    return ops.monthly_new_buyers(inputs.cleaned(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new buyers who buy again in each later month."""
    return ops.cohort_retention(inputs.cleaned(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in revenue, split by how customers moved."""
    return ops.revenue_bridge(inputs.cleaned(spark, data_dir))


def category_basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories bought together by one customer on one day, with lift."""
    return ops.category_basket_affinity(inputs.cleaned(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases far from their category's median amount."""
    clean = inputs.cleaned(spark, data_dir).select("transaction_id", "category", "amount")
    return ops.amount_outliers(materialize(clean))


def largest_transactions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest cleaned purchases."""
    return ops.largest_transactions(inputs.cleaned(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold under several categories, with their main category."""
    return ops.product_category_conflicts(inputs.cleaned(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each category and value tier."""
    return ops.value_distribution(inputs.cleaned(spark, data_dir))


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 heaviest customer ids of the cleaned purchases."""
    return ops.key_skew(inputs.cleaned(spark, data_dir))
