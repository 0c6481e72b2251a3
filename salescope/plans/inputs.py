"""Shared inputs of the jobs: the raw feeds and the views derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators.clean import clean_customers, clean_transactions
from salescope.operators.enrich import enrich
from salescope.sources.feeds import load_table, spread


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase feed, all text."""
    return spread(load_table(spark, data_dir, "purchase_feed"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer feed, all text."""
    return load_table(spark, data_dir, "customer_feed")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_transactions over the purchase feed."""
    return clean_transactions(purchases(spark, data_dir))


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_customers over the customer feed."""
    return clean_customers(customers(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str, broadcast: bool = False) -> DataFrame:
    """The enriched view: cleaned purchases left-joined to customer attributes.  With
    ``broadcast``, the customers go to every task if they are measured to be small enough."""
    return enrich(cleaned(spark, data_dir), cleaned_customers(spark, data_dir), broadcast=broadcast)


def listener_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-log lines of many runs, one row per JSON line."""
    return spread(load_table(spark, data_dir, "listener_events"))


def executor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat event-log lines of runs whose executors come and go."""
    return spread(load_table(spark, data_dir, "executor_events"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "quality_rules")


def field_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "field_specs")
