"""Data-quality jobs over the feeds and the flagship's steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salescope.operators import quality as q
from salescope.operators import sales
from salescope.plans import inputs
from salescope.session import materialize, output_dir
from salescope.sources.feeds import load_table
from salescope.sources.sinks import write_parquet

# What the leaderboard and the counts of its steps read of the enriched view.
LEADERBOARD_COLUMNS = ("transaction_id", "customer_id", *sales.LEADERBOARD_KEYS, "amount")


def flagship_steps(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    """The eight steps of the leaderboard job as (name, rows after the step)."""
    raw = load_table(spark, data_dir, "purchase_feed")
    en = materialize(inputs.enriched(spark, data_dir).select(*LEADERBOARD_COLUMNS))
    # The enriched view holds every cleaned purchase at least once, and each
    # cleaned purchase has its own transaction id (NULL ids share one row).
    clean = en.select("transaction_id").distinct()
    has_category = en.filter(F.col("category").isNotNull())
    positive = has_category.filter(F.col("amount") > 0)
    groups = positive.groupBy(*sales.LEADERBOARD_KEYS).agg(F.count(F.lit(1)).alias("units_sold"))
    big = sales.min_support(groups)
    top = sales.product_leaderboard(en)
    return [("load", raw), ("dedup", clean), ("enrich", en), ("category_not_null", has_category),
            ("amount_positive", positive), ("aggregate", groups), ("min_units", big),
            ("top_n", top)]


def step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, out and lost for each step of the leaderboard job."""
    return q.step_counts(flagship_steps(spark, data_dir))


def step_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of each leaderboard step with its band."""
    return q.completeness(step_counts(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and rate of every column of both raw feeds."""
    return q.null_profile(inputs.purchases(spark, data_dir), "purchase_feed").unionByName(
        q.null_profile(inputs.customers(spark, data_dir), "customer_feed"))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per intended key and exact repeats in both feeds."""
    p, c = inputs.purchases(spark, data_dir), inputs.customers(spark, data_dir)
    return (q.duplicate_profile(p, "purchase_feed", ["transaction_id"])
             .unionByName(q.duplicate_profile(p, "purchase_feed", None, "all_columns"))
             .unionByName(q.duplicate_profile(c, "customer_feed", ["customer_id"]))
             .unionByName(q.duplicate_profile(c, "customer_feed", None, "all_columns")))


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"purchase_feed": inputs.purchases(spark, data_dir),
            "customer_feed": inputs.customers(spark, data_dir)}


def type_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that do not parse as their declared type."""
    return q.type_mismatches(_feeds(spark, data_dir), inputs.field_specs(spark, data_dir))


def range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed values outside their declared bounds."""
    return q.out_of_range(_feeds(spark, data_dir), inputs.field_specs(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality score and band for the raw purchase feed."""
    return q.quality_score(inputs.purchases(spark, data_dir), inputs.field_specs(spark, data_dir))


def rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate and alert of every data-quality rule."""
    tables = {"purchase_feed": inputs.cleaned(spark, data_dir),
              "customer_feed": inputs.cleaned_customers(spark, data_dir)}
    return q.check_rules(tables, inputs.quality_rules(spark, data_dir))


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned purchases whose customer id is in the customer feed."""
    return q.match_rate(inputs.cleaned(spark, data_dir), inputs.customers(spark, data_dir))


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned purchases whose customer id has no customer row."""
    return q.unmatched(inputs.cleaned(spark, data_dir), inputs.customers(spark, data_dir))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchase time, its age and purchases dated in the future."""
    return q.freshness(inputs.cleaned(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue total of each report against the enriched source total."""
    en = materialize(inputs.enriched(spark, data_dir).select(
        *LEADERBOARD_COLUMNS, "segment", "transaction_type", "transaction_date", "email_domain"))
    reports = {
        "customer_aggregations": (sales.by_customer(en), "total_amount"),
        "category_aggregations": (sales.by_category(en), "revenue"),
        "country_aggregations": (sales.by_country(en), "revenue"),
        "segment_aggregations": (sales.by_segment(en), "revenue"),
        "product_analytics": (sales.product_analytics(en), "revenue"),
        "daily_revenue": (sales.daily_revenue(en), "revenue"),
        "email_domain_aggregations": (sales.by_email_domain(en), "domain_revenue"),
    }
    return q.reconcile(en, reports)


def record_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched row labelled with the leaderboard step that drops it."""
    en = materialize(inputs.enriched(spark, data_dir).select(*LEADERBOARD_COLUMNS))
    groups = materialize(sales.min_support(sales.sales_stats(sales.leaderboard_input(en))))
    return q.record_flow(en, groups, sales.leading_groups(groups))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-loss, NULL-rate and failed-rule alerts of a run."""
    return q.quality_alerts(step_counts(spark, data_dir), null_profile(spark, data_dir),
                            rule_check(spark, data_dir), inputs.field_specs(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Validate the raw purchases under ``out``: valid rows, parsed, go to
    ``out/valid_purchases``; invalid raw rows with their first failing
    reason go to ``out/quarantined_purchases``, which is returned."""
    reasons = q.quarantine_reasons(inputs.purchases(spark, data_dir),
                                   inputs.customers(spark, data_dir))
    staged = write_parquet(reasons, f"{out}/_checked")
    valid, bad = q.split_valid(spark.read.parquet(staged))
    write_parquet(valid, f"{out}/valid_purchases")
    return spark.read.parquet(write_parquet(bad, f"{out}/quarantined_purchases"))


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw purchases with the first reason each fails."""
    return quarantine(spark, data_dir, output_dir(spark, "quarantine"))


def customer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that occur more than once, with the columns that disagree."""
    return q.key_conflicts(inputs.customers(spark, data_dir))
