"""Sales jobs: the product leaderboard and the reports over the enriched view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import sales
from salescope.plans import inputs
from salescope.session import output_dir
from salescope.sources.feeds import load_table
from salescope.sources.sinks import write_output, write_parquet


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, labelled and deduplicated purchases, one row per transaction id."""
    return inputs.cleaned(spark, data_dir)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with upper-cased name, mail domain and lifecycle stage."""
    return inputs.cleaned_customers(spark, data_dir)


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched view, written as a Parquet folder and read back."""
    path = write_parquet(inputs.enriched(spark, data_dir),
                         output_dir(spark, "enriched_transactions"))
    return spark.read.parquet(path)


def leaderboard(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Run the flagship over the feeds in ``data_dir`` and replace the
    Parquet folder ``out`` with it; returns the written rows in report order."""
    write_parquet(sales.product_leaderboard(inputs.enriched(spark, data_dir)), out)
    return sales.order_report(spark.read.parquet(out))


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 product/country pairs by revenue in each category."""
    return leaderboard(spark, data_dir, output_dir(spark, "product_leaderboard"))


def _report(name: str, build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        path = write_parquet(build(inputs.enriched(spark, data_dir)), output_dir(spark, name))
        return spark.read.parquet(path)
    job.__name__ = name
    job.__doc__ = f"{build.__doc__.splitlines()[0]}  Written as the '{name}' output."
    return job


def customer_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and amounts of each customer, as in the enriched view.
    Written as the 'customer_aggregations' output."""
    totals = sales.customer_totals(inputs.cleaned(spark, data_dir),
                                   inputs.customers(spark, data_dir))
    return spark.read.parquet(write_parquet(totals, output_dir(spark, "customer_aggregations")))


category_aggregations = _report("category_aggregations", sales.by_category)
country_aggregations = _report("country_aggregations", sales.by_country)
segment_aggregations = _report("segment_aggregations", sales.by_segment)
product_analytics = _report("product_analytics", sales.product_analytics)
daily_revenue = _report("daily_revenue", sales.daily_revenue)


def email_domain_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per customer mail domain."""
    return sales.by_email_domain(inputs.enriched(spark, data_dir))


def tier_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each value tier per category."""
    return sales.tier_revenue_by_category(inputs.enriched(spark, data_dir))


def high_value_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of high-value transactions among all enriched rows."""
    return sales.high_value_ratio(inputs.enriched(spark, data_dir))


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, paying customers and average order value."""
    return sales.business_kpis(inputs.enriched(spark, data_dir))


def star_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by buyer region, buyer nation and brand, written as one Parquet file."""
    tables = [load_table(spark, data_dir, name)
              for name in ("lineitem", "orders", "customer", "nation", "region", "part")]
    path = write_output(sales.star_sales(*tables), output_dir(spark), "star_sales_report")
    return spark.read.parquet(path)
