"""Batch runs that write several outputs: the report fan-out and the
scheduled run of the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import sales
from salescope.plans import inputs
from salescope.plans.sales import leaderboard
from salescope.session import output_dir
from salescope.sources.sinks import write_csv, write_reports
from salescope.sources.storage import has_data
from salescope.sources.synth import generate_customers, generate_transactions

REPORTS = {
    "customer_aggregations": sales.by_customer,
    "category_aggregations": sales.by_category,
    "country_aggregations": sales.by_country,
    "segment_aggregations": sales.by_segment,
    "product_analytics": sales.product_analytics,
    "daily_revenue": sales.daily_revenue,
}


def write_report_set(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the enriched view and the six reports under ``root``.

    The enriched view is computed once: it is written first and the six
    reports read it back, so each report scans compact Parquet instead of
    recomputing the join, and a lost executor costs a re-read rather than
    the whole lineage.  Returns one manifest row per output.
    """
    first = write_reports(spark, {
        "enriched_transactions": inputs.enriched(spark, data_dir, broadcast=True)}, root)
    en = spark.read.parquet(f"{root.rstrip('/')}/enriched_transactions")
    rest = write_reports(spark, {name: build(en) for name, build in REPORTS.items()}, root)
    return first.unionByName(rest)


def report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched view and six reports as seven Parquet outputs; one
    manifest row (output_name, row_count) per output."""
    return write_report_set(spark, data_dir, output_dir(spark, "reports"))


def ensure_inputs(spark: SparkSession, input_dir: str) -> bool:
    """Generate each feed that is missing under ``input_dir`` as CSV; a feed
    with data is never touched, wherever it is stored.  What a stopped run left
    of a feed it had not published counts as missing.  Returns True if it
    generated any."""
    made = False
    for name, generate in (("customer_feed", generate_customers),
                           ("purchase_feed", generate_transactions)):
        folder = f"{input_dir.rstrip('/')}/{name}"
        if not any([has_data(spark, f"{folder}.{kind}") for kind in ("csv", "parquet")]):
            write_csv(generate(spark), f"{folder}.csv")
            made = True
    return made


def run_scheduled(spark: SparkSession, input_dir: str, out: str) -> DataFrame:
    """Make the inputs when missing, run the leaderboard over them and
    replace the folder ``out`` with its result; returns the written rows.

    Event logging is a property of the session: start it with
    ``session.build_session(event_log_dir=...)`` (the command line does).
    """
    ensure_inputs(spark, input_dir)
    return leaderboard(spark, input_dir, out)


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled leaderboard run over the feeds in ``data_dir``."""
    return run_scheduled(spark, data_dir, output_dir(spark, "scheduled_run/product_leaderboard"))
