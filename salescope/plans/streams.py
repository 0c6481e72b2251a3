"""Streaming jobs run to completion over the tables in a folder.

Each job processes everything available (``availableNow``) and returns the
resulting table.  State and checkpoints live under the output folder, in a
subfolder named for the input folder, so a second run over the same input
resumes from its checkpoint and adds nothing twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from salescope.session import output_dir
from salescope.streaming import purchases, runlog


def _root(spark: SparkSession, data_dir: str) -> str:
    """State folder for one input folder, so that files added to it later go on
    from where the last run ended."""
    folder = data_dir if ":" in data_dir else os.path.abspath(data_dir)
    return output_dir(spark, f"streams/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}")


def _source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _clean(spark: SparkSession, data_dir: str) -> str:
    root = _root(spark, data_dir)
    table = f"{root}/clean_purchases"
    purchases.clean_stream(spark, _source(data_dir, "purchase_feed"), table,
                           f"{root}/_checkpoints/clean_purchases").awaitTermination()
    return table


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every purchase id, cleaned, from the streamed feed."""
    return purchases.cleaned_table(spark, _clean(spark, data_dir))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue kept current from the stream of cleaned purchases."""
    table = _clean(spark, data_dir)
    root = _root(spark, data_dir)
    result = f"{root}/revenue_by_date"
    purchases.daily_revenue_stream(spark, table, result,
                                   f"{root}/_checkpoints/revenue_by_date").awaitTermination()
    return purchases.daily_revenue_table(spark, result)


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend table upserted from the stream of cleaned purchases."""
    table = _clean(spark, data_dir)
    root = _root(spark, data_dir)
    result = f"{root}/spend_by_customer"
    purchases.customer_spend_stream(spark, table, result,
                                    f"{root}/_checkpoints/spend_by_customer").awaitTermination()
    return purchases.customer_spend_table(spark, result)


def stream_shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of each customer grouped into sessions as they stream in."""
    table = _clean(spark, data_dir)
    root = _root(spark, data_dir)
    result = f"{root}/shopping_sessions"
    purchases.sessions_stream(spark, table, result,
                              f"{root}/_checkpoints/shopping_sessions").awaitTermination()
    return purchases.sessions_table(spark, result)


def stream_stage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each submitted stage ended, or that it never did, from streamed log lines."""
    root = f"{_root(spark, data_dir)}/stage_outcomes"
    runlog.stage_outcomes_stream(spark, _source(data_dir, "listener_events"), f"{root}/table",
                                 f"{root}/_checkpoint").awaitTermination()
    return runlog.current_stage_outcomes(spark, f"{root}/table")


def stream_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stage metrics and shuffle alert kept current from streamed log lines."""
    root = f"{_root(spark, data_dir)}/stage_metrics"
    for q in runlog.stage_metrics_stream(spark, _source(data_dir, "listener_events"), root,
                                         f"{root}/_checkpoints"):
        q.awaitTermination()
    return runlog.current_stage_metrics(spark, root)
