"""Jobs over orders, order lines and suppliers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import levels, orders
from salescope.session import output_dir
from salescope.sources.buckets import buckets_for, store_by_key
from salescope.sources.feeds import load_table


def supplier_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned order lines by supplier, with subtotals by nation and region and a total."""
    return levels.supplier_returns(*[load_table(spark, data_dir, name)
                                     for name in ("lineitem", "supplier", "nation", "region")])


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orders and order lines by order key, and report how far each order has
    shipped.  ``sources.buckets.open_by_key`` opens the stored tables for other reports."""
    tables = {name: load_table(spark, data_dir, name) for name in ("orders", "lineitem")}
    n = buckets_for(*tables.values())
    root = output_dir(spark, f"orders-{uuid.uuid4().hex}")
    return orders.order_fulfilment(
        store_by_key(tables["orders"], root, "orders", "o_orderkey", n),
        store_by_key(tables["lineitem"], root, "lineitem", "l_orderkey", n))
