"""Reports over orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salescope.functions import utc_date


def order_fulfilment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How far each order has shipped, one row for each order key of either table.

    A line has shipped if its status is 'F'.  ``status`` is 'no_order' or 'no_lines' if one
    table lacks the key, else 'shipped', 'open' or 'partial'.  Over tables stored by order
    key the whole report runs without a shuffle.
    """
    shipped = F.coalesce(F.col("l_linestatus") == "F", F.lit(False))
    per_order = lines.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("order_lines"), F.count_if(~shipped).alias("open_lines"),
        F.sum(F.when(~shipped, F.col("l_quantity"))).alias("open_units"),
        F.max(F.when(shipped, utc_date("l_shipdate"))).alias("last_shipped"))
    both = orders.select("o_orderkey", "o_custkey").join(
        per_order, F.col("o_orderkey") == F.col("l_orderkey"), "full")
    status = (F.when(F.col("o_orderkey").isNull(), "no_order").when(F.col("l_orderkey").isNull(), "no_lines")
               .when(F.col("open_lines") == 0, "shipped")
               .when(F.col("open_lines") == F.col("order_lines"), "open").otherwise("partial"))
    return both.select(
        F.coalesce("o_orderkey", "l_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("order_lines", "open_lines")],
        F.coalesce("open_units", F.lit(0.0)).alias("open_units"), "last_shipped", status.alias("status"))
