"""Approximate measures that stay small however large a group grows.

HLL sketches count distinct buyers in a few hundred bytes per group (and
can be merged later for roll-ups); percentile sketches hold a bounded
summary of a group's values; heavy hitters come from one aggregation with
map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from salescope.operators.customers import attach
from salescope.operators.sales import LEADERBOARD_KEYS, leaderboard_input

# log2 of the HLL sketch's register count: 2^12 registers give a relative
# standard error of about 1.6%.
HLL_LG_K = 12


def approx_unique_buyers(en: DataFrame, keys: Sequence[str] = LEADERBOARD_KEYS,
                         lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact rows and estimated distinct non-NULL customer ids per group of
    the leaderboard's valid rows (no size filter, no ranking)."""
    return (leaderboard_input(en).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("units_sold"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
                  .alias("unique_buyers_estimate")))


QUARTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def amount_quantiles(clean: DataFrame, by: str = "category", accuracy: int = 10000) -> DataFrame:
    """Approximate p25, p50, p75, p90 and p99 of non-NULL, non-NaN amounts
    per group, with rank error at most rows / ``accuracy``."""
    rows = clean.filter(F.col(by).isNotNull() & F.col("amount").isNotNull()
                        & ~F.isnan("amount"))
    q = F.percentile_approx("amount", list(QUARTILES), accuracy)
    per = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = ("p25", "p50", "p75", "p90", "p99")
    return per.select(by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(clean: DataFrame, key: str = "customer_id", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row count and
    share.  Counts are exact: the aggregation combines each key map-side, so
    even a key with a third of all rows shuffles one partial row per
    partition."""
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = clean.groupBy().agg(F.count(F.lit(1)).alias("_n"))
    out = attach(counts.filter(F.col(key).isNotNull()), total)
    return (out.filter(F.col("estimated_rows") >= share * F.col("_n"))
               .select(key, "estimated_rows",
                       (F.col("estimated_rows") / F.col("_n")).alias("estimated_share")))


def daily_buyer_sketches(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of distinct non-NULL customer ids per UTC date.

    The sketches are small and mergeable: storing them lets any period be
    counted later by merging days, without rescanning purchases.
    """
    from salescope.functions import utc_date
    return (clean.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
                 .groupBy(utc_date("transaction_date").alias("date"))
                 .agg(F.hll_sketch_agg("customer_id", lg_k).alias("buyers_sketch")))


def monthly_active_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Estimated distinct buyers per calendar month, merged from daily sketches."""
    return (daily_sketches.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
                          .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch"))
                                .alias("active_buyers_estimate"),
                               F.count(F.lit(1)).alias("days_with_sales")))
