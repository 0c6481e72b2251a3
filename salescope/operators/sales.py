"""Sales reports over the enriched view.

Each report is one ``groupBy().agg()``: Spark aggregates partially on the
map side, so a hot key (a wholesale customer, a best-selling product)
shuffles one partial row per input partition rather than all its rows.
Money follows ``functions.measures``: sums rounded to cents, means as the
rounded sum over the number of amounts counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from salescope.functions import money, money_sum, ratio, utc_date
from salescope.operators.clean import positive, require
from salescope.operators.enrich import enrich_many
from salescope.operators.ranking import global_ranks

LEADERBOARD_KEYS = ("category", "product_id", "country")


def sales_stats(en: DataFrame, keys: Sequence[str] = LEADERBOARD_KEYS) -> DataFrame:
    """Per group: unique_buyers (distinct non-NULL customer_id), units_sold
    (rows), total_revenue, avg_price, min_price, max_price and price_stddev
    (sample standard deviation rounded to 4 places, NULL for one row)."""
    keys = list(keys)
    stats = en.groupBy(*keys).agg(
        F.count_distinct("customer_id").alias("unique_buyers"),
        F.count(F.lit(1)).alias("units_sold"),
        money_sum("amount").alias("total_revenue"),
        F.count("amount").alias("_n_amount"),
        F.min("amount").alias("min_price"),
        F.max("amount").alias("max_price"),
        F.round(F.stddev_samp("amount"), 4).alias("price_stddev"),
    )
    return stats.select(
        *keys, "unique_buyers", "units_sold", "total_revenue",
        ratio("total_revenue", "_n_amount").alias("avg_price"),
        "min_price", "max_price", "price_stddev")


def min_support(stats: DataFrame, min_units: int = 3, col: str = "units_sold") -> DataFrame:
    """Groups with at least ``min_units`` rows (a HAVING filter)."""
    return stats.filter(F.col(col) >= min_units)


def rank_within(df: DataFrame, by: str | Sequence[str] = "category",
                measure: str = "total_revenue", ties: Sequence[Column] = (),
                name: str = "revenue_rank") -> DataFrame:
    """Number rows from 1 within each ``by`` group by ``measure`` descending,
    then ``ties``.  NaN sorts above every number, as Spark orders doubles."""
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc(), *ties)
    return df.withColumn(name, F.row_number().over(w))


def top_n(df: DataFrame, by: str | Sequence[str], measure: str, n: int = 20,
          ties: Sequence[Column] = (), name: str = "revenue_rank") -> DataFrame:
    """At most ``n`` rows per group by ``measure``; ties never extend the list.

    Comparing the row number with a literal lets Spark plan a group limit
    on both sides of the shuffle, so only ``n`` rows per group and partition
    cross the network.
    """
    return rank_within(df, by, measure, ties, name).filter(F.col(name) <= n)


def leaderboard_order() -> list[Column]:
    """Leaderboard order: revenue, then units, both descending, then the keys."""
    return [F.col("total_revenue").desc(), F.col("units_sold").desc(),
            F.col("category").asc_nulls_last(), F.col("product_id").asc_nulls_last(),
            F.col("country").asc_nulls_last()]


def order_report(df: DataFrame) -> DataFrame:
    """Sort a leaderboard in report order."""
    return df.orderBy(*leaderboard_order())


def leaderboard_input(en: DataFrame) -> DataFrame:
    """Rows that count for the leaderboard: non-NULL category, amount > 0."""
    return positive(require(en, "category"), "amount")


def leading_groups(stats: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` groups of each category by revenue, then product_id and country
    (NULLs last)."""
    return top_n(stats, "category", "total_revenue", n,
                 ties=(F.col("product_id").asc_nulls_last(), F.col("country").asc_nulls_last()))


def product_leaderboard(en: DataFrame, min_units: int = 3, n: int = 20) -> DataFrame:
    """Top ``n`` (category, product_id, country) groups by revenue in each
    category, among groups with at least ``min_units`` valid rows.

    Steps, in this order: drop rows without a category or with an amount
    not above zero; aggregate; keep groups of ``min_units`` or more; rank
    within the category by revenue, then product_id and country (NULLs
    last); keep the first ``n``; order the report.
    """
    stats = min_support(sales_stats(leaderboard_input(en)), min_units)
    return order_report(leading_groups(stats, n))


def amount_report(en: DataFrame, keys: Sequence[str], count_name: str = "transactions",
                  revenue_name: str = "revenue", distinct_customers: bool = True) -> DataFrame:
    """Rows, revenue, mean amount and (optionally) distinct customers per group."""
    aggs = [F.count(F.lit(1)).alias(count_name), money_sum("amount").alias(revenue_name),
            F.count("amount").alias("_n_amount")]
    if distinct_customers:
        aggs.append(F.count_distinct("customer_id").alias("unique_customers"))
    out = en.groupBy(*keys).agg(*aggs)
    cols = [*keys, count_name, revenue_name, ratio(revenue_name, "_n_amount").alias("avg_amount")]
    if distinct_customers:
        cols.append("unique_customers")
    return out.select(*cols)


def by_customer(en: DataFrame) -> DataFrame:
    """Per customer_id (NULL is one group): transactions, total_amount,
    avg_amount, min_amount and max_amount over the non-NULL amounts."""
    out = en.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("total_amount"),
        F.count("amount").alias("_n_amount"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))
    return out.select("customer_id", "transactions", "total_amount",
                      ratio("total_amount", "_n_amount").alias("avg_amount"),
                      "min_amount", "max_amount")


def customer_totals(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """``by_customer`` over the enriched view, without building that view.

    Purchases are combined by customer first; a customer id with several rows in
    ``customers`` repeats each purchase, so its counts and sums are multiplied.
    """
    totals = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"),
        F.count("amount").alias("_amounts"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))
    copies = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.coalesce("_rows", F.lit(1))
    total = money(F.col("_sum") * rows)
    return totals.join(copies, "customer_id", "left").select(
        "customer_id", (F.col("_n") * rows).alias("transactions"), total.alias("total_amount"),
        ratio(total, F.col("_amounts") * rows).alias("avg_amount"), "min_amount", "max_amount")


def by_category(en: DataFrame) -> DataFrame:
    """Per category (exact text): transactions, revenue, avg_amount, unique_customers."""
    return amount_report(en, ["category"])


def by_country(en: DataFrame) -> DataFrame:
    """Per country (NULL covers unmatched purchases): as ``by_category``."""
    return amount_report(en, ["country"])


def by_segment(en: DataFrame) -> DataFrame:
    """Per (segment, transaction_type) that occurs: as ``by_category``."""
    return amount_report(en, ["segment", "transaction_type"])


def daily_revenue(en: DataFrame) -> DataFrame:
    """Transactions and revenue per UTC calendar date; NULL dates form one
    group; days without purchases get no row."""
    return (en.groupBy(utc_date("transaction_date").alias("date"))
              .agg(F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("revenue")))


def by_email_domain(en: DataFrame) -> DataFrame:
    """Per mail domain: rows with a transaction id, and revenue."""
    return (en.groupBy("email_domain")
              .agg(F.count("transaction_id").alias("domain_transactions"),
                   money_sum("amount").alias("domain_revenue")))


def product_analytics(en: DataFrame) -> DataFrame:
    """Products by revenue: transactions, revenue, a row number (revenue
    descending, then product_id, NULL revenue after all numbers and NaN
    before them) and a dense rank on revenue alone.

    Ranking is spread over range partitions of revenue (see
    ``operators.ranking``), so no single task holds the whole catalogue.
    """
    stats = en.groupBy("product_id").agg(F.count(F.lit(1)).alias("transactions"),
                                         money_sum("amount").alias("revenue"))
    ranked = global_ranks(stats, F.col("revenue").desc_nulls_last(),
                          [F.col("product_id").asc_nulls_last()],
                          "revenue_row_number", "revenue_dense_rank")
    return ranked.select("product_id", "transactions", "revenue", "revenue_row_number",
                         "revenue_dense_rank")


def conditional_sums(df: DataFrame, keys: Sequence[str], value: str,
                     conditions: Mapping[str, Column]) -> DataFrame:
    """Several filtered money sums in one pass: for each name, the sum of
    ``value`` over rows meeting its condition, NULL when none has a value."""
    aggs = [money(F.sum(F.when(cond, F.col(value)))).alias(name)
            for name, cond in conditions.items()]
    return df.groupBy(*keys).agg(*aggs)


def tier_revenue_by_category(en: DataFrame) -> DataFrame:
    """Revenue of each value tier per category, as filtered sums."""
    tiers = {f"{t}_revenue": F.col("transaction_type") == t
             for t in ("high_value", "medium_value", "small_value")}
    return conditional_sums(en, ["category"], "amount", tiers)


def high_value_ratio(en: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """High-value transactions over all transactions (one row when ``by`` is empty)."""
    out = en.groupBy(*by).agg(
        F.count_if(F.col("transaction_type") == "high_value").alias("high_value_transactions"),
        F.count(F.lit(1)).alias("transactions"))
    return out.select(*by, "high_value_transactions", "transactions",
                      ratio("high_value_transactions", "transactions").alias("high_value_ratio"))


def business_kpis(en: DataFrame) -> DataFrame:
    """Per UTC date with purchases: daily_revenue, distinct paying customers
    and average order value (revenue over the amounts counted)."""
    out = (en.filter(F.col("transaction_date").isNotNull())
             .groupBy(utc_date("transaction_date").alias("date"))
             .agg(money_sum("amount").alias("daily_revenue"),
                  F.count_distinct("customer_id").alias("customer_count"),
                  F.count("amount").alias("_n_amount")))
    return out.select("date", "daily_revenue", "customer_count",
                      ratio("daily_revenue", "_n_amount").alias("avg_order_value"))


def star_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame,
               regions: DataFrame, parts: DataFrame) -> DataFrame:
    """Order lines by the buyer's region and nation and the part's brand.

    Lines are joined to each table in turn; a line whose key is NULL or unknown
    stays, with NULL attributes.  ``buyers`` counts distinct customer keys.
    """
    joined = enrich_many(
        lines.select("l_orderkey", "l_partkey", "l_quantity", "l_extendedprice", "l_discount"),
        [(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"), "l_orderkey", "left"),
         (customers.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey"), "o_custkey", "left"),
         (nations.select(F.col("n_nationkey").alias("c_nationkey"), "n_name", "n_regionkey"),
          "c_nationkey", "left"),
         (regions.select(F.col("r_regionkey").alias("n_regionkey"), "r_name"), "n_regionkey", "left"),
         (parts.select(F.col("p_partkey").alias("l_partkey"), "p_brand"), "l_partkey", "left")])
    return joined.groupBy(F.col("r_name").alias("region"), F.col("n_name").alias("nation"),
                          F.col("p_brand").alias("brand")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("l_quantity").alias("units"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
        F.count_distinct("o_custkey").alias("buyers"))
