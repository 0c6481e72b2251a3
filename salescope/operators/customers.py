"""Customer, time and product reports over cleaned or enriched purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from salescope.functions import money, money_sum, ratio, utc_hour, utc_weekday
from salescope.operators.enrich import bounded_broadcast
from salescope.session import materialize

# Categories that are broadcast at most.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _valid_amount() -> Column:
    return F.col("amount").isNotNull() & ~F.isnan("amount") & (F.col("amount") > 0)


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """A UTC instant as a timestamp literal (naive datetimes and text are UTC)."""
    as_of = as_of or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(as_of.timestamp())))


def attach(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global aggregate) to every
    row of ``df``.

    The row is read as one scalar subquery: Spark computes it once, before
    the main query, and uses it as a constant, with no join and nothing
    passing through the Python driver.
    """
    packed = scalars.select(F.struct(*scalars.columns).alias("_s")).scalar()
    return df.withColumn("_s", packed).select(
        *df.columns, *[F.col("_s")[c].alias(c) for c in scalars.columns])


def monthly_category_revenue(clean: DataFrame) -> DataFrame:
    """Per (year, month, category): transactions, revenue and distinct
    customers over rows with a date and an amount above zero (NaN passes)."""
    return (clean.filter(F.col("year").isNotNull() & (F.col("amount") > 0))
                 .groupBy("year", "month", "category")
                 .agg(F.count(F.lit(1)).alias("transactions"), money_sum().alias("revenue"),
                      F.count_distinct("customer_id").alias("unique_customers")))


def lifecycle_value_mix(en: DataFrame) -> DataFrame:
    """Per (lifecycle_stage, transaction_type): transactions, revenue and the
    share of the stage's revenue, over rows with an amount above zero."""
    mix = (en.filter(F.col("amount") > 0)
             .groupBy("lifecycle_stage", "transaction_type")
             .agg(F.count(F.lit(1)).alias("transactions"), money_sum().alias("revenue")))
    stage = Window.partitionBy("lifecycle_stage")
    return mix.withColumn("revenue_share", ratio("revenue", F.sum("revenue").over(stage)))


def customer_rfm(clean: DataFrame, customers: DataFrame,
                 as_of: dt.datetime | str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per buying customer id.

    Counts purchases with a customer id, a date at or before ``as_of`` and
    a positive, non-NaN amount.  known_customer tells whether the id occurs
    in the customer feed.
    """
    ts = as_of_literal(as_of)
    rfm = (clean.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                        & (F.col("transaction_date") <= ts) & _valid_amount())
                .groupBy("customer_id")
                .agg(F.max("transaction_date").alias("last_purchase"),
                     F.count(F.lit(1)).alias("frequency"), money_sum().alias("monetary")))
    known = customers.select("customer_id").distinct().withColumn("known_customer", F.lit(True))
    days = F.floor((F.unix_seconds(ts) - F.unix_seconds("last_purchase")) / 86400).cast("int")
    return (rfm.join(known, "customer_id", "left")
               .select("customer_id", "last_purchase", days.alias("recency_days"),
                       "frequency", "monetary",
                       F.coalesce("known_customer", F.lit(False)).alias("known_customer")))


def top_customers_per_country(clean: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customers of each country (NULL country is
    its own), by revenue, then customer_id.

    Purchases are summed by customer before they meet the customer rows, so a
    customer with a huge history is one row in the join.  A customer with several
    rows in one country has each purchase counted as often, as in the enriched view.
    """
    own = (clean.filter(F.col("customer_id").isNotNull() & _valid_amount()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")))
    places = customers.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.coalesce("_rows", F.lit(1))
    spend = own.join(places, "customer_id", "left").select(
        "country", "customer_id", (F.col("_n") * rows).alias("transactions"),
        money(F.col("_sum") * rows).alias("revenue"))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return (spend.withColumn("country_rank", F.row_number().over(w))
                 .filter(F.col("country_rank") <= n)
                 .select("country", "country_rank", "customer_id", "transactions", "revenue"))


def category_share_by_country(en: DataFrame) -> DataFrame:
    """Each category's share of revenue within its country."""
    per = (en.filter(F.col("category").isNotNull() & _valid_amount())
             .groupBy("country", "category").agg(F.sum("amount").alias("_sum")))
    country = Window.partitionBy("country")
    return per.select("country", "category", money("_sum").alias("revenue"),
                      money(F.sum("_sum").over(country)).alias("country_revenue")) \
              .withColumn("share", ratio("revenue", "country_revenue"))


def hourly_revenue_profile(clean: DataFrame) -> DataFrame:
    """Transactions, revenue and mean amount per UTC weekday (1 = Sunday)
    and hour of day."""
    out = (clean.filter(F.col("transaction_date").isNotNull() & _valid_amount())
                .groupBy(utc_weekday("transaction_date").alias("weekday"),
                         utc_hour("transaction_date").alias("hour"))
                .agg(F.count(F.lit(1)).alias("transactions"), money_sum().alias("revenue")))
    return out.withColumn("avg_amount", ratio("revenue", "transactions"))


def monthly_new_buyers(clean: DataFrame) -> DataFrame:
    """Customers per first-purchase month, and what they spent in that month.

    Purchases are first summed per (customer, month); the first month of a
    customer is then picked among its few month rows, so a customer with a
    huge history adds only one row per month to the window.
    """
    months = (clean.filter(F.col("customer_id").isNotNull()
                           & F.col("transaction_date").isNotNull() & (F.col("amount") > 0))
                   .groupBy("customer_id", "year", "month")
                   .agg(F.sum("amount").alias("_spent")))
    first = Window.partitionBy("customer_id").orderBy("year", "month")
    firsts = months.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1)
    return (firsts.groupBy("year", "month")
                  .agg(F.count(F.lit(1)).alias("new_buyers"),
                       money(F.sum("_spent")).alias("first_month_revenue")))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase month's buyers who buy again in each later
    month of the feed, months without any such buyer included.

    One aggregation finds each customer's months, so no join is needed and a
    customer with a huge history is combined before the shuffle.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    bought = clean.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                          & (F.col("amount") > 0)).select("customer_id", number.alias("_m"))
    active = bought.groupBy("customer_id").agg(F.min("_m").alias("_cohort"),
                                               F.collect_set("_m").alias("_months"))
    # A handful of rows: one per cohort and month in which its buyers bought.
    seen = materialize(active.select("_cohort", F.explode("_months").alias("_m"))
                       .groupBy("_cohort", "_m").agg(F.count(F.lit(1)).alias("_n")))
    months = seen.agg(F.collect_set("_m")).scalar()
    sizes = seen.filter("_m = _cohort").select(
        "_cohort", F.col("_n").alias("cohort_buyers"),
        F.explode(months).alias("_m")).filter("_m > _cohort")
    out = sizes.join(seen, ["_cohort", "_m"], "left")
    returning = F.coalesce("_n", F.lit(0))

    def parts(name: str) -> list:
        return [F.floor(F.col(name) / 12).cast("int"), (F.col(name) % 12 + 1).cast("int")]

    (cohort_year, cohort_month), (year, month) = parts("_cohort"), parts("_m")
    return out.select(
        cohort_year.alias("cohort_year"), cohort_month.alias("cohort_month"), year.alias("year"),
        month.alias("month"), "cohort_buyers", returning.alias("returning_buyers"),
        (returning / F.col("cohort_buyers")).alias("retention"))


def category_basket_affinity(clean: DataFrame) -> DataFrame:
    """Pairs of categories bought by one customer on one UTC day, with lift: how
    many times more often they meet than if baskets were filled by chance.

    A basket holds each category once before pairs are made, so its pairs are
    bounded by the categories there are, however much the customer bought.
    """
    baskets = materialize(
        clean.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                     & F.col("category").isNotNull() & (F.col("amount") > 0))
        .groupBy("customer_id", "year", "month", "day")
        .agg(F.collect_set("category").alias("_held"))
        # Many baskets are alike; count each kind once.
        .groupBy(F.array_sort("_held").alias("_held")).agg(F.count(F.lit(1)).alias("_n")))
    single = baskets.select(F.explode("_held").alias("_c"), "_n").groupBy("_c").agg(
        F.sum("_n").alias("_baskets"))
    pairs = (baskets.select("_held", "_n", F.explode("_held").alias("category_a"))
             .select("_n", "category_a", F.explode(F.filter(
                 "_held", lambda c: c > F.col("category_a"))).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("_n").alias("baskets_together")))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("_c").alias(f"category_{side}"),
                                         F.col("_baskets").alias(f"baskets_{side}")),
                           f"category_{side}")
    total = baskets.agg(F.sum("_n").cast("double")).scalar()
    return pairs.select("category_a", "category_b", "baskets_a", "baskets_b", "baskets_together",
                        (F.col("baskets_together") * total
                         / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


def amount_outliers(clean: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Purchases whose amount is more than ``threshold`` median absolute
    deviations from the median amount of their category.

    Medians are exact: equal amounts of a category are counted first, and the
    medians weigh each amount by its count.  The purchases themselves are not
    shuffled by category, of which there are few, unless there are too many
    categories to broadcast.
    """
    rows = clean.filter(F.col("category").isNotNull() & _valid_amount()) \
                .select("transaction_id", "category", "amount")
    counts = materialize(rows.groupBy("category", "amount").agg(F.count(F.lit(1)).alias("_n")))
    med = counts.groupBy("category").agg(
        F.percentile("amount", 0.5, F.col("_n")).alias("median_amount"))
    distance = F.abs(F.col("amount") - F.col("median_amount"))
    mad = counts.join(med, "category").groupBy("category").agg(
        F.first("median_amount").alias("median_amount"),
        F.percentile(distance, 0.5, F.col("_n")).alias("mad"))
    usual = bounded_broadcast(materialize(mad.filter("mad > 0")))
    out = rows.join(usual, "category").withColumn("_dev", distance).filter(
        F.col("_dev") > threshold * F.col("mad"))
    return out.select("transaction_id", "category", "amount", "median_amount", "mad",
                      (F.col("_dev") / F.col("mad")).alias("robust_score"))


def revenue_bridge(clean: DataFrame) -> DataFrame:
    """Per month with revenue: the month before's revenue, and what new,
    returning, growing, shrinking and lost customers changed about it.

    Counts dated purchases of known customers with a finite amount above zero.
    Purchases are first summed per customer and month, so each customer's
    history is at most one row a month.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    spent = (clean.where((F.col("amount") > 0) & (F.col("amount") < float("inf"))
                         & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
                  .groupBy("customer_id", month.alias("m")).agg(F.sum("amount").alias("s")))
    history = Window.partitionBy("customer_id").orderBy("m")
    spent = spent.withColumns({"last_m": F.lag("m").over(history), "p": F.lag("s").over(history),
                               "next_m": F.lead("m").over(history)})
    s, p = F.col("s"), F.col("p")
    stayed = F.coalesce(F.col("last_m") == F.col("m") - 1, F.lit(False))
    left = ~F.coalesce(F.col("next_m") == F.col("m") + 1, F.lit(False))

    def total(amount: Column, when: Column) -> Column:
        return F.sum(F.when(when, amount).otherwise(0.0))

    now = spent.groupBy("m").agg(
        total(s, F.col("last_m").isNull()).alias("new_revenue"),
        total(s, F.col("last_m").isNotNull() & ~stayed).alias("returning_revenue"),
        total(s - p, stayed & (s > p)).alias("growth"),
        total(s - p, stayed & (s < p)).alias("decline"),
        total(-s, left).alias("_leaving"), F.sum("s").alias("revenue"))
    # What a month's leavers spent, and its revenue, belong to the next month's row.
    after = now.select((F.col("m") + 1).alias("m"), F.col("revenue").alias("previous_revenue"),
                       F.col("_leaving").alias("lost_revenue"))
    measures = ("previous_revenue", "new_revenue", "returning_revenue", "growth", "decline",
                "lost_revenue", "revenue")
    return now.join(after, "m", "left").select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).alias("month"),
        *[money(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in measures])


def largest_transactions(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` purchases with the highest amounts (NaN and NULL left out),
    ties broken by transaction_id with NULLs last."""
    top = (clean.filter(F.col("amount").isNotNull() & ~F.isnan("amount"))
                .orderBy(F.col("amount").desc(), F.col("transaction_id").asc_nulls_last())
                .limit(n))
    w = Window.orderBy(F.col("amount").desc(), F.col("transaction_id").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("preview_rank"), "transaction_id",
                      "customer_id", "product_id", "category", "amount", "transaction_date")


def preview(df: DataFrame, order_by: list[Column], n: int = 5) -> DataFrame:
    """First ``n`` rows of ``df`` in the given order."""
    return df.orderBy(*order_by).limit(n)


def product_category_conflicts(clean: DataFrame) -> DataFrame:
    """Products sold under more than one category, with their main category
    (most rows, ties to the smallest text) and its share of the rows."""
    pairs = (clean.filter(F.col("product_id").isNotNull() & F.col("category").isNotNull())
                  .groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("_rows")))
    best = F.min(F.struct((-F.col("_rows")).alias("neg_rows"), F.col("category").alias("cat")))
    per = (pairs.groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("categories"), F.sum("_rows").alias("rows"),
                     best.alias("_best"))
                .filter(F.col("categories") > 1))
    return per.select("product_id", "categories", "rows",
                      F.col("_best.cat").alias("main_category"),
                      ratio(-F.col("_best.neg_rows"), "rows").alias("main_share"))


def value_distribution(clean: DataFrame, columns: tuple[str, ...] = ("category",
                                                                     "transaction_type")
                       ) -> DataFrame:
    """Rows and share of each value (NULL included) of each column."""
    total = clean.groupBy().agg(F.count(F.lit(1)).alias("_total"))
    parts = None
    for c in columns:
        part = (clean.groupBy(F.col(c).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(c).alias("column_name"), "value", "rows"))
        parts = part if parts is None else parts.unionByName(part)
    return attach(parts, total).select("column_name", "value", "rows",
                                       ratio("rows", "_total").alias("share"))


def distribution(df: DataFrame, col: str, bucket_width: float | None = None) -> DataFrame:
    """Rows and share per value of ``col``, or per numeric bucket of
    ``bucket_width`` (the bucket's lower bound) when given."""
    key = (F.floor(F.col(col) / bucket_width) * bucket_width) if bucket_width else F.col(col)
    counts = df.groupBy(key.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.groupBy().agg(F.count(F.lit(1)).alias("_total"))
    return attach(counts, total).select("value", "rows", ratio("rows", "_total").alias("share"))


def key_skew(clean: DataFrame, key: str = "customer_id", top: int = 20) -> DataFrame:
    """The ``top`` heaviest keys (NULL is one key) with their rows, load
    relative to the mean rows per key, and share of all rows."""
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy().agg(F.sum("rows").alias("_total"), F.count(F.lit(1)).alias("_keys"))
    order = [F.col("rows").desc(), F.col(key).asc_nulls_last()]
    heaviest = counts.orderBy(*order).limit(top)
    ranked = heaviest.withColumn("skew_rank", F.row_number().over(Window.orderBy(*order)))
    return attach(ranked, totals).select(
        "skew_rank", key, "rows",
        ratio("rows", ratio("_total", "_keys")).alias("skew_ratio"),
        ratio("rows", "_total").alias("share"))
