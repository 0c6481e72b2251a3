"""Synthetic customer and purchase feeds, generated by Spark.

Rows come from ``spark.range`` and every random draw is a hash of the
seed, the field name and the row id, so the output does not depend on the
number of partitions or on the order in which tasks run, and any slice of
ids can be regenerated alone.  Values are written as text, as the CSV feeds
carry them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Value lists of the generated feeds.
COUNTRIES = ("USA", "UK", "Canada", "Germany", "France", "India", "Australia", "Brazil", "Japan",
             "Mexico")
SEGMENTS = ("VIP", "Regular", "New")
CATEGORIES = ("Electronics", "Fashion", "Home", "Sports", "Books", "Beauty", "Toys", "Food",
              "Automotive", "Health")
MAIL_DOMAINS = 10
PRODUCTS = 1000
MIN_AMOUNT, MAX_AMOUNT = 10.0, 5000.0

_UNIT = float(2 ** 53)


def uniform(seed: int, field: str, row: Column | str = "id") -> Column:
    """A uniform draw in [0, 1) fixed by (seed, field, row)."""
    row = F.col(row) if isinstance(row, str) else row
    h = F.xxhash64(F.lit(seed), F.lit(field), row)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / _UNIT


def pick(values: tuple[str, ...], seed: int, field: str) -> Column:
    """One of ``values``, uniformly."""
    idx = (F.floor(uniform(seed, field) * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def generate_customers(spark: SparkSession, n: int = 10_000, seed: int = 42) -> DataFrame:
    """``n`` customers with sequential ids CUST_000001..., a name, a mail
    address at one of ten domains, a country and a segment."""
    ids = spark.range(1, n + 1)
    domain = (F.floor(uniform(seed, "domain") * MAIL_DOMAINS) + 1).cast("int")
    return ids.select(
        F.format_string("CUST_%06d", "id").alias("customer_id"),
        F.format_string("Customer_%d", "id").alias("customer_name"),
        F.format_string("customer%d@domain%d.com", F.col("id"), domain).alias("email"),
        pick(COUNTRIES, seed, "country").alias("country"),
        pick(SEGMENTS, seed, "segment").alias("segment"))


def generate_transactions(spark: SparkSession, as_of: dt.datetime | None = None,
                          n: int = 2_000_000, n_customers: int = 10_000,
                          seed: int = 42) -> DataFrame:
    """``n`` purchases with sequential ids TXN_00000001...: a uniform
    customer among ``n_customers``, product, category and amount (10 to
    5000, cents), and a time in the year before ``as_of`` (whole hours
    after a fixed time of day, as the feed's generator writes them)."""
    as_of = as_of or dt.datetime(2027, 1, 1)
    start = F.lit(as_of - dt.timedelta(days=365)).cast("timestamp_ntz")
    ids = spark.range(1, n + 1)
    customer = (F.floor(uniform(seed, "customer") * n_customers) + 1).cast("long")
    product = (F.floor(uniform(seed, "product") * PRODUCTS) + 1).cast("long")
    cents = F.floor(uniform(seed, "amount") * ((MAX_AMOUNT - MIN_AMOUNT) * 100 + 1))
    amount = (F.lit(MIN_AMOUNT) + cents / 100).cast("decimal(12,2)").cast("string")
    days = F.floor(uniform(seed, "day") * 366).cast("int")
    hours = F.floor(uniform(seed, "hour") * 24).cast("int")
    ts = start + F.make_dt_interval(days, hours)
    return ids.select(
        F.format_string("TXN_%08d", "id").alias("transaction_id"),
        F.format_string("CUST_%06d", customer).alias("customer_id"),
        F.format_string("PROD_%05d", product).alias("product_id"),
        pick(CATEGORIES, seed, "category").alias("category"),
        amount.alias("amount"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("timestamp"))
