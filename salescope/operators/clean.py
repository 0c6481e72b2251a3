"""Cleaning of the raw feeds.

``clean_transactions`` parses the purchase text, labels each purchase and
keeps one row per transaction id; ``clean_customers`` derives the customer
attributes the reports use.  Deduplication comes before every row filter:
filtering first would let a dropped copy's twin survive instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

from salescope.functions import (clean_name, email_domain, lifecycle_stage, parse_amount,
                                 parse_time, utc_date, value_tier)

# Columns of clean_transactions, in order.
CLEAN_TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "category", "amount", "timestamp",
    "transaction_date", "transaction_type", "year", "month", "day",
)

# Among rows that share a transaction id, the kept row is the first by these
# columns, each ascending with NULLs last ('amount' is the parsed double).
KEEP_ORDER = ("timestamp", "amount", "customer_id", "product_id", "category")


# Tables of at least so many bytes, by Spark's estimate, are grouped in parts of so many rows.
LARGE_BYTES = 64 << 20
PART_ROWS = 500_000


def estimated_bytes(df: DataFrame) -> int:
    """Size of ``df`` by Spark's estimate."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def group_rows(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """``measures`` of each distinct ``keys`` value, where most values have few rows.

    Spark combines rows map-side before the shuffle, so a key with a huge number of
    copies (NULL ids, a redelivered batch) sends at most one row per input partition
    instead of landing whole in one task.  For that, each task holds all the keys that
    it reads.  In a large table only frequent keys are combined so; the rows of the
    others go straight to parts of a bounded size.
    """
    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*measures)

    if estimated_bytes(df) < LARGE_BYTES:
        return grouped(df)
    crowd = F.pmod(F.xxhash64(*keys), F.lit(1 << 16))
    rows, crowded = df.groupBy(crowd.alias("_crowd")).agg(F.count(F.lit(1)).alias("_rows")).agg(
        F.sum("_rows"), F.collect_list(F.when(F.col("_rows") > PART_ROWS, F.col("_crowd")))).first()
    parts = max(ceil((rows or 0) / PART_ROWS), df.sparkSession.sparkContext.defaultParallelism)
    if not crowded:
        return grouped(df.repartition(parts, *keys))
    frequent = crowd.isin(crowded)
    return grouped(df.where(~frequent).repartition(parts, *keys)).union(grouped(df.where(frequent)))


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (),
          tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``keys`` value; NULL keys together keep one row.

    The kept row is the least by ``order_by`` (ascending, NULLs last), then by
    ``tie_break`` and the remaining columns, so the choice is deterministic.

    It runs as an aggregation: ``min`` of a struct whose fields encode the
    order, each column as (is NULL, value).  Every column is part of the
    order, so the struct also carries the row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) + [c for c in tie_break if c not in order_by]
    order += [c for c in rest if c not in order]
    fields: list[Column] = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_v{i}"))
    kept = group_rows(df, keys, F.min(F.struct(*fields)).alias("_best"))
    return kept.select(*keys, *[F.col(f"_best._v{order.index(c)}").alias(c) for c in rest]) \
               .select(*df.columns)


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Typed and labelled purchases, before deduplication.

    amount and transaction_date are parsed (NULL when unparseable), the raw
    timestamp text stays, transaction_type is the value tier, and year,
    month and day are the UTC date parts of transaction_date.
    """
    date = utc_date("transaction_date")
    return (raw.withColumns({"amount": parse_amount("amount"),
                             "transaction_date": parse_time("timestamp")})
               .withColumns({"transaction_type": value_tier("amount"),
                             "year": F.year(date), "month": F.month(date),
                             "day": F.dayofmonth(date)}))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """One cleaned row per transaction id (NULL ids together keep one row).

    The kept row is the first by raw timestamp text, parsed amount,
    customer_id, product_id and category, each ascending with NULLs last.
    """
    raw = raw.select(*[F.col(c) for c in ("transaction_id", "customer_id", "product_id",
                                          "category", "amount", "timestamp")])
    typed = raw.withColumn("_amount_text", F.col("amount")).withColumn("amount",
                                                                        parse_amount("amount"))
    kept = dedup(typed, ["transaction_id"], order_by=KEEP_ORDER, tie_break=["_amount_text"])
    kept = kept.withColumn("amount", F.col("_amount_text")).drop("_amount_text")
    return parse_transactions(kept).select(*CLEAN_TRANSACTION_COLUMNS)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer rows with customer_name_clean, email_domain and
    lifecycle_stage added; one row per input row, repeats included."""
    return raw.withColumns({
        "customer_name_clean": clean_name("customer_name"),
        "email_domain": email_domain("email"),
        "lifecycle_stage": lifecycle_stage("segment"),
    })


def require(df: DataFrame, col: str = "category") -> DataFrame:
    """Rows whose ``col`` is not NULL."""
    return df.filter(F.col(col).isNotNull())


def positive(df: DataFrame, col: str = "amount") -> DataFrame:
    """Rows whose ``col`` is above zero; NULL fails and NaN passes."""
    return df.filter(F.col(col) > 0)
