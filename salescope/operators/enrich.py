"""Enrichment: purchases left-joined to customer attributes.

The join is an equi-join on exact text.  Spark chooses the strategy: a
broadcast hash join while the customer side is estimated under the broadcast
threshold (re-checked at run time by adaptive execution), a sort-merge join
beyond it, with adaptive skew handling splitting a hot customer's partition.
``broadcast=True`` forces a broadcast, but only after measuring that the side
is within ``max_broadcast_bytes``: Spark's estimate before a join is often far off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Customer attributes carried into the enriched view, in order.
CUSTOMER_ATTRIBUTES = ("customer_name_clean", "email_domain", "lifecycle_stage", "segment",
                       "country")

DEFAULT_MAX_BROADCAST_BYTES = 256 << 20
_FIXED = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp"}


def customer_attrs(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """The key and the five attributes; raw name and email are dropped."""
    return customers.select(key, *CUSTOMER_ATTRIBUTES)


def measured_bytes(df: DataFrame) -> int:
    """About how much memory the rows take as a join's hash table: the bytes of their text
    and lists, 8 for every column and 32 for every row."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0))
             for f in df.schema.fields if f.dataType.simpleString() not in _FIXED]
    row = sum(sizes, F.lit(32 + 8 * len(df.columns)).cast("long"))
    return df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows take at most ``max_bytes``, else unchanged
    so that the planner uses a shuffle join."""
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def enrich(transactions: DataFrame, customers: DataFrame, on: str = "customer_id",
           broadcast: bool | None = None,
           max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Left outer join of purchases to customer attributes on ``on``.

    A purchase matching k customer rows appears k times; a purchase with a
    NULL or unknown key appears once with NULL attributes.  The key comes
    first, then the purchase columns, then the attributes.
    """
    attrs = customer_attrs(customers, on)
    if broadcast:
        attrs = bounded_broadcast(attrs, max_broadcast_bytes)
    return transactions.join(attrs, on=on, how="left")


def enrich_many(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str], str]]
                ) -> DataFrame:
    """Join ``fact`` to each ``(dimension, on, how)`` in turn."""
    out = fact
    for dim, on, how in dims:
        out = out.join(dim, on=on, how=how)
    return out
