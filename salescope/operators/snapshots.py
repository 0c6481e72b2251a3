"""Differences between two full deliveries of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def changes(earlier: DataFrame, later: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys that were added, removed or changed from one delivery to the next.

    A key may have several rows.  It has changed if a column holds another set of values;
    NULL is a value, and a NULL key is one key.  Order and repeats of rows don't matter.
    Returns the key, change ('added', 'removed' or 'changed') and changed_columns, in the
    order of ``columns`` and empty unless the key has changed.

    The comparison is an aggregation by key, column and value, so a key with any number of
    rows is combined before the shuffle, and no key's rows are gathered.
    """
    def values(df: DataFrame, side: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value"))
                          for i, c in enumerate(columns)])
        return df.select(key, F.explode(cells).alias("cell"), F.lit(side).alias("side"))

    def seen(side: str):
        return F.bool_or(F.col("side") == side)

    cells = values(earlier, "earlier").unionByName(values(later, "later")).groupBy(key, "cell").agg(
        seen("earlier").alias("before"), seen("later").alias("after"))
    differs = F.col("before") != F.col("after")
    keys = cells.groupBy(key).agg(
        F.bool_or("before").alias("before"), F.bool_or("after").alias("after"),
        F.array_compact(F.array(*[F.max(F.when(differs & (F.col("cell.column") == i), c))
                                  for i, c in enumerate(columns)])).alias("changed"))
    change = F.when(~F.col("before"), "added").when(~F.col("after"), "removed").otherwise("changed")
    return keys.where(F.size("changed") > 0).select(
        key, change.alias("change"),
        F.when(change == "changed", F.col("changed")).otherwise(F.array().cast("array<string>"))
         .alias("changed_columns"))
