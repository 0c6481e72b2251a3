"""Reports with subtotals: several grouping levels from one pass over the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from salescope.functions import ratio
from salescope.operators.clean import group_rows


def by_levels(df: DataFrame, levels: Mapping[str, Sequence[str]], **measures: Column) -> DataFrame:
    """``measures`` for every level, in one aggregation.

    ``levels`` names the columns that each level groups by; none makes a grand total.
    Returns level, all those columns and the measures.  Columns that a level doesn't use
    are NULL.  A NULL of the data is a group of its own: the level tells it from a subtotal.
    No rows make no total either.
    """
    columns = list(dict.fromkeys(c for used in levels.values() for c in used))
    # Spark numbers a level by one bit for each column it leaves out, the last one lowest.
    numbers = {sum(1 << i for i, c in enumerate(reversed(columns)) if c not in used): name
               for name, used in levels.items()}
    if len(numbers) < len(levels):
        raise ValueError("two levels group by the same columns")
    sets = [[F.col(c) for c in used] for used in levels.values()]
    totals = df.groupingSets(sets, *[F.col(c) for c in columns]).agg(
        F.grouping_id().alias("_level"), *[m.alias(name) for name, m in measures.items()])
    level = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    return totals.select(level[F.col("_level")].alias("level"), *columns, *measures)


def supplier_returns(lines: DataFrame, suppliers: DataFrame, nations: DataFrame,
                     regions: DataFrame) -> DataFrame:
    """Order lines and returns by supplier, nation, region and overall.

    Lines are first added up by supplier and part, so the joins and the levels see one row
    for each such pair.  Most pairs have few lines, so large tables are added up in parts of a
    bounded size.  A line whose key is NULL or unknown stays, with NULL attributes.
    """
    returned = F.col("l_returnflag") == "R"
    parts = group_rows(lines, ["l_suppkey", "l_partkey"],
                       F.count(F.lit(1)).alias("_lines"), F.count_if(returned).alias("_returned"))
    placed = (parts.join(suppliers.select(F.col("s_suppkey").alias("l_suppkey"), "s_nationkey"),
                         "l_suppkey", "left")
                   .join(nations.select(F.col("n_nationkey").alias("s_nationkey"), "n_regionkey",
                                        F.col("n_name").alias("nation")), "s_nationkey", "left")
                   .join(regions.select(F.col("r_regionkey").alias("n_regionkey"),
                                        F.col("r_name").alias("region")), "n_regionkey", "left")
                   .withColumnRenamed("l_suppkey", "supplier_key"))
    report = by_levels(
        placed, {"supplier": ["region", "nation", "supplier_key"], "nation": ["region", "nation"],
                 "region": ["region"], "all": []},
        order_lines=F.sum("_lines"), returned_lines=F.sum("_returned"),
        returned_parts=F.count_distinct(F.when(F.col("_returned") > 0, F.col("l_partkey"))))
    return report.select("level", "region", "nation", "supplier_key", "order_lines", "returned_lines",
                         ratio("returned_lines", "order_lines").alias("return_rate"), "returned_parts")
