"""Interval joins: which spans of time hold a given moment.

A condition like ``start <= at < end`` alone would compare every moment with every
span.  Here each span is put into time bins of its own order of length, of which it
touches two at most, and each moment into one bin of every order.  The overlap is then
an equi-join on key, order and bin, and one long span costs no more than a short one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Bins are 4, 16, 64, ... wide; the widest holds every span of a signed 64-bit time.
_ORDERS = 31


def moments_in_spans(moments: DataFrame, spans: DataFrame, by: str, at: str, start: str, end: str
                     ) -> DataFrame:
    """Every pair of a row of ``moments`` and a row of ``spans`` with the same ``by`` key
    and ``start <= at < end``, with the columns of both (``by`` once).

    ``at``, ``start`` and ``end`` are longs.  Rows with a NULL in any of them or in the key
    pair with nothing, and so does a span that ends where it starts.  Each moment is
    repeated for 31 orders of bins, so the smaller side should be the moments.
    """
    longest = F.col(end) - F.col(start) - 1
    binned = (spans.where(F.col(end) > F.col(start))
                   # Half the binary digits of the length, rounded up, are its order.
                   .withColumn("_order", F.ceil(F.length(F.bin(longest)) / 2).cast("int"))
                   .withColumn("_bin", F.explode(F.array_distinct(F.array(
                       F.expr(f"shiftright(`{start}`, 2 * _order)"),
                       F.expr(f"shiftright(`{end}` - 1, 2 * _order)"))))))
    placed = (moments.where(F.col(at).isNotNull())
                     .withColumn("_order", F.explode(F.sequence(F.lit(1), F.lit(_ORDERS))))
                     .withColumn("_bin", F.expr(f"shiftright(`{at}`, 2 * _order)")))
    return (placed.join(binned, [by, "_order", "_bin"])
                  .where((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end)))
                  .drop("_order", "_bin"))
