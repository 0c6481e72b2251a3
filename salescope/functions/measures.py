"""Money and ratio measures shared by the reports.

Amounts are doubles.  Sums are rounded to cents once, at the end, and means
are the rounded sum over the number of amounts counted, so every report
states money the same way.  Ratios use ``try_divide`` so that an empty
denominator gives NULL rather than an ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from salescope.functions._util import as_col


def money(value: Column | str) -> Column:
    """Round a money value to cents."""
    return F.round(as_col(value), 2)


def money_sum(amount: Column | str = "amount") -> Column:
    """Sum of the non-NULL amounts, rounded to cents; NULL when none."""
    return money(F.sum(as_col(amount)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))


def round_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator rounded to 2 places; NULL for a zero denominator."""
    return F.round(ratio(numerator, denominator) * 100, 2)
