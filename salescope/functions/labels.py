"""Derived labels of purchases and customers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from salescope.functions._util import as_col

# Value tiers of a purchase amount.
HIGH_VALUE = "high_value"
MEDIUM_VALUE = "medium_value"
SMALL_VALUE = "small_value"
VALUE_TIERS = (HIGH_VALUE, MEDIUM_VALUE, SMALL_VALUE)


def value_tier(amount: Column | str, high: float = 1000, medium: float = 100) -> Column:
    """'high_value' above ``high``, 'medium_value' above ``medium``, else
    'small_value', which also covers NULL amounts.  NaN counts as high."""
    amount = as_col(amount)
    return (F.when(amount > high, F.lit(HIGH_VALUE))
             .when(amount > medium, F.lit(MEDIUM_VALUE))
             .otherwise(F.lit(SMALL_VALUE)))


def clean_name(name: Column | str) -> Column:
    """Display name in upper case by full Unicode case mapping ('ß' becomes
    'SS'); spaces are kept and NULL stays NULL."""
    return F.upper(as_col(name))


def email_domain(email: Column | str) -> Column:
    """Text between the first '@' and the next '@' or the end, case kept.

    NULL when the address is NULL or has no '@'; empty text when the address
    ends with its first '@'.
    """
    return F.get(F.split(as_col(email), "@"), 1)


def lifecycle_stage(segment: Column | str) -> Column:
    """'high_value' for segment 'VIP', 'active' for 'Regular', otherwise
    'at_risk' (NULL, empty and differently cased text included)."""
    segment = as_col(segment)
    return (F.when(segment == "VIP", F.lit("high_value"))
             .when(segment == "Regular", F.lit("active"))
             .otherwise(F.lit("at_risk")))
