"""Parsing of raw feed text into typed values.

The feeds arrive as CSV text, so every column is a nullable string.  A value
that does not parse becomes NULL instead of failing the job (Spark's ANSI
mode would otherwise raise on a bad cast).  The accepted forms are spelled
out as patterns so that parsing does not depend on how lenient a particular
cast happens to be (Spark's double cast also takes ``' 12 '`` and ``'5d'``).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from salescope.functions._util import as_col

# Text accepted as a double: a decimal number with optional sign, point and
# exponent, or NaN / Infinity.  Thousands separators ('3,120.50') are rejected.
DOUBLE_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"

# Text accepted as a timestamp: 'yyyy-MM-dd HH:mm:ss', or a bare date 'yyyy-MM-dd'
# meaning midnight.  Both are UTC wall-clock times.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Parsing appends an explicit zero offset ('Z'), so the instant is the UTC
# reading of the text whatever the session time zone is.  The patterns above
# fix the shape; the cast then rejects dates and times that do not exist.


def is_double_text(c: Column | str) -> Column:
    """True when the text has the form of a double (NULL for NULL text)."""
    return as_col(c).rlike(DOUBLE_TEXT)


def parse_amount(c: Column | str) -> Column:
    """Amount text as a double; NULL when the text is not a number.

    ``'NaN'`` gives NaN, which Spark orders above every number, so it passes
    ``amount > 0`` and makes sums NaN, as the raw data says.
    """
    c = as_col(c)
    return F.when(is_double_text(c), c.try_cast("double"))


def parse_time(c: Column | str) -> Column:
    """Timestamp text as a UTC timestamp; NULL for any other text or for a
    date or time that does not exist (such as February 30)."""
    c = as_col(c)
    return (F.when(c.rlike(DATETIME_TEXT), F.concat(c, F.lit("Z")).try_cast("timestamp"))
             .when(c.rlike(DATE_TEXT), F.concat(c, F.lit(" 00:00:00Z")).try_cast("timestamp")))


def is_timestamp_text(c: Column | str) -> Column:
    """True when the text parses as a timestamp (NULL for NULL text)."""
    c = as_col(c)
    return F.when(c.isNotNull(), parse_time(c).isNotNull())
