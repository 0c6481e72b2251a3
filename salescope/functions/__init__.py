"""Column functions: parsing raw text, labels, UTC time parts and measures.

Each function returns a ``Column`` built from Spark's built-in expressions,
so it runs inside whole-stage code generation with no Python per row.
"""

from salescope.functions.labels import (clean_name, email_domain, lifecycle_stage,
                                        value_tier)
from salescope.functions.measures import money, money_sum, ratio, round_pct
from salescope.functions.parsing import (is_double_text, is_timestamp_text, parse_amount,
                                         parse_time)
from salescope.functions.timeparts import utc_date, utc_hour, utc_weekday

__all__ = [
    "clean_name", "email_domain", "lifecycle_stage", "value_tier",
    "money", "money_sum", "ratio", "round_pct",
    "is_double_text", "is_timestamp_text", "parse_amount", "parse_time",
    "utc_date", "utc_hour", "utc_weekday",
]
