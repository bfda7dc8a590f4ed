"""Column expressions shared by the jobs.

All are built from Spark's built-in functions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from medledger.functions.dates import (
    iso_date,
    month_label,
    utc_date,
    year_range,
)
from medledger.functions.keys import prefixed_key, qualified_key
from medledger.functions.money import cents, cents_sum, money
from medledger.functions.quality import any_null, null_count

__all__ = [
    "any_null",
    "cents",
    "cents_sum",
    "iso_date",
    "money",
    "month_label",
    "null_count",
    "prefixed_key",
    "qualified_key",
    "utc_date",
    "year_range",
]
