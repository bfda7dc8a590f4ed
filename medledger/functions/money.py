"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on the order of addition and hence on
partitioning.  Sums are taken over whole cents as ``decimal(18,2)`` and only the final
total is returned as a double, so every run gives the same answer to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount) -> Column:
    """An amount rounded to whole cents as an exact decimal."""
    return _col(amount).cast(CENTS)


def cents_sum(amount) -> Column:
    """Exact sum of an amount column (NULLs ignored, NULL when all are NULL)."""
    return F.sum(cents(amount))


def money(total) -> Column:
    """An exact decimal total returned as a double."""
    return _col(total).cast("double")
