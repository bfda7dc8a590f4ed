"""Row-completeness checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable) -> Column:
    """True when any of the columns is NULL; used as the quarantine flag.

    Empty strings pass: only a missing value makes a row incomplete.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    flag = F.lit(False)
    for c in cols:
        flag = flag | c.isNull()
    return flag


def null_count(columns: Iterable[str]) -> Column:
    """Number of NULL values among the columns, as an int."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total
