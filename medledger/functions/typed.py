"""Typed values from text that may not fit its type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What text of each type looks like.  The types' own casts accept more, and less.
LAYOUTS = {"date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "double": r"^-?[0-9]+(\.[0-9]+)?$"}


def typed(text: str, kind: str) -> Column:
    """The value of a text column, or NULL if it does not fit; white space around it does not count."""
    bare = F.regexp_replace(F.col(text), r"^\s+|\s+$", "")
    return F.when(bare.rlike(LAYOUTS[kind]), bare.try_cast(kind))


def misfits(kinds: dict[str, str]) -> Column:
    """Names of the text columns whose text says something that is not of their type."""
    wrong = [F.when(F.col(c).rlike(r"\S") & typed(c, kind).isNull(), F.lit(c)) for c, kind in kinds.items()]
    return F.filter(F.array(*wrong), lambda c: c.isNotNull())
