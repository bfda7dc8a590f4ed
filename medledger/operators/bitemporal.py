"""History on two time axes: when a value was true, and when that was known.

Records may arrive late.  A late one splits or shortens the time of an earlier value, but
what was believed before it came stays on record, so a report of that day can be explained.

Each row says that ``key`` had ``value`` from ``valid_from`` until ``valid_to`` (exclusive,
NULL: still), and that this was held true from the load of ``known_from`` until that of
``known_to`` (likewise).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALIDITY = ("valid_from", "valid_to")
KNOWLEDGE = ("known_from", "known_to")


def empty_history(records: DataFrame, key: str, value: str) -> DataFrame:
    """A history without rows, for the ``key`` and ``value`` columns of ``records``."""
    dates = [F.lit(None).cast("date").alias(c) for c in VALIDITY + KNOWLEDGE]
    return records.limit(0).select(key, value, *dates)


def learn(history: DataFrame, records: DataFrame, key: str, value: str, at: str, loaded: dt.date) -> DataFrame:
    """The history after the load of ``loaded`` brought ``records``, each true from its date ``at``.

    Records of one key and date count as one, with the greatest value, NULL lowest; those
    without key or date are left out.  Only keys with new records are looked at, and what is
    known of a key is no more than a row for each day.  Applying a load again changes nothing.
    """
    dated = records.filter(F.col(key).isNotNull() & F.col(at).isNotNull())
    new = dated.select(F.col(key).alias("_key"), F.col(at).alias("_day"), F.col(value).alias("_value"))
    touched = new.select("_key").distinct()
    is_held = F.col("known_to").isNull()
    held = history.filter(is_held).withColumn("_key", F.col(key))
    old = held.join(touched, "_key", "left_semi").select(
        "_key", F.col("valid_from").alias("_day"), F.col(value).alias("_value"), F.struct(value, *VALIDITY, "known_from").alias("_old")
    )

    # What was held of a day meets what is new; the greatest value and the next day say what is true now.
    days = old.unionByName(new, allowMissingColumns=True).groupBy("_key", "_day").agg(F.max("_value").alias("_value"), F.max("_old").alias("_old"))
    days = days.withColumn("_next", F.lead("_day").over(Window.partitionBy("_key").orderBy("_day")))
    same = F.col("_old").isNotNull() & F.col(f"_old.{value}").eqNullSafe(F.col("_value")) & F.col("_old.valid_to").eqNullSafe(F.col("_next"))
    never = F.lit(None).cast("date")

    def row(said, start, end, since, until):
        return F.struct(F.col("_key").alias(key), said.alias(value), *(c.alias(n) for c, n in zip((start, end, since, until), VALIDITY + KNOWLEDGE, strict=True)))

    before = [F.col(f"_old.{c}") for c in (value, *VALIDITY, "known_from")]
    # What only this load had said leaves no trace when the load says otherwise.
    closed = F.when(F.col("_old.known_from") < F.lit(loaded), row(*before, F.lit(loaded)))
    opened = row(F.col("_value"), F.col("_day"), F.col("_next"), F.lit(loaded), never)
    now = F.when(same, F.array(row(*before, never))).otherwise(F.filter(F.array(closed, opened), lambda r: r.isNotNull()))
    rest = held.join(touched, "_key", "left_anti").drop("_key").unionByName(history.filter(~is_held))
    return rest.unionByName(days.select(F.inline(now)))


def held_true(history: DataFrame, day: dt.date, known: dt.date) -> DataFrame:
    """What was held true for ``day`` after the load of ``known``."""
    day, known = F.lit(day), F.lit(known)
    is_valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    is_known = (F.col("known_from") <= known) & (F.col("known_to").isNull() | (F.col("known_to") > known))
    return history.filter(is_valid & is_known)
