"""Reducing a batch to one row per key.

Source extracts repeat keys: a later version of a record, a late correction, an exact
copy.  Before a batch is merged into history it is reduced to one row per non-NULL
key, keeping the latest version by the source's modification column (NULL counts as
oldest) and, among equally recent rows, the most complete one.  A remaining tie is
broken on a hash of the row's values, so a rerun picks the same row.

The reduction is ``row_number() = 1`` over the key.  Spark plans that filter with a
partial per-key limit (``WindowGroupLimit``) before the shuffle, so every map task
sends at most one row per key: a hot key (one id repeated a million times) is cut
down before it moves and never lands whole on a single reducer.  Rows with a NULL key
are not one group: they are grouped by a digest of all their values, which only drops
copies.

Completeness, hash and digest are plain columns, computed where the row is read.  The
shuffle then carries them and the columns that the caller goes on to use, not whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medledger.functions.keys import row_digest
from medledger.functions.quality import null_count


def latest_per_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """One row per non-NULL ``key``, plus the distinct rows whose key is NULL.

    ``columns`` are the row's columns in output order.  ``order_by`` names the
    recency column; without it only completeness and the tie-break apply.
    """
    cols = list(columns)
    marked = df.select(
        *cols,
        null_count(cols).alias("_nulls"),
        F.xxhash64(*cols).alias("_tie"),
        F.when(F.col(key).isNull(), row_digest(cols)).alias("_unkeyed"),
    )
    order = [F.col("_nulls"), F.col("_tie")]
    if order_by is not None:
        order.insert(0, F.col(order_by).desc_nulls_last())
    w = Window.partitionBy(key, "_unkeyed").orderBy(*order)
    return marked.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(*cols)
