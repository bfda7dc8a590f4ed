"""Numbering rows within groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.sources.storage import new_work_dir

#: Bits that ``monotonically_increasing_id`` leaves for the rows of one partition.
_PARTITION_BITS = 33


def group_key(column: str) -> Column:
    """A text that tells groups apart and is never NULL; it sorts like the column's text, NULL first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def ranked(rows: DataFrame, group: str, order: list[Column], rank: str, size: str | None = None) -> DataFrame:
    """``rows`` with ``rank``, the place from 0 within ``group`` by ``order``, and the group's ``size``.

    Rows are dealt out by ranges of group and order, so a large group spreads over many
    tasks.  A small table then tells how many rows of a group stand in earlier ranges.
    The sorted rows are written to the shared folder first: places stay as they are when an
    executor is lost.  ``group`` must not be NULL; rows that tie take places in any order.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "ranks")
    keys = [F.col(group), *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed.select("*", F.monotonically_increasing_id().alias("_at")).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("_part", F.shiftright("_at", _PARTITION_BITS))
    runs = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    # One row for each group and range: few, even for the largest group.
    runs = runs.selectExpr(
        f"`{group}`",
        "_part",
        f"_first - sum(_n) over (partition by `{group}` order by _part) + _n as _shift",
        f"sum(_n) over (partition by `{group}`) as _size",
    )
    found = placed.join(runs, [group, "_part"]).withColumn(rank, F.col("_at") - F.col("_shift"))
    if size:
        found = found.withColumn(size, F.col("_size"))
    return found.drop("_at", "_part", "_shift", "_size")
