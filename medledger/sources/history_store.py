"""History tables on plain Parquet: expired versions written once, current rows rewritten.

Each applied batch ``n`` writes one folder, ``<table>/batch=<n>``, split by the
current flag: ``<flag>=false`` holds the versions batch ``n`` expired and
``<flag>=true`` every version current after it.  Expired versions never change
again, so the next batch reads and rewrites only the current rows; the cost of a
load follows the size of the current table, not of the whole history.

The full history after batch ``n`` is the expired folders of batches ``1..n`` plus
the current folder of batch ``n``.  Readers select those folders with partition
filters, so a batch folder left half-written by a failed run (a number above the
last finished one) is never read, and rerunning that batch replaces its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.history import HistorySpec

BATCH = "batch"


def write_batch(rows: DataFrame, table_dir: str, n: int, spec: HistorySpec) -> None:
    """Store the rows batch ``n`` produced: its expired versions and all current rows.

    ``rows`` must hold no version expired by an earlier batch (apply a batch to
    ``read_current``'s rows, not to the full history).
    """
    rows.select(*spec.all_columns).write.mode("overwrite").partitionBy(spec.current).parquet(
        f"{table_dir}/{BATCH}={n}"
    )


def _stored(spark: SparkSession, table_dir: str, spec: HistorySpec, keep) -> DataFrame:
    rows = spark.read.parquet(table_dir)
    flag = F.col(spec.current).cast("boolean")
    return rows.filter(keep(F.col(BATCH).cast("int"), flag)).select(
        *[c for c in spec.all_columns if c != spec.current], flag.alias(spec.current)
    )


def read_current(spark: SparkSession, table_dir: str, n: int, spec: HistorySpec) -> DataFrame:
    """The versions current after batch ``n``."""
    return _stored(spark, table_dir, spec, lambda b, flag: (b == n) & flag)


def read_history(spark: SparkSession, table_dir: str, n: int, spec: HistorySpec) -> DataFrame:
    """Every stored version after batch ``n``: expired ones and the current ones."""
    return _stored(spark, table_dir, spec, lambda b, flag: ((b <= n) & ~flag) | ((b == n) & flag))


def read_batch(spark: SparkSession, table_dir: str, n: int, spec: HistorySpec) -> DataFrame:
    """The versions that batch ``n`` expired, and all that were current after it."""
    return _stored(spark, table_dir, spec, lambda b, flag: b == n)
