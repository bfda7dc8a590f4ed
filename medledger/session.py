"""Spark settings the jobs are designed for.

The jobs leave join strategies, partition counts and skew handling to Spark's
adaptive execution, and sum money exactly in any order, so they need no per-job
tuning; they do assume a session configured along these lines.  ``configure``
applies the settings to a session builder; any of them can be overridden (a value
of ``None`` leaves Spark's own default in place).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(shuffle_partitions: int = 4096) -> dict[str, str]:
    """Settings for large deployments (multi-terabyte inputs, many executors)."""
    return {
        # Re-plan at stage boundaries from measured sizes: coalesce small shuffle
        # partitions, split skewed join partitions, switch small sides to broadcast.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        # Enough shuffle partitions for the largest stage; adaptive execution merges
        # the ones that turn out small, so smaller stages do not pay for the count.
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        # Larger scan splits: fewer, fuller tasks over big Parquet tables.
        "spark.sql.files.maxPartitionBytes": "256m",
        # History and audit stamps are UTC instants; dates derived from them must not
        # depend on where the driver runs.
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (de-duplication keys, running totals) lives on local disk
        # and in checkpoints instead of executor memory.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def configure(builder: SparkSession.Builder, **overrides: str | None) -> SparkSession.Builder:
    """``builder`` with the recommended settings, then ``overrides`` applied.

    Overrides use the full setting name, e.g. ``configure(b, **{"spark.sql.shuffle.partitions": "16"})``.
    """
    settings = {**recommended_settings(), **overrides}
    for name, value in settings.items():
        if value is not None:
            builder = builder.config(name, value)
    return builder
