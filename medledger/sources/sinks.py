"""Writing extracts and tables.

Every write either replaces a dataset or appends to it; replacing is the default so
that a rerun of a job leaves the same data behind (no row is written twice).
Reading a written table back cuts the lineage of long multi-step jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write ``df`` as Parquet; ``mode`` is ``overwrite`` (replace) or ``append``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    The returned DataFrame scans the written files, so later steps do not recompute
    the plan that produced them.
    """
    write_parquet(df, path, "overwrite")
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the dataset at ``path``, creating it if absent."""
    write_parquet(df, path, "append")
