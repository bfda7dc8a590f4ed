"""Access to the raw input tables.

Raw inputs are Parquet datasets named after the table (``<folder>/<name>.parquet``).
Reads are lazy: filters and projections applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """True when ``folder`` holds the table; used to skip loads of unsupplied tables."""
    return path_exists(spark, table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a readable Parquet dataset.

    Resolving the path only lists files; no rows are read.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
