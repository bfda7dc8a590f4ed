"""Catalog tables: named tables for SQL users and BI tools.

Jobs work on DataFrames and paths; these helpers publish results under table names
in the session catalog (or a shared metastore), and make raw tables queryable by
name from SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medledger.sources.tables import read_table


def save_table(df: DataFrame, name: str, path: str) -> None:
    """Replace the catalog table ``name`` with ``df``, stored in a new folder below ``path``.

    The name moves on only after all rows are written, so a failed replacement leaves the
    table as it was, and ``df`` may read the table that it replaces.  Earlier folders stay.
    """
    spark, folder = df.sparkSession, f"{path}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    stored = spark.read.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, folder, "parquet")


def ensure_table(spark: SparkSession, name: str, schema: str, path: str | None = None) -> None:
    """Create the schema and table if absent, with the declared column list."""
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{location}")


def _typed(df: DataFrame, schema: str) -> DataFrame:
    """``df``'s columns in the table's order, cast to the table's types (by name)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


def append_table(df: DataFrame, name: str, schema: str, path: str | None = None) -> None:
    """Append to a catalog table, creating it first if needed.

    Columns bind by name and are cast to the declared types, so a reordered or
    differently typed DataFrame cannot land values in the wrong columns.
    """
    ensure_table(df.sparkSession, name, schema, path)
    _typed(df, schema).write.insertInto(name)


def refresh_table(df: DataFrame, name: str, schema: str, path: str) -> None:
    """Reload a catalog table completely: its rows are replaced, never appended to."""
    save_table(_typed(df, schema), name, path)


def register_tables(spark: SparkSession, folder: str, names: Iterable[str] | Mapping[str, str]) -> None:
    """Make raw tables queryable by name from SQL (session-scoped views).

    A mapping gives the SQL name of each raw table: ``{"claims": "claims_landing"}``.
    """
    pairs = names.items() if isinstance(names, Mapping) else ((n, n) for n in names)
    for name, table in pairs:
        read_table(spark, folder, table).createOrReplaceTempView(name)
