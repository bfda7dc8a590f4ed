"""The star schema under fixed SQL names, for people who work in SQL.

Every table is written to a new folder first and only then takes over its name, so a
failed run leaves the last published tables as they were, and publishing again never
doubles a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.plans import gold, reports
from medledger.sources.catalog import save_table
from medledger.sources.storage import new_work_dir

SCHEMA = "gold"


def publish(star: gold.Star, folder: str, schema: str = SCHEMA) -> None:
    """Give every gold table its SQL name, ``schema.table``; data files go below ``folder``."""
    spark = star.fact_transactions.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in gold.STAR_TABLES:
        save_table(getattr(star, name), f"{schema}.{name}", f"{folder}/{name}")


def publish_reports(spark: SparkSession, folder: str, schema: str = SCHEMA) -> None:
    """Compute the two billing reports from the named tables alone and name them likewise."""
    tables = [spark.table(f"{schema}.{name}") for name in ("fact_transactions", "dim_provider", "dim_department")]
    for report in (reports.charges_by_provider_department, reports.monthly_charges_payments):
        save_table(report(*tables), f"{schema}.{report.__name__}", f"{folder}/{report.__name__}")


def column_profile(spark: SparkSession, table: str) -> DataFrame:
    """One row per column of a named table: place, type, rows and NULLs, from a single pass."""
    rows = spark.table(table)
    counts = rows.agg(
        F.count(F.lit(1)).alias("all"), *(F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(rows.columns))
    )
    columns = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("all").alias("row_count"),
            (F.col("all") - F.col(f"n{i}")).alias("null_count"),
        )
        for i, field in enumerate(rows.schema)
    )
    return counts.select(F.inline(F.array(*columns)))


def gold_tables_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema, publish it and its reports by name, and profile every column."""
    root = new_work_dir(spark, "published")
    publish(gold.build_star(spark, source_dir, f"{root}/build"), f"{root}/tables")
    publish_reports(spark, f"{root}/tables")
    return reduce(DataFrame.unionByName, (column_profile(spark, f"{SCHEMA}.{name}") for name in gold.STAR_TABLES))
