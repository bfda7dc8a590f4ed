"""The billing fact as a named table laid out by service month.

A load rewrites only the months that it changes: those of the transaction versions that it
inserted or expired.  A charge that moves to another month changes both, so it is never in
the table twice.  A month that lost its last charge is taken out of the table.  Reports on a
year read that year's months only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import month_label
from medledger.plans import backfill, gold, silver
from medledger.plans.settings import UTC
from medledger.sources import history_store
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import read_table

TABLE = "billing.fact_by_service_month"
MONTH = "service_month"
#: Month of charges without a service date.
UNDATED = "undated"


def _month() -> Column:
    return F.coalesce(month_label("ServiceDate"), F.lit(UNDATED))


def start_table(spark: SparkSession, like: DataFrame, folder: str, name: str = TABLE) -> None:
    """Name an empty table with the columns of the fact ``like``, stored in the new folder ``folder``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}, {MONTH} string) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({MONTH}) LOCATION '{folder}'"
    )


def publish_load(spark: SparkSession, history: str, load: int, run_ts: dt.datetime, name: str = TABLE) -> list[str]:
    """Bring the table up to load number ``load`` of the stored transaction history; returns the months changed.

    Only the names of the months pass through the driver.  A load that stopped can be
    published again.
    """
    spec = silver.TRANSACTIONS
    stored = history_store.read_batch(spark, history, load, spec)
    touched = stored.filter(~F.col(spec.current) | (F.col(spec.inserted) == spec.stamp(run_ts)))
    months = sorted(r[0] for r in touched.select(_month()).distinct().collect())
    if not months:
        return []
    rows = gold.fact_transactions(stored.filter(_month().isin(months)), run_ts).withColumn(MONTH, _month())
    # Each month in few files, large months in several.
    rows.hint("rebalance", MONTH).write.insertInto(name, overwrite=True)
    filled = {r[0] for r in rows.select(MONTH).distinct().collect()}
    for month in months:
        if month not in filled:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({MONTH} = '{month}')")
    return months


def fact_of_year(spark: SparkSession, year: int, name: str = TABLE) -> DataFrame:
    """The year's charges, read from its months alone."""
    return spark.table(name).filter(F.col(MONTH).between(f"{year}01", f"{year}12")).drop(MONTH)


def fact_by_service_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the transactions in two batches and publish each; ``refreshed_at`` tells which months the second changed."""
    root, cutoff = new_work_dir(spark, "monthly-fact"), backfill.TRANSACTION_CUTOFF
    shaped = silver.shape_transactions(read_table(spark, source_dir, "emr_transactions"))
    runs = [dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=UTC), backfill.SECOND_RUN]
    batches = backfill.split_by_date(shaped, "SRC_ModifiedDate", cutoff)
    versions = backfill.replay(list(zip(batches, runs, strict=True)), silver.TRANSACTIONS, f"{root}/history")
    start_table(spark, gold.fact_transactions(versions), f"{root}/fact")
    for load, run in enumerate(runs, 1):
        publish_load(spark, f"{root}/history", load, run)
    return spark.table(TABLE)
