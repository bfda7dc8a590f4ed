"""Billing totals kept current with every load, and a log of how loads restate them.

A load's new versions are added to the totals and the versions that it expired are taken
off, so a load costs what it changes, not a recount.  Each load's signed changes are stored
by its date.  The totals are what the changes so far add up to, so a load that is applied
again replaces its own changes and leaves the same totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.functions.dates import month_label, utc_date
from medledger.functions.keys import prefixed_key
from medledger.functions.money import cents, money
from medledger.plans.settings import PROVIDER_DEFAULT_PREFIX, PROVIDER_PREFIXES
from medledger.sources.catalog import save_table

TOTALS = "billing.monthly_totals"
GROUP = ("FK_ProviderID", "YYYYMM")
#: Totals and the changes that make them up.
MEASURES = {"line_count": "line_change", "charge_total": "charge_change", "paid_total": "paid_change"}


def signed_changes(versions: DataFrame) -> DataFrame:
    """Per load, provider and service month: what stored transaction versions add and take off.

    A version counts from the load that inserted it until the one that expired it, unless it
    is quarantined.  Groups whose changes cancel out are left out.
    """
    rows = versions.filter(~F.col("is_quarantined"))
    ends = F.when(~F.col("is_current"), F.struct(utc_date("audit_modifieddate").alias("load_date"), F.lit(-1).alias("sign")))
    starts = F.struct(utc_date("audit_insertdate").alias("load_date"), F.lit(1).alias("sign"))
    moved = rows.select(
        prefixed_key("ProviderID", "datasource", PROVIDER_PREFIXES, PROVIDER_DEFAULT_PREFIX).alias("FK_ProviderID"),
        month_label("ServiceDate").alias("YYYYMM"),
        *(F.coalesce(cents(c), F.lit(0)).alias(c) for c in ("Amount", "PaidAmount")),
        F.inline(F.filter(F.array(starts, ends), lambda e: e.isNotNull())),
    )
    sums = moved.groupBy("load_date", *GROUP).agg(
        F.sum("sign").alias("line_change"),
        F.sum(F.col("Amount") * F.col("sign")).cast("decimal(28,2)").alias("charge_change"),
        F.sum(F.col("PaidAmount") * F.col("sign")).cast("decimal(28,2)").alias("paid_change"),
    )
    return sums.filter(" or ".join(f"{c} <> 0" for c in MEASURES.values()))


def store_changes(versions: DataFrame, folder: str) -> DataFrame:
    """Store the changes of every load that ``versions`` tells of, replacing what these loads had stored."""
    writer = signed_changes(versions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("load_date").parquet(folder)
    return versions.sparkSession.read.parquet(folder)


def publish_totals(changes: DataFrame, load: dt.date, folder: str, name: str = TOTALS) -> None:
    """Name the totals after ``load``; groups without transactions are not in the table."""
    sums = [F.sum(change).alias(total) for total, change in MEASURES.items()]
    totals = changes.filter(F.col("load_date") <= F.lit(load)).groupBy(*GROUP).agg(*sums).filter("line_count <> 0")
    save_table(totals.select(*GROUP, "line_count", money("charge_total").alias("charge_total"), money("paid_total").alias("paid_total")), name, folder)


def restatements(changes: DataFrame) -> DataFrame:
    """One row per load and group that it changes: the totals after the load, and by how much they differ."""
    so_far = Window.partitionBy(*GROUP).orderBy("load_date")
    after = [F.sum(change).over(so_far).alias(total) for total, change in MEASURES.items()]
    found = changes.select("load_date", *GROUP, *after, *MEASURES.values())
    return found.select(*(money(c).alias(c) if c.startswith(("charge", "paid")) else F.col(c) for c in found.columns))


def keep_totals(spark: SparkSession, versions: DataFrame, folder: str) -> DataFrame:
    """Apply all loads of a stored history in order, naming the totals after each; returns the log."""
    changes = store_changes(versions, f"{folder}/changes")
    for (load,) in changes.select("load_date").distinct().orderBy("load_date").collect():
        publish_totals(changes, load, f"{folder}/totals")
    return restatements(changes)
