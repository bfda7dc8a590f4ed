"""Receivables followed day by day, and credits that the hospitals owe.

A charge changes the receivables on few days: when the service is given, when it moves to
the next age bucket, and when it is paid.  Adding up these changes and running sums over
the days gives every day's figures from one pass over the charges, instead of one per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.functions.money import cents, cents_sum, money
from medledger.plans import gold, silver
from medledger.plans.reports import COLLECTION_RATES
from medledger.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
#: Age in days at which a balance enters each bucket, and the buckets' columns.
BUCKET_STARTS = (0, 31, 61, 91)
BALANCES = ("balance_0_30", "balance_31_60", "balance_61_90", "balance_91_plus")


def _changes(fact: DataFrame) -> DataFrame:
    """``day, bucket, change``: by how much the bucket's balance changes on the day, in cents.

    Charges of one service and payment day change together, so they are added up first.
    """
    amount, paid = cents("Amount"), F.coalesce(cents("PaidAmount"), F.lit(0))

    def open_part(left: Column) -> Column:
        return F.sum(F.coalesce(F.greatest(left, F.lit(0)), F.lit(0)))

    sums = (
        fact.filter(F.col("ServiceDate").isNotNull())
        .groupBy("ServiceDate", "PaidDate")
        .agg(open_part(amount).alias("unpaid"), open_part(amount - paid).alias("rest"))
    )

    def change(day: Column, bucket: Column | int, value: Column) -> Column:
        bucket = F.lit(bucket) if isinstance(bucket, int) else bucket
        return F.struct(day.alias("day"), bucket.cast("int").alias("bucket"), value.cast("decimal(28,2)").alias("change"))

    moves = []
    for i, start in enumerate(BUCKET_STARTS):
        day = F.date_add("ServiceDate", start)
        # A payment on the day itself is a change of its own.
        moved = F.when(F.col("PaidDate") < day, F.col("rest")).otherwise(F.col("unpaid"))
        moves += [change(day, i, moved)] + ([change(day, i - 1, -moved)] if i else [])
    age = F.datediff("PaidDate", "ServiceDate")
    reached = sum((age >= start).cast("int") for start in BUCKET_STARTS[1:])
    payment = change(F.col("PaidDate"), reached, F.col("rest") - F.col("unpaid"))
    return sums.select(F.inline(F.concat(F.array(*moves), F.when(age >= 0, F.array(payment)).otherwise(F.array()))))


def receivables_by_day(
    fact: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY, period_days: int = 100, limit: float = 0.10
) -> DataFrame:
    """One row per day: balance by age, expected collection, share over 90 days and days in receivables.

    Any day's row equals what the reports of a single day say as of that day.
    """
    per_bucket = [F.sum(F.when(F.col("bucket") == i, F.col("change"))).alias(c) for i, c in enumerate(BALANCES)]
    charges = fact.filter(F.col("ServiceDate").isNotNull()).groupBy(F.col("ServiceDate").alias("day"))
    calendar = fact.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    days = (
        calendar.join(_changes(fact).groupBy("day").agg(*per_bucket), "day", "full")
        .join(charges.agg(cents_sum("Amount").alias("charged")), "day", "full")
        .withColumn("number", F.unix_date("day"))
    )
    # What is left is one row a day, so running sums may take place in one task.
    so_far = Window.orderBy("number")
    period = so_far.rangeBetween(1 - period_days, 0)
    balances = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("decimal(28,2)").alias(c) for c in BALANCES]
    sums = days.select("day", *balances, F.sum("charged").over(period).alias("charged")).filter(F.col("day").between(first, last))
    total = sum(F.col(c) for c in BALANCES)
    expected = sum(F.col(c) * F.lit(rate).cast("decimal(4,2)") for c, rate in zip(BALANCES, COLLECTION_RATES, strict=True) if rate)
    share = F.when(total != 0, money(BALANCES[-1]) / money(total))
    return sums.select(
        F.col("day").alias("as_of"),
        *(money(c).alias(c) for c in BALANCES),
        money(total).alias("ar_total"),
        money(expected).alias("expected_collection"),
        share.alias("over_90_share"),
        (share > F.lit(limit)).alias("exceeds_benchmark"),
        F.when(F.col("charged") != 0, money(total) * period_days / money("charged")).alias("days_in_ar"),
    )


def payable_credits(transactions: DataFrame) -> DataFrame:
    """Whom each hospital owes money for overpaid or credited charges.

    Reads current, clean transaction versions.  An insurer's overpayment goes back to the
    insurer, any other to the patient; open charges of the same payee are not set off.
    """
    rows = transactions.filter(F.col("is_current") & ~F.col("is_quarantined"))
    credit = F.coalesce(cents("PaidAmount"), F.lit(0)) - cents("Amount")
    kind = F.regexp_replace(F.lower("AmountType"), r"^\s+|\s+$", "")
    insured = F.coalesce((kind == "insurance") & F.col("PayorID").isNotNull(), F.lit(False))
    owed = rows.select(
        "datasource",
        F.when(insured, F.lit("payor")).otherwise(F.lit("patient")).alias("payee_type"),
        F.when(insured, F.col("PayorID")).otherwise(F.col("PatientID")).alias("payee_id"),
        credit.alias("credit"),
        "PaidDate",
    ).filter(F.col("credit") > 0)
    return owed.groupBy("datasource", "payee_type", "payee_id").agg(
        F.count(F.lit(1)).alias("credit_lines"),
        money(F.sum("credit")).alias("credit_total"),
        F.min("PaidDate").alias("oldest_paid_date"),
    )


def receivables_by_day_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The receivables on every day of two years."""
    return receivables_by_day(gold.fact_from_raw(spark, source_dir))


def payable_credits_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All credits that are owed, per hospital and payee."""
    return payable_credits(silver.load_transactions(read_table(spark, source_dir, "emr_transactions")))
