"""Billing reports over the star schema.

Facts are large and skewed (one provider may bill a tenth of all lines); dimensions
are small.  Reports that group by dimension attributes therefore aggregate the fact
by its foreign key **first**, with partial aggregation before the shuffle, and only
then join the much smaller per-key totals to the dimensions.  Money is summed in
exact cents (see ``medledger.functions.money``), so re-aggregating the per-key
totals is exact, and totals do not depend on partitioning.

Each report is a function of gold DataFrames; the ``(spark, source_dir)`` functions
at the bottom build the gold tables from raw inputs and run one report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.functions.dates import month_label, year_range
from medledger.functions.money import cents, cents_sum, money
from medledger.plans import gold, silver
from medledger.sources.tables import read_table

REPORT_YEAR = 2024


def provider_name() -> Column:
    """``FirstName + ' ' + LastName``; NULL when either is NULL."""
    return F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName"))


def provider_departments(dim_provider: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Provider key with display name and the name of the provider's own department.

    Both dimensions are small; adaptive execution picks the join from their
    measured sizes.
    """
    dept = dim_department.select(F.col("Dept_Id"), F.col("Name").alias("Dept_Name"))
    return dim_provider.join(dept, dim_provider["DeptID"] == dept["Dept_Id"], "left").select(
        F.col("ProviderID"), provider_name().alias("Provider_Name"), F.col("Dept_Name")
    )


def fact_with_provider_department(
    fact: DataFrame, dim_provider: DataFrame, dim_department: DataFrame
) -> DataFrame:
    """Every fact row with its provider's name and department name (NULL if unknown).

    The department comes through the provider's own department, not the fact's.
    The provider/department lookup is small, so adaptive execution can broadcast it.
    """
    lookup = provider_departments(dim_provider, dim_department)
    return fact.join(lookup, fact["FK_ProviderID"] == lookup["ProviderID"], "left").select(
        "TransactionID", "FK_ProviderID", "Provider_Name", "Dept_Name", "ServiceDate",
        "PaidDate", "Amount", "PaidAmount",
    )


def _named_totals(per_provider: DataFrame, dim_provider, dim_department, groups, sums):
    # Per-provider totals have one row per provider, so this join is small on both
    # sides and never skewed; adaptive execution chooses its strategy at run time.
    lookup = provider_departments(dim_provider, dim_department)
    named = per_provider.join(lookup, per_provider["FK_ProviderID"] == lookup["ProviderID"], "left")
    return named.groupBy("Provider_Name", "Dept_Name", *groups).agg(
        *[money(F.sum(s)).alias(s) for s in sums]
    )


def charges_by_provider_department(fact, dim_provider, dim_department) -> DataFrame:
    """Total charges per provider name and department name.

    Names, not keys, are grouped, so namesakes in same-named departments merge and
    facts with no known provider form the (NULL, NULL) group.
    """
    per_provider = fact.groupBy("FK_ProviderID").agg(cents_sum("Amount").alias("Total_Charge_Amt"))
    return _named_totals(per_provider, dim_provider, dim_department, [], ["Total_Charge_Amt"])


def monthly_charges_payments(fact, dim_provider, dim_department, year: int = REPORT_YEAR):
    """Charges and payments per provider, department and service month of one year.

    Payments count in the month of service, whenever they were paid.  Sorted by
    provider name (NULL first), then month.
    """
    per_provider = (
        fact.filter(year_range("ServiceDate", year))
        .groupBy("FK_ProviderID", month_label("ServiceDate").alias("YYYYMM"))
        .agg(
            cents_sum("Amount").alias("Total_Charge_Amt"),
            cents_sum("PaidAmount").alias("Total_Paid_Amt"),
        )
    )
    totals = _named_totals(
        per_provider, dim_provider, dim_department, ["YYYYMM"], ["Total_Charge_Amt", "Total_Paid_Amt"]
    )
    return totals.select(
        "Provider_Name", "Dept_Name", "YYYYMM", "Total_Charge_Amt", "Total_Paid_Amt"
    ).orderBy(F.col("Provider_Name").asc_nulls_first(), F.col("YYYYMM").asc_nulls_first())


def top_providers(fact: DataFrame, k: int = 20) -> DataFrame:
    """Providers whose total charges rank in the top ``k``, ties at the cut all kept.

    Every task passes on only its own top ``k`` (Spark limits the rank before the
    exchange), so the one task that ranks sees few providers.
    """
    totals = (
        fact.filter(F.col("FK_ProviderID").isNotNull())
        .groupBy("FK_ProviderID")
        .agg(cents_sum("Amount").alias("total"), F.count(F.lit(1)).alias("line_count"))
        .filter(F.col("total").isNotNull())
    )
    rank = F.rank().over(Window.orderBy(F.col("total").desc()))
    return totals.withColumn("charge_rank", rank).filter(F.col("charge_rank") <= k).select(
        "FK_ProviderID",
        money("total").alias("total_charges"),
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("charge_rank").cast("int").alias("charge_rank"),
    )


# --- receivables ------------------------------------------------------------------

AS_OF = dt.date(2024, 12, 31)
AGING_BUCKETS = ("0-30", "31-60", "61-90", "91+")
# Expected share of each aging bucket's balance that will be collected.
COLLECTION_RATES = (0.93, 0.85, 0.73, None)


def receivables(fact: DataFrame, as_of: dt.date = AS_OF, keep=()) -> DataFrame:
    """Per fact row serviced by ``as_of``: its open balance (cents) and age in days.

    Paid is ``PaidAmount`` when paid by ``as_of``, else 0 (NULL counts 0); balance is
    ``max(Amount - paid, 0)`` with a NULL amount giving 0.  ``keep`` names further
    columns to carry along.
    """
    day = F.lit(as_of)
    paid = F.when(F.col("PaidDate") <= day, F.coalesce(cents("PaidAmount"), F.lit(0))).otherwise(F.lit(0))
    balance = F.coalesce(F.greatest(cents("Amount") - paid, F.lit(0)), F.lit(0))
    return fact.filter(F.col("ServiceDate") <= day).select(
        balance.cast("decimal(18,2)").alias("balance"),
        F.datediff(day, F.col("ServiceDate")).alias("age"),
        "ServiceDate", "PaidDate", "PaidAmount", "Amount", *keep,
    )


def aging_bucket(age: Column) -> Column:
    return (
        F.when(age <= 30, F.lit(AGING_BUCKETS[0]))
        .when(age <= 60, F.lit(AGING_BUCKETS[1]))
        .when(age <= 90, F.lit(AGING_BUCKETS[2]))
        .otherwise(F.lit(AGING_BUCKETS[3]))
    )


def _per_bucket(value: str, age: str = "age"):
    """One aggregation with a conditional sum per bucket (all four always present)."""
    return [
        F.coalesce(F.sum(F.when(aging_bucket(F.col(age)) == b, F.col(value))), F.lit(0)).alias(
            f"{value}_{i}"
        )
        for i, b in enumerate(AGING_BUCKETS)
    ]


def _bucket_rows(totals: DataFrame, fields: list[str]) -> DataFrame:
    """Unpivot one row of per-bucket totals into one row per bucket."""
    rows = [
        F.struct(F.lit(b).alias("bucket"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, b in enumerate(AGING_BUCKETS)
    ]
    return totals.select(F.inline(F.array(*rows)))


def ar_aging_buckets(fact: DataFrame, as_of: dt.date = AS_OF, rates=COLLECTION_RATES):
    """Open balance by age bucket with the expected collection for each bucket."""
    totals = receivables(fact, as_of).agg(*_per_bucket("balance"))
    rate = F.lit(None).cast("double")
    for b, r in zip(AGING_BUCKETS, rates):
        if r is not None:
            rate = F.when(F.col("bucket") == b, F.lit(r)).otherwise(rate)
    return (
        _bucket_rows(totals, ["balance"])
        .withColumn("collection_rate", rate)
        .select(
            "bucket",
            money("balance").alias("balance"),
            "collection_rate",
            money(F.col("balance") * F.col("collection_rate").cast("decimal(4,2)")).alias(
                "expected_collection"
            ),
        )
    )


def ar_aging_by_payor(transactions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open balance and open lines per payor and age bucket, with each bucket's share
    of the payor's open balance.

    Reads current, clean transaction versions (the lines the fact publishes), which
    still carry the payor; a NULL payor (self-pay) is a group of its own.  Only lines
    with a balance count, and only payor and bucket pairs that hold one appear.  The
    share is a window over the aggregated rows (at most four per payor).
    """
    rows = transactions.filter(F.col("is_current") & ~F.col("is_quarantined"))
    open_lines = receivables(rows, as_of, keep=["PayorID"]).filter(F.col("balance") > 0)
    per_bucket = open_lines.groupBy("PayorID", aging_bucket(F.col("age")).alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("open_line_count"), F.sum("balance").alias("_b")
    )
    payor_total = F.sum("_b").over(Window.partitionBy("PayorID"))
    return per_bucket.select(
        "PayorID", "bucket", "open_line_count", money("_b").alias("balance"),
        (money("_b") / money(payor_total)).alias("payor_share"),
    )


def ar_over_90_share(fact: DataFrame, as_of: dt.date = AS_OF, limit: float = 0.10):
    """Share of the open balance older than 90 days, flagged above ``limit``."""
    ar = receivables(fact, as_of)
    totals = ar.agg(
        F.coalesce(F.sum("balance"), F.lit(0)).alias("ar_total"),
        F.coalesce(F.sum(F.when(F.col("age") > 90, F.col("balance"))), F.lit(0)).alias("ar_over_90"),
    )
    share = F.try_divide(money("ar_over_90"), money("ar_total"))
    share = F.when(F.col("ar_total") != 0, share)
    return totals.select(
        money("ar_total").alias("ar_total"),
        money("ar_over_90").alias("ar_over_90"),
        share.alias("over_90_share"),
        (share > F.lit(limit)).alias("exceeds_benchmark"),
    )


def days_in_ar(fact: DataFrame, as_of: dt.date = AS_OF, period_days: int = 100):
    """Open balance divided by average daily charges over the last ``period_days``."""
    day = F.lit(as_of)
    start = F.date_sub(day, period_days - 1)
    ar = receivables(fact, as_of)
    in_period = (F.col("ServiceDate") >= start) & (F.col("ServiceDate") <= day)
    totals = ar.agg(
        F.coalesce(F.sum("balance"), F.lit(0)).alias("ar_total"),
        F.sum(F.when(in_period, cents("Amount"))).alias("period_charges"),
    )
    avg_daily = money("period_charges") / F.lit(float(period_days))
    return totals.select(
        money("ar_total").alias("ar_total"),
        money("period_charges").alias("period_charges"),
        avg_daily.alias("avg_daily_charges"),
        F.when(avg_daily != 0, money("ar_total") / avg_daily).alias("days_in_ar"),
    )


def observed_collection_by_age(
    fact: DataFrame, mid: dt.date = dt.date(2024, 6, 30), end: dt.date = dt.date(2024, 12, 31)
):
    """How much of each bucket's open balance at ``mid`` was collected by ``end``."""
    ar = receivables(fact, mid)
    paid_later = (
        (F.col("PaidDate") > F.lit(mid)) & (F.col("PaidDate") <= F.lit(end)) & F.col("PaidAmount").isNotNull()
    )
    collected = F.when(paid_later, F.least(F.col("balance"), cents("PaidAmount"))).otherwise(F.lit(0))
    rows = ar.select("balance", "age", F.coalesce(collected, F.lit(0)).alias("collected"))
    totals = rows.agg(*_per_bucket("balance"), *_per_bucket("collected"))
    return _bucket_rows(totals, ["balance", "collected"]).select(
        "bucket",
        money("balance").alias("balance"),
        money("collected").alias("collected"),
        F.when(F.col("balance") != 0, money("collected") / money("balance")).alias("observed_rate"),
    )


# --- jobs over a folder of raw tables --------------------------------------------


def _star(spark: SparkSession, source_dir: str):
    return (
        gold.fact_from_raw(spark, source_dir),
        gold.provider_dim_from_raw(spark, source_dir),
        gold.department_dim_from_raw(spark, source_dir),
    )


def fact_with_provider_department_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_with_provider_department(*_star(spark, source_dir))


def charges_by_provider_department_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges_by_provider_department(*_star(spark, source_dir))


def monthly_charges_payments_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_charges_payments(*_star(spark, source_dir))


def top_providers_by_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_providers(gold.fact_from_raw(spark, source_dir))


def ar_aging_buckets_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar_aging_buckets(gold.fact_from_raw(spark, source_dir))


def ar_aging_by_payor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar_aging_by_payor(silver.load_transactions(read_table(spark, source_dir, "emr_transactions")))


def ar_over_90_share_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar_over_90_share(gold.fact_from_raw(spark, source_dir))


def days_in_ar_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return days_in_ar(gold.fact_from_raw(spark, source_dir))


def observed_collection_by_age_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return observed_collection_by_age(gold.fact_from_raw(spark, source_dir))
