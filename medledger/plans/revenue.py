"""Revenue-cycle analytics: where charges come from and how claims fare.

Rollups that attach a code's attributes aggregate the fact per code first (combined
map-side, so a hot code never lands whole in one task) and then join the small
per-code totals to the code dimension.  Approximate aggregates use mergeable
sketches, which also combine map-side: DataSketches HLL for distinct patients (exact
while a group's sketch is still a coupon list) and Spark's quantile summaries for
charge percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.functions.dates import month_label
from medledger.functions.keys import prefixed_key
from medledger.functions.money import cents, cents_sum, money
from medledger.plans import codesets, gold, silver
from medledger.plans.quality import strip_ws
from medledger.plans.settings import CLAIM_PATH_TAGS, PROVIDER_DEFAULT_PREFIX, PROVIDER_PREFIXES
from medledger.sources.landing import tag_claims
from medledger.sources.tables import read_table

# Claim outcomes, compared after trimming and lower-casing the status text.
DENIED_STATUSES = ("denied", "rejected")
PAID_STATUSES = ("paid", "partially paid")


def charges_by_procedure_category(fact: DataFrame, dim_cpt_code: DataFrame) -> DataFrame:
    """Charges and payments per procedure category; unknown codes form the NULL group.

    A code listed under several categories takes the least one in code-point order.
    """
    per_code = fact.groupBy("ProcedureCode").agg(
        F.count(F.lit(1)).alias("n"), cents_sum("Amount").alias("a"), cents_sum("PaidAmount").alias("p")
    )
    categories = dim_cpt_code.groupBy(strip_ws(F.col("cpt_codes")).alias("ProcedureCode")).agg(
        F.min("procedure_code_category").alias("procedure_code_category")
    )
    return (
        per_code.join(categories, "ProcedureCode", "left")
        .groupBy("procedure_code_category")
        .agg(
            F.sum("n").cast("bigint").alias("line_count"),
            money(F.sum("a")).alias("charged"),
            money(F.sum("p")).alias("paid"),
        )
    )


def charges_by_chapter(fact: DataFrame, chapter_codes: DataFrame) -> DataFrame:
    """Billed charges rolled up to each top-level diagnosis chapter (empty ones too).

    ``chapter_codes`` pairs each chapter with the leaf codes below it (see
    ``codesets.chapter_leaves``); a fact line counts in every chapter listing its code.
    """
    per_code = (
        fact.filter(F.col("ICDCode").isNotNull())
        .groupBy(F.col("ICDCode").alias("icd_code"))
        .agg(F.count(F.lit(1)).alias("n"), cents_sum("Amount").alias("a"))
    )
    return (
        chapter_codes.join(per_code, "icd_code", "left")
        .groupBy("chapter_url", "chapter_code")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("line_count"),
            money(F.coalesce(F.sum("a"), F.lit(0))).alias("charged"),
        )
        .select("chapter_code", "line_count", "charged")
    )


def collection_rate_by_month(fact: DataFrame) -> DataFrame:
    """Charged, paid and their ratio per hospital and service month."""
    totals = fact.groupBy("datasource", month_label("ServiceDate").alias("YYYYMM")).agg(
        cents_sum("Amount").alias("c"), cents_sum("PaidAmount").alias("p")
    )
    return totals.select(
        "datasource", "YYYYMM", money("c").alias("charged"), money("p").alias("paid"),
        F.when(F.col("c") != 0, money("p") / money("c")).alias("collection_rate"),
    )


def payer_mix(transactions: DataFrame) -> DataFrame:
    """Lines and charges per service month and line of business, with month shares.

    The month totals come from a window over the aggregated rows (a handful per
    month), not over the transactions.
    """
    rows = transactions.filter(F.col("is_current") & ~F.col("is_quarantined"))
    per_line = rows.groupBy(month_label("ServiceDate").alias("YYYYMM"), "LineOfBusiness").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"), cents_sum("Amount").alias("t")
    )
    month_total = F.sum("t").over(Window.partitionBy("YYYYMM"))
    return per_line.select(
        "YYYYMM", "LineOfBusiness", "line_count", money("t").alias("total_charges"),
        F.when(month_total != 0, money("t") / money(month_total)).alias("month_share"),
    )


def claim_denials(claims: DataFrame) -> DataFrame:
    """Claims, denials and payments per payor from current, clean claims."""
    status = F.lower(strip_ws(F.col("ClaimStatus")))
    rows = claims.filter(F.col("is_current") & ~F.col("is_quarantined"))
    return rows.groupBy("PayorID").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_count"),
        F.count_if(status.isin(*DENIED_STATUSES)).cast("bigint").alias("denied_count"),
        F.count_if(status.isin(*PAID_STATUSES)).cast("bigint").alias("paid_count"),
    ).withColumn("denial_rate", F.col("denied_count") / F.col("claim_count"))


def submissions(landed_claims: DataFrame, rules=CLAIM_PATH_TAGS) -> DataFrame:
    """Every claim as it was ever sent, copies once.

    Claim history keeps one row per claim and batch.  How payors decide shows only in all
    submissions, those from files that name no known hospital included.
    """
    return silver.shape_claims(tag_claims(landed_claims, rules)).distinct()


def denial_trend(sent: DataFrame) -> DataFrame:
    """Submissions, denied ones and denial rate per payor and claim month.

    The earlier status of a resubmitted claim is a decision the payor really made, so it
    counts.  Quarantined rows are left out; an unreadable claim date forms the NULL month.
    ``previous_denial_rate`` is the payor's rate in the calendar month before, NULL when it
    had no claims then.  That window runs over the aggregated rows (one per payor and
    month), never over the claims.
    """
    status = F.lower(strip_ws(F.col("ClaimStatus")))
    per_month = (
        sent.filter(~F.col("is_quarantined"))
        .groupBy("PayorID", F.trunc("ClaimDate", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("claim_versions"),
            F.count_if(status.isin(*DENIED_STATUSES)).cast("bigint").alias("denied_versions"),
        )
        .withColumn("denial_rate", F.col("denied_versions") / F.col("claim_versions"))
    )
    w = Window.partitionBy("PayorID").orderBy("month")
    follows = F.add_months(F.lag("month").over(w), 1) == F.col("month")
    return per_month.select(
        "PayorID", month_label("month").alias("YYYYMM"), "claim_versions", "denied_versions", "denial_rate",
        F.when(follows, F.lag("denial_rate").over(w)).alias("previous_denial_rate"),
    )


def first_pass_resolution(sent: DataFrame) -> DataFrame:
    """Per payor, how many claims were paid on their first submission.

    A claim's first submission is the one modified earliest (no date: earlier still); the
    claim counts under that submission's payor and is left out when it was quarantined.
    ``first_pass_paid_count`` counts first submissions paid or partially paid,
    ``first_pass_denied_count`` those denied or rejected, and ``resubmitted_count`` claims
    sent more than once.  The first submission is a ``min`` over a struct led by the date,
    combined map-side, so a claim resubmitted many times never gathers in one task.
    """
    status = F.lower(strip_ws(F.col("ClaimStatus")))
    first = F.min(F.struct("SRC_ModifiedDate", "is_quarantined", "PayorID", status.alias("status")))
    per_claim = (
        sent.filter(F.col("SRC_ClaimID").isNotNull())
        .groupBy("SRC_ClaimID", "datasource")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("_times"))
        .filter(~F.col("_f.is_quarantined"))
    )
    first_status = F.col("_f.status")
    return (
        per_claim.groupBy(F.col("_f.PayorID").alias("PayorID"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("claim_count"),
            F.count_if(first_status.isin(*PAID_STATUSES)).cast("bigint").alias("first_pass_paid_count"),
            F.count_if(first_status.isin(*DENIED_STATUSES)).cast("bigint").alias("first_pass_denied_count"),
            F.count_if(F.col("_times") > 1).cast("bigint").alias("resubmitted_count"),
        )
        .withColumn("first_pass_rate", F.col("first_pass_paid_count") / F.col("claim_count"))
    )


# A charge entered more than this many days after the service counts as late.
LATE_CHARGE_DAYS = 3


def charge_entry_lag(transactions: DataFrame, late_days: int = LATE_CHARGE_DAYS) -> DataFrame:
    """Days from service to the charge's entry in the source system, per hospital and
    service month, from current, clean transaction versions.

    Slow charge entry delays every claim behind it.  Lines missing either date are
    left out; ``late_count`` counts lines entered more than ``late_days`` days after
    the service.
    """
    rows = transactions.filter(
        F.col("is_current") & ~F.col("is_quarantined")
        & F.col("ServiceDate").isNotNull() & F.col("SRC_InsertDate").isNotNull()
    )
    lag = F.datediff(F.col("SRC_InsertDate"), F.col("ServiceDate"))
    return rows.groupBy("datasource", month_label("ServiceDate").alias("YYYYMM")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.avg(lag).cast("double").alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag > late_days).cast("bigint").alias("late_count"),
    )


def submission_lag(claims: DataFrame) -> DataFrame:
    """Days from service to claim per hospital tag and service month."""
    rows = claims.filter(F.col("is_current") & ~F.col("is_quarantined") & F.col("ClaimDate").isNotNull())
    lag = F.datediff(F.col("ClaimDate"), F.col("ServiceDate"))
    return rows.groupBy("datasource", month_label("ServiceDate").alias("YYYYMM")).agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_count"),
        F.avg(lag).cast("double").alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def encounters_by_provider(encounters: DataFrame) -> DataFrame:
    """Visits and distinct patients per qualified provider, month and encounter type."""
    rows = encounters.filter(F.col("is_current") & ~F.col("is_quarantined"))
    key = prefixed_key("ProviderID", "datasource", PROVIDER_PREFIXES, PROVIDER_DEFAULT_PREFIX)
    return rows.groupBy(
        key.alias("provider_key"), month_label("EncounterDate").alias("YYYYMM"), "EncounterType"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("encounter_count"),
        F.countDistinct("PatientID").cast("bigint").alias("patient_count"),
    )


# Sketch size for distinct patients: 2^14 registers, about 0.8% relative error.
HLL_LG_K = 14


def approx_distinct_patients(fact: DataFrame) -> DataFrame:
    """Estimated distinct patients and exact line counts per hospital and month."""
    return fact.groupBy("datasource", month_label("ServiceDate").alias("YYYYMM")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("FK_PatientID", HLL_LG_K)).cast("double").alias("est_patients"),
    )


# Quantile summary accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_charge_percentiles(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile charge per department."""
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        fact.filter(F.col("Amount").isNotNull())
        .groupBy("FK_DeptID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            "FK_DeptID", "n",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def sample_per_group(df: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """``min(k, n)`` distinct rows per group, uniformly at random and repeatable.

    Each row gets a seeded hash of its own values as its random draw, so the sample
    does not depend on partitioning.  Spark plans the ``row_number() <= k`` filter
    with a partial per-group limit before the shuffle, so even a group holding a
    third of all rows sends only ``k`` rows per map task to the reducer.
    """
    cols = df.columns
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    w = Window.partitionBy(group).orderBy("_draw", *cols)
    return (
        df.withColumn("_draw", draw)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= k)
        .drop("_draw", "_rank")
    )


SAMPLE_SIZE = 3
SAMPLE_SEED = 20250701


def sampled_claims(claims: DataFrame, k: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    # Whole silver rows are distinct; claims without an id may agree in the few columns returned.
    rows = claims.filter(F.col("is_current") & ~F.col("is_quarantined"))
    return sample_per_group(rows, "PayorID", k, seed).select("PayorID", "ClaimID", "ClaimStatus", "ClaimAmount")


# --- jobs over a folder of raw tables --------------------------------------------


def charges_by_procedure_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return charges_by_procedure_category(gold.fact_from_raw(spark, source_dir), gold.cpt_dim_from_raw(spark, source_dir))


def charges_by_diagnosis_chapter(spark: SparkSession, source_dir: str) -> DataFrame:
    chapters = codesets.chapter_leaves(read_table(spark, source_dir, "code_nodes"))
    return charges_by_chapter(gold.fact_from_raw(spark, source_dir), chapters)


def collection_rate_by_service_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return collection_rate_by_month(gold.fact_from_raw(spark, source_dir))


def payer_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return payer_mix(silver.load_transactions(read_table(spark, source_dir, "emr_transactions")))


def claim_denials_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    return claim_denials(silver.load_claims(read_table(spark, source_dir, "claims_landing")))


def denial_rate_trend_by_payor_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return denial_trend(submissions(read_table(spark, source_dir, "claims_landing")))


def first_pass_resolution_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_pass_resolution(submissions(read_table(spark, source_dir, "claims_landing")))


def charge_entry_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return charge_entry_lag(silver.load_transactions(read_table(spark, source_dir, "emr_transactions")))


def claim_submission_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return submission_lag(silver.load_claims(read_table(spark, source_dir, "claims_landing")))


def encounters_by_provider_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounters_by_provider(silver.load_encounters(read_table(spark, source_dir, "emr_encounters")))


def approx_distinct_patients_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_patients(gold.fact_from_raw(spark, source_dir))


def approx_charge_percentiles_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_charge_percentiles(gold.fact_from_raw(spark, source_dir))


def sampled_claims_for_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampled_claims(silver.load_claims(read_table(spark, source_dir, "claims_landing")))
