"""Data-quality and reconciliation reports.

They watch what the pipeline cannot fix: incomplete source rows, references the
dimensions do not know, repeated raw rows, claims that disagree with billing, and
payments that look wrong.  Large-to-small lookups aggregate the large side by its
key first, so a hot key is combined map-side and the join sees one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import month_label
from medledger.functions.money import cents, money
from medledger.plans import gold, silver
from medledger.plans.settings import CLAIM_TAG_SOURCES
from medledger.sources.tables import read_table

RAW_RECORD_TABLES = (
    "emr_transactions", "emr_encounters", "emr_patients", "emr_providers", "emr_departments",
)


def strip_ws(c: Column) -> Column:
    """Text without leading or trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def quarantine_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and quarantined rows per silver table and hospital."""
    parts = [
        df.groupBy("datasource")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("is_quarantined")).alias("quarantined_count"))
        .select(
            F.lit(name).alias("table_name"),
            F.col("datasource").cast("string").alias("datasource"),
            F.col("row_count").cast("bigint"),
            F.col("quarantined_count").cast("bigint"),
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def orphan_references(fact, dim_patient, dim_provider, dim_department) -> DataFrame:
    """Fact rows per hospital whose patient, provider or department key is unknown.

    For each reference the fact is first counted per (hospital, key), then the much
    smaller key counts are matched to the dimension's distinct keys.
    """
    refs = [
        ("patient", "FK_PatientID", dim_patient, "patient_key"),
        ("provider", "FK_ProviderID", dim_provider, "ProviderID"),
        ("department", "FK_DeptID", dim_department, "Dept_Id"),
    ]
    parts = []
    for name, fk, dim, pk in refs:
        per_key = fact.groupBy("datasource", F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("n"))
        known = dim.select(F.col(pk).alias("_fk")).filter(F.col("_fk").isNotNull()).distinct().withColumn("_known", F.lit(True))
        matched = per_key.join(known, "_fk", "left")
        parts.append(
            matched.groupBy("datasource").agg(
                F.sum("n").cast("bigint").alias("fact_count"),
                F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_count"),
            ).select("datasource", F.lit(name).alias("reference"), "fact_count", "orphan_count")
        )
    return _union(parts)


def unknown_procedure_codes(fact: DataFrame, dim_cpt_code: DataFrame) -> DataFrame:
    """Billed procedure codes the procedure dimension does not know (codes trimmed)."""
    per_code = (
        fact.filter(F.col("ProcedureCode").isNotNull())
        .groupBy("ProcedureCode")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(cents("Amount")).alias("total"))
    )
    known = dim_cpt_code.select(strip_ws(F.col("cpt_codes")).alias("ProcedureCode")).distinct()
    return per_code.join(known, "ProcedureCode", "left_anti").select(
        "ProcedureCode", F.col("line_count").cast("bigint"), money("total").alias("total_charges")
    )


def unknown_diagnosis_codes(fact: DataFrame, dim_icd_code: DataFrame) -> DataFrame:
    """Billed diagnosis codes the diagnosis dimension does not know (exact match)."""
    per_code = (
        fact.filter(F.col("ICDCode").isNotNull())
        .groupBy("ICDCode")
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    )
    known = dim_icd_code.select(F.col("icd_code").alias("ICDCode")).distinct()
    return per_code.join(known, "ICDCode", "left_anti")


def registry_match(dim_provider: DataFrame, dim_npi: DataFrame) -> DataFrame:
    """Providers per hospital, those with a registry number, and those the registry knows."""
    known = dim_npi.select(F.col("npi_id").alias("_npi")).distinct().withColumn("_known", F.lit(True))
    providers = dim_provider.withColumn("_npi", F.col("NPI").cast("string"))
    return (
        providers.join(known, "_npi", "left")
        .groupBy("datasource")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("provider_count"),
            F.count("NPI").cast("bigint").alias("with_npi"),
            F.count_if(F.col("_known").isNotNull()).cast("bigint").alias("matched_count"),
        )
    )


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw table and hospital."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.groupBy("datasource")
            .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_count"))
            .select(
                F.lit(name).alias("table_name"), "datasource", "row_count", "distinct_count",
                (F.col("row_count") - F.col("distinct_count")).alias("repeated_count"),
            )
        )
    return _union(parts)


def claim_reconciliation(claims: DataFrame, transactions: DataFrame, tag_sources=CLAIM_TAG_SOURCES) -> DataFrame:
    """Current clean claims matched to current clean transactions, per claim hospital.

    A claim matches the transaction with its raw transaction id in the paired
    hospital.  A matched claim mismatches when its amount is unreadable or differs
    from the billed amount by more than half a cent.
    """
    pair = F.lit(None).cast("string")
    for tag, source in reversed(list(tag_sources.items())):
        pair = F.when(F.col("datasource") == tag, F.lit(source)).otherwise(pair)
    c = (
        claims.filter(F.col("is_current") & ~F.col("is_quarantined"))
        .select(
            "datasource",
            F.col("TransactionID").alias("_tx"),
            pair.alias("_src"),
            strip_ws(F.col("ClaimAmount")).try_cast("decimal(18,2)").alias("_amount"),
        )
    )
    t = (
        transactions.filter(F.col("is_current") & ~F.col("is_quarantined"))
        .select(F.col("SRC_TransactionID").alias("_tx"), F.col("datasource").alias("_src"), "Amount")
        .dropDuplicates(["_tx", "_src"])
        .withColumn("_matched", F.lit(True))
    )
    joined = c.join(t, ["_tx", "_src"], "left")
    differs = F.col("_amount").isNull() | (F.abs(F.col("_amount").cast("double") - F.col("Amount")) > 0.005)
    return joined.groupBy("datasource").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_count"),
        F.count_if(F.col("_matched").isNotNull()).cast("bigint").alias("matched_count"),
        F.count_if(F.col("_matched").isNotNull() & F.coalesce(differs, F.lit(False))).cast("bigint").alias(
            "amount_mismatch_count"
        ),
    )


ANOMALIES = ("overpaid", "paid_before_service", "non_positive_charge")


def payment_anomalies(fact: DataFrame) -> DataFrame:
    """Per hospital and anomaly, suspicious fact rows and their charges (zeros kept)."""
    tests = {
        "overpaid": F.col("PaidAmount") > F.col("Amount"),
        "paid_before_service": F.col("PaidDate") < F.col("ServiceDate"),
        "non_positive_charge": F.col("Amount") <= 0,
    }
    aggs = []
    for i, name in enumerate(ANOMALIES):
        hit = F.coalesce(tests[name], F.lit(False))
        aggs += [
            F.count_if(hit).alias(f"n_{i}"),
            F.coalesce(F.sum(F.when(hit, cents("Amount"))), F.lit(0)).alias(f"a_{i}"),
        ]
    per_source = fact.groupBy("datasource").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("anomaly"),
                F.col(f"n_{i}").cast("bigint").alias("row_count"),
                money(f"a_{i}").alias("amount_total"),
            )
            for i, name in enumerate(ANOMALIES)
        ]
    )
    return per_source.select("datasource", F.inline(rows))


def unbilled(encounters: DataFrame, transactions: DataFrame) -> DataFrame:
    """Current clean encounters per hospital and month, and those with no billing line."""
    enc = encounters.filter(F.col("is_current") & ~F.col("is_quarantined"))
    billed = (
        transactions.filter(F.col("is_current") & ~F.col("is_quarantined"))
        .select("datasource", F.col("EncounterID").alias("SRC_EncounterID"))
        .filter(F.col("SRC_EncounterID").isNotNull())
        .distinct()
        .withColumn("_billed", F.lit(True))
    )
    return (
        enc.join(billed, ["datasource", "SRC_EncounterID"], "left")
        .groupBy("datasource", month_label("EncounterDate").alias("YYYYMM"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("encounter_count"),
            F.count_if(F.col("_billed").isNull()).cast("bigint").alias("unbilled_count"),
        )
    )


# --- jobs over a folder of raw tables --------------------------------------------


def _raw(spark, source_dir, name):
    return read_table(spark, source_dir, name)


def silver_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every silver table as a lazy first load, keyed by its report name."""
    return {
        "transactions": silver.load_transactions(_raw(spark, source_dir, "emr_transactions")),
        "encounters": silver.load_encounters(_raw(spark, source_dir, "emr_encounters")),
        "claims": silver.load_claims(_raw(spark, source_dir, "claims_landing")),
        "patients": silver.load_patients(_raw(spark, source_dir, "emr_patients")),
        "providers": silver.providers(_raw(spark, source_dir, "emr_providers")),
        "departments": silver.departments(_raw(spark, source_dir, "emr_departments")),
        "procedure_codes": silver.load_procedure_codes(_raw(spark, source_dir, "cpt_landing")).withColumn(
            "datasource", F.lit(None).cast("string")
        ),
    }


def quarantine_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_summary(silver_tables(spark, source_dir))


def orphan_fact_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_references(
        gold.fact_from_raw(spark, source_dir),
        gold.patient_dim_from_raw(spark, source_dir),
        gold.provider_dim_from_raw(spark, source_dir),
        gold.department_dim_from_raw(spark, source_dir),
    )


def unknown_procedure_codes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return unknown_procedure_codes(gold.fact_from_raw(spark, source_dir), gold.cpt_dim_from_raw(spark, source_dir))


def unknown_diagnosis_codes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return unknown_diagnosis_codes(gold.fact_from_raw(spark, source_dir), gold.icd_dim_from_raw(spark, source_dir))


def provider_registry_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_match(gold.provider_dim_from_raw(spark, source_dir), gold.npi_dim_from_raw(spark, source_dir))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_rows({name: _raw(spark, source_dir, name) for name in RAW_RECORD_TABLES})


def claim_transaction_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return claim_reconciliation(
        silver.load_claims(_raw(spark, source_dir, "claims_landing")),
        silver.load_transactions(_raw(spark, source_dir, "emr_transactions")),
    )


def payment_anomalies_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_anomalies(gold.fact_from_raw(spark, source_dir))


def unbilled_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return unbilled(
        silver.load_encounters(_raw(spark, source_dir, "emr_encounters")),
        silver.load_transactions(_raw(spark, source_dir, "emr_transactions")),
    )
