"""Gold layer: the billing star schema.

The fact and dimensions publish current, unquarantined silver rows.  Every gold
table is replaced on each load, never appended to, so loading twice from the same
silver leaves the same tables and report totals cannot double.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import ts_literal
from medledger.functions.keys import prefixed_key, qualified_key
from medledger.plans import codesets, silver
from medledger.plans.settings import PROVIDER_DEFAULT_PREFIX, PROVIDER_PREFIXES, RUN_TS
from medledger.sources.sinks import replace_table
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import read_table


def _publishable(df: DataFrame, current: str | None = "is_current") -> DataFrame:
    cond = ~F.col("is_quarantined")
    if current is not None:
        cond = F.col(current) & cond
    return df.filter(cond)


def fact_transactions(silver_transactions: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The billing fact: current, clean transactions with hospital-qualified keys."""
    rows = _publishable(silver_transactions)
    return rows.select(
        "TransactionID",
        "SRC_TransactionID",
        "EncounterID",
        qualified_key("PatientID", "datasource").alias("FK_PatientID"),
        prefixed_key("ProviderID", "datasource", PROVIDER_PREFIXES, PROVIDER_DEFAULT_PREFIX).alias(
            "FK_ProviderID"
        ),
        qualified_key("DeptID", "datasource").alias("FK_DeptID"),
        "ICDCode",
        F.col("ProcedureCode").cast("string").alias("ProcedureCode"),
        "VisitType",
        "ServiceDate",
        "PaidDate",
        "Amount",
        "PaidAmount",
        "AmountType",
        "ClaimID",
        "datasource",
        ts_literal(run_ts).alias("refreshed_at"),
    )


def dim_patient(silver_patients: DataFrame) -> DataFrame:
    return _publishable(silver_patients).select(
        "patient_key", "src_patientid", "firstname", "lastname", "middlename", "ssn",
        "phonenumber", "gender", "dob", "address", "datasource",
    )


def dim_provider(silver_providers: DataFrame) -> DataFrame:
    """Clean providers; their department id is qualified to match the department key."""
    return _publishable(silver_providers, current=None).select(
        "ProviderID", "FirstName", "LastName",
        qualified_key("DeptID", "datasource").alias("DeptID"),
        "NPI", "datasource",
    )


def dim_department(silver_departments: DataFrame) -> DataFrame:
    return (
        _publishable(silver_departments, current=None)
        .select("Dept_Id", "SRC_Dept_Id", "Name", "datasource")
        .distinct()
    )


def dim_cpt_code(silver_codes: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return _publishable(silver_codes).select(
        "cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status",
        ts_literal(run_ts).alias("refreshed_at"),
    )


def dim_npi(silver_registry: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return silver_registry.filter(F.col("is_current_flag")).select(
        *codesets.REGISTRY_COLUMNS, ts_literal(run_ts).alias("refreshed_at")
    )


def dim_icd_code(silver_codes: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Every diagnosis code; a false current flag only means the text was revised."""
    return silver_codes.select(
        "icd_code", "icd_code_type", "code_description", ts_literal(run_ts).alias("refreshed_at")
    )


# --- star schema from raw tables --------------------------------------------------


STAR_TABLES = (
    "fact_transactions", "dim_patient", "dim_provider", "dim_department", "dim_cpt_code",
    "dim_npi", "dim_icd_code",
)


@dataclass
class Star:
    """The gold tables, as DataFrames (lazy plans or scans of written tables)."""

    fact_transactions: DataFrame
    dim_patient: DataFrame
    dim_provider: DataFrame
    dim_department: DataFrame
    dim_cpt_code: DataFrame
    dim_npi: DataFrame
    dim_icd_code: DataFrame


def fact_from_raw(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """The fact as a lazy plan over the raw transaction rows (first history load)."""
    return fact_transactions(
        silver.load_transactions(read_table(spark, source_dir, "emr_transactions"), run_ts), run_ts
    )


def provider_dim_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_provider(silver.providers(read_table(spark, source_dir, "emr_providers")))


def department_dim_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_department(silver.departments(read_table(spark, source_dir, "emr_departments")))


def patient_dim_from_raw(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    return dim_patient(silver.load_patients(read_table(spark, source_dir, "emr_patients"), run_ts))


def cpt_dim_from_raw(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    codes = silver.load_procedure_codes(read_table(spark, source_dir, "cpt_landing"), run_ts)
    return dim_cpt_code(codes, run_ts)


def npi_dim_from_raw(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    history = codesets.registry_history(
        read_table(spark, source_dir, "registry_responses"),
        codesets.REGISTRY_FIRST_RUN,
        codesets.REGISTRY_SECOND_RUN,
    )
    return dim_npi(history, run_ts)


def icd_dim_from_raw(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    codes = codesets.diagnosis_codes(
        read_table(spark, source_dir, "code_nodes"),
        codesets.DIAGNOSIS_FIRST_RUN,
        codesets.DIAGNOSIS_SECOND_RUN,
    )
    return dim_icd_code(codes, run_ts)


def _publish(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    return replace_table(rows, f"{new_work_dir(spark, 'gold')}/{name}")


def gold_fact_transactions(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    return _publish(spark, fact_from_raw(spark, source_dir, run_ts), "fact_transactions")


def gold_dim_patient(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    return _publish(spark, patient_dim_from_raw(spark, source_dir, run_ts), "dim_patient")


def gold_dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, provider_dim_from_raw(spark, source_dir), "dim_provider")


def gold_dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, department_dim_from_raw(spark, source_dir), "dim_department")


def gold_dim_cpt_code(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    return _publish(spark, cpt_dim_from_raw(spark, source_dir, run_ts), "dim_cpt_code")


def gold_dim_npi(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    return _publish(spark, npi_dim_from_raw(spark, source_dir, run_ts), "dim_npi")


def gold_dim_icd_code(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    return _publish(spark, icd_dim_from_raw(spark, source_dir, run_ts), "dim_icd_code")


def gold_reload_twice(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Load fact, provider and department gold twice into the same tables.

    Each load replaces its table, so the second load leaves exactly the first load's
    rows; the fact table is returned.
    """
    root = new_work_dir(spark, "gold")
    silver_root = new_work_dir(spark, "silver")
    tx = replace_table(
        silver.load_transactions(read_table(spark, source_dir, "emr_transactions"), run_ts),
        f"{silver_root}/transactions",
    )
    prov = replace_table(
        silver.providers(read_table(spark, source_dir, "emr_providers")), f"{silver_root}/providers"
    )
    dept = replace_table(
        silver.departments(read_table(spark, source_dir, "emr_departments")),
        f"{silver_root}/departments",
    )
    for _ in range(2):
        replace_table(fact_transactions(tx, run_ts), f"{root}/fact_transactions")
        replace_table(dim_provider(prov), f"{root}/dim_provider")
        replace_table(dim_department(dept), f"{root}/dim_department")
    return spark.read.parquet(f"{root}/fact_transactions")


# Table writes submitted at once; each is an independent Spark job, and the small
# dimension jobs would otherwise leave most executors idle.
PARALLEL_WRITES = 4


def write_all(folder: str, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Build and write each table below ``folder`` concurrently; returns the written tables.

    Some tables take Spark jobs just to plan, so each is built in its own thread, too.
    """
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {
            name: pool.submit(lambda rows, path: replace_table(rows(), path), rows, f"{folder}/{name}")
            for name, rows in tables.items()
        }
        return {name: f.result() for name, f in futures.items()}


def build_star(spark: SparkSession, source_dir: str, root: str, run_ts=RUN_TS) -> Star:
    """Write every silver table under ``root/silver``, then every gold table.

    Silver is written first and gold reads the written silver, so a failure stops the
    run before any gold table is replaced.  Tables within a layer do not depend on
    each other and are written concurrently.
    """

    def raw(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    sv = write_all(f"{root}/silver", {
        "npi_extract": lambda: codesets.registry_history(
            raw("registry_responses"), codesets.REGISTRY_FIRST_RUN, codesets.REGISTRY_SECOND_RUN
        ),
        "icd_codes": lambda: codesets.diagnosis_codes(
            raw("code_nodes"), codesets.DIAGNOSIS_FIRST_RUN, codesets.DIAGNOSIS_SECOND_RUN
        ),
        "transactions": lambda: silver.load_transactions(raw("emr_transactions"), run_ts),
        "encounters": lambda: silver.load_encounters(raw("emr_encounters"), run_ts),
        "claims": lambda: silver.load_claims(raw("claims_landing"), run_ts),
        "patients": lambda: silver.load_patients(raw("emr_patients"), run_ts),
        "providers": lambda: silver.providers(raw("emr_providers")),
        "departments": lambda: silver.departments(raw("emr_departments")),
        "procedure_codes": lambda: silver.load_procedure_codes(raw("cpt_landing"), run_ts),
    })
    return Star(**write_all(f"{root}/gold", {
        "fact_transactions": lambda: fact_transactions(sv["transactions"], run_ts),
        "dim_patient": lambda: dim_patient(sv["patients"]),
        "dim_provider": lambda: dim_provider(sv["providers"]),
        "dim_department": lambda: dim_department(sv["departments"]),
        "dim_cpt_code": lambda: dim_cpt_code(sv["procedure_codes"], run_ts),
        "dim_npi": lambda: dim_npi(sv["npi_extract"], run_ts),
        "dim_icd_code": lambda: dim_icd_code(sv["icd_codes"], run_ts),
    }))


def star_schema_build(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Build silver and gold from all raw inputs and report published row counts."""
    star = build_star(spark, source_dir, new_work_dir(spark, "star"), run_ts)
    counts = [
        getattr(star, name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("bigint").alias("row_count")
        )
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
