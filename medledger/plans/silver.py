"""Silver layer: conformed, quality-flagged tables.

Both hospitals' extracts are stacked by column name, raw ids are qualified with the
hospital tag, raw ids and dates are kept as ``SRC_*`` columns, and incomplete rows are
flagged rather than dropped (``is_quarantined``).  Record tables keep type-2 history;
providers and departments are full snapshots, replaced on every load.

Each entity has a ``shape_*`` function (bronze rows to silver columns) and a
``HistorySpec``; ``load_*`` functions run a first load into an empty table, and the
``silver_*`` jobs read the raw tables, load, and write the silver table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import iso_date
from medledger.functions.keys import qualified_key
from medledger.functions.quality import any_null
from medledger.operators.history import HistorySpec, first_load
from medledger.operators.union import union_sources
from medledger.plans.settings import CLAIM_PATH_TAGS, PATIENT_MODIFIED_COLUMN, RUN_TS
from medledger.sources.landing import normalize_headers, tag_claims
from medledger.sources.sinks import replace_table
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import read_table

# --- transactions -----------------------------------------------------------------

TRANSACTIONS = HistorySpec(
    key="TransactionID",
    columns=(
        "TransactionID", "SRC_TransactionID", "EncounterID", "PatientID", "ProviderID",
        "DeptID", "VisitDate", "ServiceDate", "PaidDate", "VisitType", "Amount",
        "AmountType", "PaidAmount", "ClaimID", "PayorID", "ProcedureCode", "ICDCode",
        "LineOfBusiness", "MedicaidID", "MedicareID", "SRC_InsertDate",
        "SRC_ModifiedDate", "datasource", "is_quarantined",
    ),
    order_by="SRC_ModifiedDate",
)


def shape_transactions(bronze, also: tuple[str, ...] = ()) -> DataFrame:
    """Silver transaction columns from the hospitals' bronze transaction rows, and columns in ``also``."""
    df = union_sources(bronze)
    return df.select(
        qualified_key("TransactionID", "datasource").alias("TransactionID"),
        F.col("TransactionID").alias("SRC_TransactionID"),
        "EncounterID", "PatientID", "ProviderID", "DeptID", "VisitDate", "ServiceDate",
        "PaidDate", "VisitType", "Amount", "AmountType", "PaidAmount", "ClaimID",
        "PayorID", "ProcedureCode", "ICDCode", "LineOfBusiness", "MedicaidID",
        "MedicareID",
        F.col("InsertDate").alias("SRC_InsertDate"),
        F.col("ModifiedDate").alias("SRC_ModifiedDate"),
        "datasource",
        any_null(["EncounterID", "PatientID", "TransactionID", "VisitDate"]).alias("is_quarantined"),
        *also,
    )


# --- encounters -------------------------------------------------------------------

ENCOUNTERS = HistorySpec(
    key="EncounterID",
    columns=(
        "EncounterID", "SRC_EncounterID", "PatientID", "EncounterDate", "EncounterType",
        "ProviderID", "DepartmentID", "ProcedureCode", "SRC_InsertedDate",
        "SRC_ModifiedDate", "datasource", "is_quarantined",
    ),
    order_by="SRC_ModifiedDate",
)


def shape_encounters(bronze, also: tuple[str, ...] = ()) -> DataFrame:
    df = union_sources(bronze)
    return df.select(
        qualified_key("EncounterID", "datasource").alias("EncounterID"),
        F.col("EncounterID").alias("SRC_EncounterID"),
        "PatientID", "EncounterDate", "EncounterType", "ProviderID", "DepartmentID",
        "ProcedureCode",
        F.col("InsertedDate").alias("SRC_InsertedDate"),
        F.col("ModifiedDate").alias("SRC_ModifiedDate"),
        "datasource",
        any_null(["EncounterID", "PatientID"]).alias("is_quarantined"),
        *also,
    )


# --- claims -----------------------------------------------------------------------

CLAIMS = HistorySpec(
    key="ClaimID",
    columns=(
        "ClaimID", "SRC_ClaimID", "TransactionID", "PatientID", "EncounterID",
        "ProviderID", "DeptID", "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount",
        "PaidAmount", "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay",
        "SRC_InsertDate", "SRC_ModifiedDate", "datasource", "is_quarantined",
    ),
    order_by="SRC_ModifiedDate",
)


def shape_claims(bronze_claims: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Silver claim columns from bronze claims (all text, tagged with ``datasource``).

    Dates are parsed before the completeness test, so an unreadable service date
    quarantines the claim.  Money stays text, as the insurer sent it.
    """
    service = iso_date("ServiceDate")
    return bronze_claims.select(
        qualified_key("ClaimID", "datasource").alias("ClaimID"),
        F.col("ClaimID").alias("SRC_ClaimID"),
        "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID",
        service.alias("ServiceDate"),
        iso_date("ClaimDate").alias("ClaimDate"),
        "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType",
        "Deductible", "Coinsurance", "Copay",
        iso_date("InsertDate").alias("SRC_InsertDate"),
        iso_date("ModifiedDate").alias("SRC_ModifiedDate"),
        "datasource",
        any_null([F.col("ClaimID"), F.col("TransactionID"), F.col("PatientID"), service]).alias(
            "is_quarantined"
        ),
        *also,
    )


# --- patients ---------------------------------------------------------------------

PATIENTS = HistorySpec(
    key="patient_key",
    columns=(
        "patient_key", "src_patientid", "firstname", "lastname", "middlename", "ssn",
        "phonenumber", "gender", "dob", "address", "datasource", "src_modifieddate",
        "is_quarantined",
    ),
    order_by="src_modifieddate",
    inserted="inserted_date",
    modified="modified_date",
)


def patient_modified(modified_columns=PATIENT_MODIFIED_COLUMN):
    """Each hospital stamps patient changes in its own column; pick the right one."""
    out = F.lit(None).cast("date")
    for source, column in reversed(list(modified_columns.items())):
        out = F.when(F.col("datasource") == source, F.col(column)).otherwise(out)
    return out


def shape_patients(bronze, modified_columns=PATIENT_MODIFIED_COLUMN, also: tuple[str, ...] = ()) -> DataFrame:
    """One patient model over the hospitals' differing layouts."""
    df = union_sources(bronze)
    return df.select(
        qualified_key("PatientID", "datasource").alias("patient_key"),
        F.col("PatientID").alias("src_patientid"),
        F.col("FirstName").alias("firstname"),
        F.col("LastName").alias("lastname"),
        F.col("MiddleName").alias("middlename"),
        F.col("SSN").alias("ssn"),
        F.col("PhoneNumber").alias("phonenumber"),
        F.col("Gender").alias("gender"),
        F.col("DOB").alias("dob"),
        F.col("Address").alias("address"),
        "datasource",
        patient_modified(modified_columns).alias("src_modifieddate"),
        F.col("PatientID").isNull().alias("is_quarantined"),
        *also,
    )


# --- procedure codes --------------------------------------------------------------

PROCEDURE_CODES = HistorySpec(
    key="cpt_codes",
    columns=(
        "cpt_codes", "procedure_code_category", "procedure_code_descriptions",
        "code_status", "is_quarantined",
    ),
)


def shape_procedure_codes(bronze_codes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    df = normalize_headers(bronze_codes)
    return df.select(
        "cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status",
        any_null(["cpt_codes", "procedure_code_descriptions"]).alias("is_quarantined"),
        *also,
    )


# --- snapshots --------------------------------------------------------------------


def providers(bronze) -> DataFrame:
    """Provider snapshot: distinct rows, registry number as a 64-bit integer.

    Provider ids already carry their hospital prefix and are not qualified again.
    """
    df = union_sources(bronze)
    return (
        df.select(
            "ProviderID", "FirstName", "LastName", "Specialization", "DeptID",
            F.col("NPI").cast("bigint").alias("NPI"), "datasource",
        )
        .distinct()
        .withColumn("is_quarantined", any_null(["ProviderID", "DeptID"]))
    )


def departments(bronze) -> DataFrame:
    """Department snapshot with hospital-qualified ids; repeats are kept."""
    df = union_sources(bronze)
    return df.select(
        qualified_key("DeptID", "datasource").alias("Dept_Id"),
        F.col("DeptID").alias("SRC_Dept_Id"),
        "Name",
        "datasource",
        any_null(["DeptID", "Name"]).alias("is_quarantined"),
    )


# --- first loads ------------------------------------------------------------------


def load_transactions(bronze, run_ts=RUN_TS) -> DataFrame:
    return first_load(shape_transactions(bronze), TRANSACTIONS, run_ts)


def load_encounters(bronze, run_ts=RUN_TS) -> DataFrame:
    return first_load(shape_encounters(bronze), ENCOUNTERS, run_ts)


def load_claims(landed_claims: DataFrame, run_ts=RUN_TS, rules=CLAIM_PATH_TAGS) -> DataFrame:
    return first_load(shape_claims(tag_claims(landed_claims, rules)), CLAIMS, run_ts)


def load_patients(bronze, run_ts=RUN_TS) -> DataFrame:
    return first_load(shape_patients(bronze), PATIENTS, run_ts)


def load_procedure_codes(bronze_codes: DataFrame, run_ts=RUN_TS) -> DataFrame:
    return first_load(shape_procedure_codes(bronze_codes), PROCEDURE_CODES, run_ts)


# --- jobs over a folder of raw tables --------------------------------------------


def _write(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    return replace_table(rows, f"{new_work_dir(spark, 'silver')}/{name}")


def silver_transactions(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """First load of transaction history from both hospitals' transaction rows."""
    rows = load_transactions(read_table(spark, source_dir, "emr_transactions"), run_ts)
    return _write(spark, rows, "transactions")


def silver_encounters(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    rows = load_encounters(read_table(spark, source_dir, "emr_encounters"), run_ts)
    return _write(spark, rows, "encounters")


def silver_claims(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    rows = load_claims(read_table(spark, source_dir, "claims_landing"), run_ts)
    return _write(spark, rows, "claims")


def silver_patients(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    rows = load_patients(read_table(spark, source_dir, "emr_patients"), run_ts)
    return _write(spark, rows, "patients")


def silver_procedure_codes(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    rows = load_procedure_codes(read_table(spark, source_dir, "cpt_landing"), run_ts)
    return _write(spark, rows, "procedure_codes")


def silver_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the provider snapshot (the table is replaced, never appended)."""
    return _write(spark, providers(read_table(spark, source_dir, "emr_providers")), "providers")


def silver_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of departments (the table is replaced, never appended)."""
    rows = departments(read_table(spark, source_dir, "emr_departments"))
    return _write(spark, rows, "departments")
