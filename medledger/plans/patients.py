"""Billing from the patient's side: visits to payments, open bills, research extracts."""

from __future__ import annotations

import datetime as dt
import hmac
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.functions.money import cents, cents_sum, money
from medledger.functions.quality import null_count
from medledger.operators import bitemporal
from medledger.plans import gold, silver
from medledger.plans.quality import strip_ws
from medledger.plans.revenue import DENIED_STATUSES
from medledger.plans.settings import CLAIM_TAG_SOURCES
from medledger.sources.sinks import replace_table
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import read_table


def _plain(text: str) -> Column:
    """Text in lower case, without white space around it."""
    return F.lower(strip_ws(F.col(text)))


def _published(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current") & ~F.col("is_quarantined"))


def revenue_cycle(encounters: DataFrame, transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per current encounter with its charges, payments and claims.

    Charges and claims are summed per visit before they are joined, so neither
    multiplies the other and a visit with very many lines is reduced where it is read.
    """
    visit = ["datasource", "SRC_EncounterID"]
    charges = _published(transactions).groupBy("datasource", F.col("EncounterID").alias("SRC_EncounterID")).agg(
        F.count(F.lit(1)).alias("charge_lines"),
        cents_sum("Amount").alias("charge_total"),
        cents_sum("PaidAmount").alias("paid_total"),
        F.max("PaidDate").alias("last_paid_date"),
    )
    hospital = F.lit(None).cast("string")
    for tag, name in CLAIM_TAG_SOURCES.items():
        hospital = F.when(F.col("datasource") == tag, name).otherwise(hospital)
    sent = _published(claims).groupBy(hospital.alias("datasource"), F.col("EncounterID").alias("SRC_EncounterID")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(_plain("ClaimStatus").isin(*DENIED_STATUSES)).alias("denied_count"),
        F.min("ClaimDate").alias("first_claim_date"),
    )
    found = _published(encounters).join(charges, visit, "left").join(sent, visit, "left")

    def or_zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    return found.select(
        "EncounterID", "PatientID", "EncounterDate", "EncounterType", "datasource",
        or_zero("charge_lines").cast("bigint").alias("charge_lines"),
        money(or_zero("charge_total")).alias("charge_total"),
        money(or_zero("paid_total")).alias("paid_total"),
        or_zero("claim_count").cast("bigint").alias("claim_count"),
        or_zero("denied_count").cast("bigint").alias("denied_count"),
        "first_claim_date", "last_paid_date",
    )


def partly_paid(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients with partly paid lines: how to reach them, what is open and since when."""
    lines = fact.filter((F.col("PaidAmount") > 0) & (F.col("PaidAmount") < F.col("Amount")))
    due = lines.groupBy(F.col("FK_PatientID").alias("patient_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("open_lines"),
        money(F.sum(cents("Amount") - cents("PaidAmount"))).alias("open_balance"),
        F.min("ServiceDate").alias("oldest_service_date"),
    )
    contacts = patients.select("patient_key", "firstname", "lastname", "phonenumber")
    return due.join(contacts, "patient_key", "left").select(
        "patient_key", "firstname", "lastname", "phonenumber", "open_lines", "open_balance", "oldest_service_date"
    )


def with_patient_at_service(fact: DataFrame, records: DataFrame) -> DataFrame:
    """Every charge with the patient record that was valid on the day of service.

    ``records`` holds all versions of the patients.  They are reduced to one a day, the
    most complete, and gathered into a list per patient, so that charges are joined once
    on the patient alone and none is repeated.
    """
    day = Window.partitionBy("patient_key", "src_modifieddate").orderBy("_nulls", "_tie")
    columns = silver.PATIENTS.columns
    daily = (
        records.filter(F.col("patient_key").isNotNull() & F.col("src_modifieddate").isNotNull())
        .withColumns({"_nulls": null_count(columns), "_tie": F.xxhash64(*columns)})
        .withColumn("_rank", F.row_number().over(day))
        .filter(F.col("_rank") == 1)
    )
    record = F.struct(F.col("src_modifieddate").alias("record_date"), "lastname", "address")
    known = daily.groupBy(F.col("patient_key").alias("FK_PatientID")).agg(F.sort_array(F.collect_list(record)).alias("_known"))
    before = F.filter("_known", lambda r: r["record_date"] <= F.col("ServiceDate"))
    return (
        fact.select("TransactionID", "FK_PatientID", "ServiceDate")
        .join(known, "FK_PatientID", "left")
        .withColumn("_valid", F.try_element_at(before, F.lit(-1)))
        .select("TransactionID", "FK_PatientID", "ServiceDate", "_valid.record_date", "_valid.lastname", "_valid.address")
    )


def deidentified(fact: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """Billing lines without names, ids, contacts, full dates or free text.

    A patient's token is a digest keyed with ``secret``: lines of one patient stay
    together, but nobody without the secret can work out whose they are.  Keep the
    secret away from the extract; with the same one, later extracts have the same tokens.
    It travels within a function, since query plans, and logs of them, show every literal.
    """

    def token(patient: str | None) -> str:
        key = "" if patient is None else f"={patient}"
        return hmac.new(secret.encode(), key.encode(), "sha256").hexdigest()

    gender = _plain("gender")
    about = patients.select(
        F.col("patient_key").alias("FK_PatientID"),
        F.when(gender.isin("female", "f"), "F").when(gender.isin("male", "m"), "M").when(gender == "other", "O").alias("gender"),
        F.year("dob").alias("_born"),
    )
    age = F.year("ServiceDate") - F.col("_born")
    return fact.join(about, "FK_PatientID", "left").select(
        F.udf(token, "string", useArrow=True)("FK_PatientID").alias("patient_token"),
        "gender",
        F.when(age >= 0, F.least(age, F.lit(90))).cast("int").alias("age"),
        F.year("ServiceDate").alias("service_year"),
        "datasource", "ICDCode", "ProcedureCode", "Amount", "PaidAmount",
    )


# --- jobs over a folder of raw tables --------------------------------------------


def encounter_to_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_cycle(
        silver.load_encounters(read_table(spark, source_dir, "emr_encounters")),
        silver.load_transactions(read_table(spark, source_dir, "emr_transactions")),
        silver.load_claims(read_table(spark, source_dir, "claims_landing")),
    )


def partial_payment_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    return partly_paid(gold.fact_from_raw(spark, source_dir), gold.patient_dim_from_raw(spark, source_dir))


def fact_with_patient_at_service(spark: SparkSession, source_dir: str) -> DataFrame:
    records = silver.shape_patients(read_table(spark, source_dir, "emr_patients"))
    return with_patient_at_service(gold.fact_from_raw(spark, source_dir), records)


def deidentified_billing_extract(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Write the research extract; without a ``secret``, tokens are good for this extract only."""
    rows = deidentified(
        gold.fact_from_raw(spark, source_dir),
        gold.patient_dim_from_raw(spark, source_dir),
        secret or secrets.token_hex(32),
    )
    return replace_table(rows, f"{new_work_dir(spark, 'research')}/billing")


def learn_addresses(history: DataFrame | None, bronze_patients: DataFrame, loaded: dt.date) -> DataFrame:
    """The patients' addresses on two time axes after a load brought some of their records.

    See ``operators.bitemporal``; ``history`` is None before the first load.
    """
    records = silver.shape_patients(bronze_patients).select("patient_key", "address", "src_modifieddate")
    if history is None:
        history = bitemporal.empty_history(records, "patient_key", "address")
    return bitemporal.learn(history, records, "patient_key", "address", "src_modifieddate", loaded)
