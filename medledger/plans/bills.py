"""Patients' bills: one per visit, with every charge described, what is paid and what is due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.money import CENTS, cents, cents_sum, money
from medledger.plans import gold
from medledger.plans.quality import strip_ws
from medledger.sources.sinks import replace_table
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import read_table


def bills(fact: DataFrame, patients: DataFrame, codes: DataFrame) -> DataFrame:
    """One bill per patient and visit, its lines in order of service.

    An overpaid line is settled; what was paid too much does not lower the debt on other
    lines.  A patient or procedure that is not on record leaves its fields NULL.  Codes are
    reduced to one description each, and patients join the finished bills, so no charge is
    ever repeated.  A bill's lines are gathered in one row, as it is sent in one piece.
    """
    described = (
        codes.groupBy(strip_ws(F.col("cpt_codes")).alias("ProcedureCode"))
        .agg(F.max("procedure_code_descriptions").alias("description"))
        .filter("ProcedureCode IS NOT NULL")
    )
    zero = F.lit(0).cast(CENTS)
    open_amount = F.greatest(cents("Amount") - F.coalesce(cents("PaidAmount"), zero), zero)
    line = F.struct("ServiceDate", "TransactionID", "ProcedureCode", "description", "Amount", "PaidAmount")
    due = (
        fact.select("FK_PatientID", "EncounterID", "TransactionID", "ServiceDate", "ProcedureCode", "Amount", "PaidAmount")
        .join(described, "ProcedureCode", "left")
        .groupBy(F.col("FK_PatientID").alias("patient_key"), "EncounterID")
        .agg(
            F.sort_array(F.collect_list(line)).alias("lines"),
            F.coalesce(cents_sum("Amount"), zero).alias("total_charge"),
            F.coalesce(cents_sum("PaidAmount"), zero).alias("total_paid"),
            F.sum(open_amount).alias("amount_due"),
        )
    )
    fields = ("TransactionID", "ServiceDate", "ProcedureCode", "description", "Amount", "PaidAmount")
    return due.join(patients.select("patient_key", "firstname", "lastname", "address"), "patient_key", "left").select(
        "patient_key", "EncounterID", "firstname", "lastname", "address",
        F.transform("lines", lambda x: F.struct(*(x[f].alias(f) for f in fields))).alias("lines"),
        *(money(c).alias(c) for c in ("total_charge", "total_paid", "amount_due")),
    )


def patient_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the bills of all current, clean charges as a table."""
    found = bills(
        gold.fact_from_raw(spark, source_dir),
        gold.patient_dim_from_raw(spark, source_dir),
        read_table(spark, source_dir, "cpt_landing"),
    )
    return replace_table(found, f"{new_work_dir(spark, 'bills')}/bills")
