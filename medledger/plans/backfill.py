"""Rebuilding type-2 history from a complete extract.

When a history table is (re)built from an extract that holds every version of every
record, the extract is replayed as incremental batches split on the records' own
modification date: the first batch holds rows modified before a cutoff (and rows with
no modification date, which an incremental load could never pick up), the second
the rest.  Each batch is applied at its own run stamp and stored after each batch
(``sources.history_store``), exactly as scheduled incremental loads would build it.

The replayed history supports point-in-time views (``as_of``) and per-column change
logs, and its encounter versions feed ``encounter_version_counts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.history import HistorySpec, apply_batch, as_of, change_log, first_load
from medledger.plans import silver
from medledger.plans.settings import CLAIM_PATH_TAGS, UTC
from medledger.sources.history_store import read_current, read_history, write_batch
from medledger.sources.landing import tag_claims
from medledger.sources.sinks import replace_table
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import read_table


def split_by_date(shaped: DataFrame, column: str, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """(rows before ``cutoff`` or undated, rows on or after it)."""
    c = F.col(column)
    return shaped.filter(c.isNull() | (c < F.lit(cutoff))), shaped.filter(c >= F.lit(cutoff))


def replay(
    batches: list[tuple[DataFrame, dt.datetime]],
    spec: HistorySpec,
    root: str,
    null_safe: bool = True,
) -> DataFrame:
    """Apply ``(batch, run_ts)`` pairs in order, storing the table after each one.

    Each batch is applied to the current rows stored by the one before and stored
    with ``history_store``: its newly expired versions once, plus the new current
    rows.  Lineage never spans more than one batch, and no batch rewrites the
    versions earlier batches expired.  Returns the full history.
    """
    spark = None
    n = 0
    for n, (batch, run_ts) in enumerate(batches, start=1):
        spark = batch.sparkSession
        if n == 1:
            rows = first_load(batch, spec, run_ts)
        else:
            # The merge reads its batch several times: one row per key is written first.
            reduced = first_load(batch, spec, run_ts).select(*spec.columns)
            incoming = replace_table(reduced, f"{new_work_dir(spark, 'incoming')}/{n}")
            current = read_current(spark, root, n - 1, spec)
            rows = apply_batch(current, incoming, spec, run_ts, null_safe=null_safe, reduced=True)
        write_batch(rows, root, n, spec)
    if spark is None:
        raise ValueError("replay needs at least one batch")
    return read_history(spark, root, n, spec)


def _ts(year: int, month: int, day: int) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=UTC)


# Cutoffs and run stamps of the two-batch replays.
TRANSACTION_CUTOFF = dt.date(2024, 7, 1)
ENCOUNTER_CUTOFF = dt.date(2024, 7, 1)
CLAIM_CUTOFF = dt.date(2025, 1, 1)
PATIENT_CUTOFF = dt.date(2024, 1, 1)
SECOND_RUN = _ts(2025, 7, 1)
AS_OF_INSTANT = _ts(2025, 1, 1)


def _two_batches(shaped, column, cutoff, second_run=SECOND_RUN):
    first, second = split_by_date(shaped, column, cutoff)
    first_run = _ts(cutoff.year, cutoff.month, cutoff.day)
    return [(first, first_run), (second, second_run)]


def transaction_history(spark: SparkSession, source_dir: str, null_safe: bool = True) -> DataFrame:
    shaped = silver.shape_transactions(read_table(spark, source_dir, "emr_transactions"))
    batches = _two_batches(shaped, "SRC_ModifiedDate", TRANSACTION_CUTOFF)
    root = new_work_dir(spark, "silver-transactions")
    return replay(batches, silver.TRANSACTIONS, root, null_safe=null_safe)


def transactions_two_batch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction history after two incremental batches (NULL-aware change test)."""
    return transaction_history(spark, source_dir)


def transactions_history_reference_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same replay with the plain ``!=`` change test, which misses changes to or
    from NULL; kept to measure what that test loses."""
    return transaction_history(spark, source_dir, null_safe=False)


def encounter_history(spark: SparkSession, source_dir: str) -> DataFrame:
    shaped = silver.shape_encounters(read_table(spark, source_dir, "emr_encounters"))
    batches = _two_batches(shaped, "SRC_ModifiedDate", ENCOUNTER_CUTOFF)
    return replay(batches, silver.ENCOUNTERS, new_work_dir(spark, "silver-encounters"))


def encounters_two_batch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounter_history(spark, source_dir)


def claims_two_batch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim history over two drops: resubmitted claims keep their earlier status."""
    landed = read_table(spark, source_dir, "claims_landing")
    shaped = silver.shape_claims(tag_claims(landed, CLAIM_PATH_TAGS))
    batches = _two_batches(shaped, "SRC_ModifiedDate", CLAIM_CUTOFF)
    return replay(batches, silver.CLAIMS, new_work_dir(spark, "silver-claims"))


def patients_two_batch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient history over two batches: earlier addresses kept as expired versions."""
    shaped = silver.shape_patients(read_table(spark, source_dir, "emr_patients"))
    batches = _two_batches(shaped, "src_modifieddate", PATIENT_CUTOFF)
    return replay(batches, silver.PATIENTS, new_work_dir(spark, "silver-patients"))


def transactions_as_of(spark: SparkSession, source_dir: str, instant=AS_OF_INSTANT) -> DataFrame:
    """The transaction versions that were current at ``instant``."""
    return as_of(transaction_history(spark, source_dir), silver.TRANSACTIONS, instant)


def encounter_history_as_of(spark: SparkSession, source_dir: str, instant=AS_OF_INSTANT) -> DataFrame:
    """The encounter versions that were current at ``instant``.

    Paired with ``transactions_as_of`` at the same instant, it lets visit counts be
    reconciled with billing as both stood at a month end, before later corrections.
    """
    return as_of(encounter_history(spark, source_dir), silver.ENCOUNTERS, instant)


def transaction_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each transaction changed by the second batch, the columns that changed."""
    return change_log(transaction_history(spark, source_dir), silver.TRANSACTIONS)


def encounter_versions(history: DataFrame) -> DataFrame:
    """Non-NULL patient references per raw encounter id and hospital, over every
    stored version (expired and quarantined included), largest first."""
    return (
        history.groupBy("SRC_EncounterID", "datasource")
        .agg(F.count("PatientID").cast("bigint").alias("patient_count"))
        .orderBy(F.col("patient_count").desc())
    )


def encounter_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounter_versions(encounter_history(spark, source_dir))
