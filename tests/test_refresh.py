"""The daily refresh and the recovery of histories, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medledger.operators.history import HistorySpec, history_of_batches
from medledger.plans import backfill, ingest, refresh
from medledger.plans.settings import UTC

D = dt.date
TRANSACTION = (
    "TransactionID string, EncounterID string, PatientID string, ProviderID string, DeptID string, VisitDate date, "
    "ServiceDate date, PaidDate date, VisitType string, Amount double, AmountType string, PaidAmount double, ClaimID string, "
    "PayorID string, ProcedureCode int, ICDCode string, LineOfBusiness string, MedicaidID string, MedicareID string, "
    "InsertDate date, ModifiedDate date, datasource string"
)
ENCOUNTER = (
    "EncounterID string, PatientID string, EncounterDate date, EncounterType string, ProviderID string, DepartmentID string, "
    "ProcedureCode int, InsertedDate date, ModifiedDate date, datasource string"
)
PATIENT = (
    "PatientID string, FirstName string, LastName string, MiddleName string, SSN string, PhoneNumber string, Gender string, "
    "DOB date, Address string, ModifiedDate date, Updated_Date date, datasource string"
)
PROVIDER = "ProviderID string, FirstName string, LastName string, Specialization string, DeptID string, NPI bigint, datasource string"
DEPARTMENT = "DeptID string, Name string, datasource string"


def line(number, amount, modified, source):
    day = D(2024, 1, 1)
    return (number, "E1", "P1", "PR1", "D1", day, day, None, "Visit", amount, "Copay", 0.0, None, None, 1, "A1", None, None, None,
            day, modified, source)


def test_two_refreshes_merge_changes_and_keep_what_is_switched_off(spark, tmp_path):
    folder = str(tmp_path)

    def write(name, rows, schema):
        frame = spark.createDataFrame(rows, schema)
        frame.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return frame

    first = write("emr_transactions", [
        line("T1", 10.0, D(2024, 1, 2), "hos-a"), line("T1", 20.0, D(2024, 1, 2), "hos-b"), line("T2", 30.0, None, "hos-b"),
    ], TRANSACTION)
    visits = write("emr_encounters", [("E1", "P1", D(2024, 1, 1), "Visit", "PR1", "D1", 1, None, D(2024, 1, 1), "hos-b")], ENCOUNTER)
    people = write("emr_patients", [("P1", "Ann", "Lee", None, None, None, "F", None, "Here", None, D(2024, 1, 1), "hos-b")], PATIENT)
    write("emr_providers", [("H2-PR1", "Bo", "Ray", None, "D1", 1, "hos-b")], PROVIDER)
    write("emr_departments", [("D1", "Ward", "hos-b")], DEPARTMENT)
    entries = [("hos-a", "transactions", "Incremental", "ModifiedDate", 0), ("hos-b", "transactions", "Incremental", "ModifiedDate", 1),
               ("hos-b", "patients", "Incremental", "Updated_Date", 1), ("hos-b", "departments", "Full", None, 1)]
    config = spark.createDataFrame(
        [(s, f"dbo.{t}", kind, mark, on, s.replace("-", "")) for s, t, kind, mark, on in entries],
        "datasource string, tablename string, loadtype string, watermark string, is_active int, targetpath string",
    )
    logs = spark.createDataFrame(
        [("hos-b", "dbo.transactions", 1, "ModifiedDate", dt.datetime(2024, 2, 1, tzinfo=UTC))],
        "data_source string, tablename string, numberofrowscopied int, watermarkcolumnname string, loaddate timestamp",
    )
    ingest.seed_audit_log(logs, f"{folder}/audit")
    refresh.start_histories(
        {"transactions": first, "encounters": visits, "patients": people}, f"{folder}/silver", dt.datetime(2024, 2, 1, tzinfo=UTC)
    )

    # The source now has its columns in another order, a changed row, a new one, and one of a hospital that is off.
    later = spark.createDataFrame([
        line("T1", 21.0, D(2024, 2, 3), "hos-b"), line("T3", 40.0, D(2024, 2, 3), "hos-b"), line("T9", 90.0, D(2024, 2, 3), "hos-a"),
    ], TRANSACTION)
    later.select(*reversed(later.columns)).write.mode("overwrite").parquet(f"{folder}/emr_transactions.parquet")
    expected = {"T1-hos-a": 10.0, "T1-hos-b": 21.0, "T2-hos-b": 30.0, "T3-hos-b": 40.0}
    for load, day in ((2, 4), (3, 5)):
        run = dt.datetime(2024, 2, day, tzinfo=UTC)
        star = refresh.refresh(spark, folder, config, f"{folder}/audit", folder, load, run)
        assert {r["TransactionID"]: r["Amount"] for r in star["fact_transactions"].collect()} == expected
        assert star["dim_department"].count() == star["dim_patient"].count() == 1
        assert ingest.audit_rows(spark, f"{folder}/audit", run).count() == 3
    history = refresh.history_store.read_history(spark, f"{folder}/silver/transactions", 3, refresh.silver.TRANSACTIONS)
    assert [r["Amount"] for r in history.filter(~F.col("is_current")).collect()] == [20.0]


def test_a_lost_history_comes_back_from_real_loads(spark, tmp_path):
    folder = str(tmp_path)
    config = spark.createDataFrame(
        [("hos-a", "dbo.transactions", "Incremental", "ModifiedDate", 1, "hosa"), ("hos-b", "dbo.transactions", "Full", None, 1, "hosb")],
        "datasource string, tablename string, loadtype string, watermark string, is_active int, targetpath string",
    )
    ingest.seed_audit_log(
        spark.createDataFrame([], "data_source string, tablename string, numberofrowscopied int, watermarkcolumnname string, loaddate timestamp"),
        f"{folder}/audit",
    )
    # The last two loads are of one day, and only the newest extract has T2.
    runs = [dt.datetime(2024, 2, 1, 6, 30, tzinfo=UTC), dt.datetime(2024, 2, 3, 6, tzinfo=UTC), dt.datetime(2024, 2, 3, 18, 0, 0, 5, tzinfo=UTC)]
    sources = [
        [line("T1", 10.0, D(2024, 1, 2), "hos-a"), line("T1", 50.0, D(2024, 1, 2), "hos-b")],
        [line("T1", 11.0, D(2024, 2, 2), "hos-a"), line("T1", 50.0, D(2024, 1, 2), "hos-b")],
        [line("T1", 12.0, D(2024, 2, 3), "hos-a"), line("T2", 20.0, D(2024, 2, 3), "hos-a")],
    ]
    copied = []
    for run, rows in zip(runs, sources, strict=True):
        spark.createDataFrame(rows, TRANSACTION).write.mode("overwrite").parquet(f"{folder}/emr_transactions.parquet")
        logged = ingest.run_metadata_load(spark, folder, config, f"{folder}/audit", f"{folder}/bronze", run)
        copied.append({r["data_source"]: r["numberofrowscopied"] for r in logged.collect()})
    assert copied == [{"hos-a": 1, "hos-b": 1}, {"hos-a": 1, "hos-b": 1}, {"hos-a": 2, "hos-b": 0}]
    found = refresh.history_from_archive(spark, f"{folder}/bronze", "transactions", f"{folder}/rebuilt")
    stamps = found.select("TransactionID", "Amount", F.unix_micros("audit_insertdate"), "is_current").collect()
    at = [int(r.timestamp()) * 1_000_000 + r.microsecond for r in runs]
    assert sorted(map(tuple, stamps)) == [
        ("T1-hos-a", 10.0, at[0], False), ("T1-hos-a", 11.0, at[1], False), ("T1-hos-a", 12.0, at[2], True),
        ("T1-hos-b", 50.0, at[0], True), ("T2-hos-a", 20.0, at[2], True),
    ]


def test_one_pass_gives_the_history_of_single_loads(spark, tmp_path):
    spec = HistorySpec(key="id", columns=("id", "value", "changed"), order_by="changed")
    days = [dt.datetime(2024, m, 1, tzinfo=UTC) for m in (1, 2, 3)]
    batches = [
        [("a", "x", D(2024, 1, 1)), ("a", "y", D(2024, 1, 2)), ("b", None, None), (None, "n", None), (None, "n", None)],
        [("a", "y", D(2024, 1, 2)), ("b", "z", None), ("c", "c", D(2024, 1, 5)), (None, "n", None)],
        [("a", "x", D(2024, 3, 1)), ("c", "d", D(2024, 1, 1)), (None, "m", None)],
    ]
    schema = "id string, value string, changed date"
    single = backfill.replay([(spark.createDataFrame(b, schema), d) for b, d in zip(batches, days, strict=True)], spec, str(tmp_path))
    rows = spark.createDataFrame([(*r, d) for b, d in zip(batches, days, strict=True) for r in b], f"{schema}, loaded timestamp")
    at_once = history_of_batches(rows, "loaded", spec)
    assert at_once.columns == single.columns
    assert sorted(map(str, at_once.collect())) == sorted(map(str, single.collect()))
