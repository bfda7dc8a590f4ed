"""Config-driven loads over small hand-built source tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medledger.plans import ingest

UTC = dt.timezone.utc
RUN = dt.datetime(2025, 7, 1, tzinfo=UTC)


def setup_tables(spark, folder):
    spark.createDataFrame(
        [
            ("T1", dt.date(2024, 3, 4), "hos-b"),
            ("T2", dt.date(2024, 3, 5), "hos-b"),
            ("T3", dt.date(2024, 3, 6), "hos-b"),
            ("T4", None, "hos-b"),
            ("T5", dt.date(2024, 3, 6), "hos-a"),
        ],
        "TransactionID string, ModifiedDate date, datasource string",
    ).write.parquet(f"{folder}/emr_transactions.parquet")
    spark.createDataFrame(
        [("D1", "Cardiology", "hos-b"), ("D1", "Cardiology", "hos-b")],
        "DeptID string, Name string, datasource string",
    ).write.parquet(f"{folder}/emr_departments.parquet")
    config = spark.createDataFrame(
        [
            ("db-b", "hos-b", "dbo.transactions", "Incremental", "ModifiedDate", 1, "hosb"),
            ("db-b", "hos-b", "dbo.departments", "Full", "", 1, "hosb"),
            ("db-a", "hos-a", "dbo.transactions", "Incremental", "ModifiedDate", 0, "hosa"),
            ("db-b", "hos-b", "dbo.lab_orders", "Incremental", "ModifiedDate", 1, "hosb"),
        ],
        "database string, datasource string, tablename string, loadtype string, watermark string, "
        "is_active int, targetpath string",
    )
    logs = spark.createDataFrame(
        [(1, "hos-b", "dbo.transactions", 10, "ModifiedDate", dt.datetime(2024, 3, 5, 18, 0, tzinfo=UTC))],
        "id bigint, data_source string, tablename string, numberofrowscopied int, watermarkcolumnname string, "
        "loaddate timestamp",
    )
    return config, logs


def test_last_loaded_defaults_to_1900(spark, tmp_path):
    config, logs = setup_tables(spark, str(tmp_path))
    got = {(r[0], r[1]): r[2] for r in ingest.last_loaded(config, logs).collect()}
    assert got[("hos-b", "dbo.transactions")] == dt.date(2024, 3, 5)
    assert got[("hos-a", "dbo.transactions")] == dt.date(1900, 1, 1)


def test_metadata_load_copies_and_logs_once(spark, tmp_path):
    folder = str(tmp_path)
    config, logs = setup_tables(spark, folder)
    audit = f"{folder}/audit"
    ingest.seed_audit_log(logs, audit)
    out = ingest.run_metadata_load(spark, folder, config, audit, f"{folder}/bronze", RUN)
    got = {(r["tablename"]): (r["numberofrowscopied"], r["watermarkcolumnname"]) for r in out.collect()}
    # Rows on or after the last load date only; the NULL watermark never loads.
    assert got == {"dbo.transactions": (2, "ModifiedDate"), "dbo.departments": (2, "")}
    extract = spark.read.parquet(f"{folder}/bronze/hosb/transactions")
    assert sorted(r[0] for r in extract.select("TransactionID").collect()) == ["T2", "T3"]
    # Starting the same run again adds nothing.
    again = ingest.run_metadata_load(spark, folder, config, audit, f"{folder}/bronze", RUN)
    assert again.count() == 2


def test_restart_after_partial_extract(spark, tmp_path):
    folder = str(tmp_path)
    config, logs = setup_tables(spark, folder)
    audit = f"{folder}/audit"
    ingest.seed_audit_log(logs, audit)
    bronze = f"{folder}/bronze"
    ingest.run_metadata_load(spark, folder, config, audit, bronze, RUN, only={("hos-b", "dbo.departments")}, log=False)
    out = ingest.run_metadata_load(spark, folder, config, audit, bronze, RUN)
    assert out.count() == 2
    assert spark.read.parquet(f"{bronze}/hosb/departments").count() == 2
    assert spark.read.parquet(audit).filter(F.col("loaddate") == F.lit(RUN)).count() == 2


def test_every_earlier_extract_is_archived(spark, tmp_path):
    folder = str(tmp_path)
    config, logs = setup_tables(spark, folder)
    audit, bronze = f"{folder}/audit", f"{folder}/bronze"
    ingest.seed_audit_log(logs, audit)
    source = f"{folder}/emr_departments.parquet"
    # Three runs on one day find one, two and three departments.
    for n in (1, 2, 3):
        rows = [(f"D{i}", "Ward", "hos-b") for i in range(n)]
        spark.createDataFrame(rows, "DeptID string, Name string, datasource string").write.mode("overwrite").parquet(source)
        ingest.run_metadata_load(spark, folder, config, audit, bronze, RUN + dt.timedelta(hours=n))
    archived = sorted(p for p in (tmp_path / "bronze/hosb/archive/2025/07/01").glob("*/departments"))
    assert [spark.read.parquet(str(p)).count() for p in archived] == [1, 2]
    assert spark.read.parquet(f"{bronze}/hosb/departments").count() == 3


def test_a_failed_copy_logs_nothing(spark, tmp_path):
    rows = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made up for this test"))).otherwise(F.col("id")).alias("id"))
    entry = ingest.LoadEntry("hos-b", "dbo.departments", "Full", None, "hosb", ingest.NEVER_LOADED)
    with pytest.raises(Exception, match="made up for this test"):
        ingest.log_load(spark, f"{tmp_path}/audit", entry, ingest.write_counted(rows, f"{tmp_path}/copy"), RUN)
    assert not (tmp_path / "audit").exists()
    assert ingest.write_counted(spark.range(3), f"{tmp_path}/copy") == 3
    assert ingest.write_counted(spark.range(0), f"{tmp_path}/copy") == 0


def test_restart_never_archives_its_own_attempt(spark, tmp_path):
    folder = str(tmp_path)
    config, logs = setup_tables(spark, folder)
    audit, bronze = f"{folder}/audit", f"{folder}/bronze"
    ingest.seed_audit_log(logs, audit)
    ingest.run_metadata_load(spark, folder, config, audit, bronze, RUN, only={("hos-b", "dbo.departments")}, log=False)
    ingest.run_metadata_load(spark, folder, config, audit, bronze, RUN)
    assert not (tmp_path / "bronze/hosb/archive").exists()


def test_incremental_filters_reach_the_scan(spark, tmp_path):
    folder = str(tmp_path)
    setup_tables(spark, folder)
    entry = ingest.LoadEntry(
        "hos-b", "dbo.transactions", "Incremental", "ModifiedDate", "hosb", dt.date(2024, 3, 5)
    )
    rows = ingest.entry_rows(spark, folder, entry)
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "GreaterThanOrEqual(ModifiedDate,2024-03-05)" in plan
    assert "EqualTo(datasource,hos-b)" in plan
    # A NULL watermark never loads; the other hospital's row is not copied.
    assert sorted(r["TransactionID"] for r in rows.collect()) == ["T2", "T3"]
