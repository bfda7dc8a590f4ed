"""The fact by service month and patients' bills, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medledger.plans import backfill, bills, gold, monthly_fact, silver
from medledger.plans.settings import UTC

D = dt.date


def charges(spark, rows):
    """Silver transactions from (id, service date, amount, modified)."""
    found = spark.createDataFrame(rows, "TransactionID string, ServiceDate date, Amount double, SRC_ModifiedDate date")
    others = [c for c in silver.TRANSACTIONS.columns if c not in found.columns]
    kinds = {"is_quarantined": "false", "datasource": "'hos-a'", "ProcedureCode": "1", "PaidAmount": "0D"}
    dates = {"VisitDate", "PaidDate", "SRC_InsertDate"}
    return found.selectExpr("*", *(f"{kinds.get(c, 'date(NULL)' if c in dates else 'string(NULL)')} {c}" for c in others))


def test_a_load_rewrites_only_the_months_it_changes(spark, tmp_path):
    name, history = "test_billing.monthly", f"{tmp_path}/history"
    runs = [dt.datetime(2024, m, 1, tzinfo=UTC) for m in (4, 5, 6)]
    loads = [
        [("T1", D(2024, 1, 5), 1.0, D(2024, 1, 5)), ("T2", D(2024, 2, 5), 2.0, D(2024, 2, 5)), ("T3", D(2023, 3, 5), 3.0, None), ("T4", None, 4.0, None)],
        # T1 moves to February and was January's only charge.
        [("T1", D(2024, 2, 1), 1.0, D(2024, 4, 9)), ("T3", D(2023, 3, 5), 3.0, None)],
        [("T5", D(2024, 1, 9), 5.0, D(2024, 5, 9))],
    ]
    versions = backfill.replay([(charges(spark, r), t) for r, t in zip(loads, runs, strict=True)], silver.TRANSACTIONS, history)
    monthly_fact.start_table(spark, gold.fact_transactions(versions), f"{tmp_path}/fact", name)

    def table():
        rows = spark.table(name).select("service_month", "TransactionID", F.month("refreshed_at"))
        return sorted(map(tuple, rows.collect()))

    assert monthly_fact.publish_load(spark, history, 1, runs[0], name) == ["202303", "202401", "202402", "undated"]
    assert table() == [("202303", "T3", 4), ("202401", "T1", 4), ("202402", "T2", 4), ("undated", "T4", 4)]
    for _ in range(2):  # publishing a load again changes nothing
        assert monthly_fact.publish_load(spark, history, 2, runs[1], name) == ["202401", "202402"]
        assert table() == [("202303", "T3", 4), ("202402", "T1", 5), ("202402", "T2", 5), ("undated", "T4", 4)]
    assert monthly_fact.publish_load(spark, history, 3, runs[2], name) == ["202401"]
    assert table()[1] == ("202401", "T5", 6) and len(table()) == 5

    year = monthly_fact.fact_of_year(spark, 2024, name)
    assert {r["TransactionID"] for r in year.collect()} == {"T1", "T2", "T5"}
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(service_month" in plan
    spark.sql(f"DROP TABLE {name}")


def test_bills_list_what_is_due(spark):
    fact = spark.createDataFrame(
        [("T2", "P1", "E1", D(2024, 1, 2), "7", 10.1, None), ("T1", "P1", "E1", D(2024, 1, 2), "8", 5.0, 9.0), ("T3", "P1", "E1", None, None, None, 1.0),
         ("T4", "P1", "e1", None, "7", 0.3, 0.1), ("T5", "P2", "E1", None, "9", None, None)],
        "TransactionID string, FK_PatientID string, EncounterID string, ServiceDate date, ProcedureCode string, Amount double, PaidAmount double",
    )
    people = spark.createDataFrame([("P1", "Ann", None, "Here 1")], "patient_key string, firstname string, lastname string, address string")
    codes = spark.createDataFrame(
        [(" 7\t", "knee"), ("7", "Knee"), ("7", None), ("8", None), (None, "none")], "cpt_codes string, procedure_code_descriptions string"
    )
    got = {(r["patient_key"], r["EncounterID"]): r for r in bills.bills(fact, people, codes).collect()}
    one = got.pop(("P1", "E1"))
    assert [(x["TransactionID"], x["description"]) for x in one["lines"]] == [("T3", None), ("T1", None), ("T2", "knee")]
    assert tuple(one)[2:5] == ("Ann", None, "Here 1") and tuple(one)[6:] == (15.1, 10.0, 10.1)
    assert {k: tuple(r)[6:] for k, r in got.items()} == {("P1", "e1"): (0.3, 0.1, 0.2), ("P2", "E1"): (0.0, 0.0, 0.0)}
    assert got["P2", "E1"]["firstname"] is None
