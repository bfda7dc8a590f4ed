"""Patient-side billing on hand-made rows with worked-out answers."""

from __future__ import annotations

import datetime as dt

from medledger.plans import patients, silver

D = dt.date
FACT = (
    "TransactionID string, FK_PatientID string, ServiceDate date, Amount double, PaidAmount double, "
    "datasource string, ICDCode string, ProcedureCode string"
)


def fact(spark, rows):
    return spark.createDataFrame([(f"T{i}", *r, "hos-a", "A1", "7") for i, r in enumerate(rows)], FACT)


def test_visits_sum_charges_and_claims_apart(spark):
    state = "is_current boolean, is_quarantined boolean"
    visits = spark.createDataFrame(
        [("E1-hos-a", "E1", "P1", "hos-a", True, False), ("E2-hos-a", "E2", "P1", "hos-a", True, False), ("E3-hos-a", "E3", None, "hos-a", True, True)],
        f"EncounterID string, SRC_EncounterID string, PatientID string, datasource string, {state}",
    ).selectExpr("*", "date'2024-01-01' EncounterDate", "'Visit' EncounterType")
    lines = spark.createDataFrame(
        [("E1", "hos-a", 0.1, 0.1, D(2024, 3, 1), True, False), ("E1", "hos-a", 0.2, None, None, True, False),
         ("E1", "hos-b", 9.0, 9.0, None, True, False), ("E1", "hos-a", 9.0, 9.0, None, False, False)],
        f"EncounterID string, datasource string, Amount double, PaidAmount double, PaidDate date, {state}",
    )
    claims = spark.createDataFrame(
        [("E1", "hosa", " Denied ", D(2024, 2, 2), True, False), ("E1", "hosa", "paid", D(2024, 2, 1), True, False),
         ("E1", "hosa", None, None, True, False), ("E2", None, "denied", None, True, False)],
        f"EncounterID string, datasource string, ClaimStatus string, ClaimDate date, {state}",
    )
    got = {r["EncounterID"]: tuple(r)[5:] for r in patients.revenue_cycle(visits, lines, claims).collect()}
    assert got == {
        "E1-hos-a": (2, 0.3, 0.1, 3, 1, D(2024, 2, 1), D(2024, 3, 1)),
        "E2-hos-a": (0, 0.0, 0.0, 0, 0, None, None),
    }


def test_partly_paid_lines_keep_unknown_patients(spark):
    lines = fact(spark, [
        ("P1", D(2024, 5, 1), 10.1, 0.2), ("P1", None, 5.0, 1.0), ("P1", D(2024, 1, 1), 5.0, 5.0), ("P2", None, 3.0, 1.0),
        ("P3", None, 3.0, 0.0), ("P3", None, 3.0, None), ("P3", None, 3.0, 4.0),
    ])
    known = spark.createDataFrame([("P1", "Ann", "Lee", "555")], "patient_key string, firstname string, lastname string, phonenumber string")
    assert sorted(tuple(r) for r in patients.partly_paid(lines, known).collect()) == [
        ("P1", "Ann", "Lee", "555", 2, 13.9, D(2024, 5, 1)), ("P2", None, None, None, 1, 2.0, None),
    ]


def test_patient_record_of_the_day_of_service(spark):
    lines = fact(spark, [("P1", day, 1.0, 1.0) for day in (D(2024, 1, 1), D(2024, 2, 1), D(2024, 2, 9), D(2024, 9, 1), None)])
    rows = [("P1", "Lee", "old\nroad", D(2024, 2, 1)), ("P1", None, None, D(2024, 2, 1)), ("P1", "Ray", "new", D(2024, 3, 1)),
            ("P1", "Ray", "new", D(2024, 3, 1)), ("P1", "Undated", "x", None)]
    records = spark.createDataFrame(rows, "patient_key string, lastname string, address string, src_modifieddate date")
    others = [c for c in silver.PATIENTS.columns if c not in records.columns]
    found = patients.with_patient_at_service(lines, records.selectExpr("*", *(f"string(NULL) {c}" for c in others)))
    lee, ray = (D(2024, 2, 1), "Lee", "old\nroad"), (D(2024, 3, 1), "Ray", "new")
    assert [tuple(r)[3:] for r in found.orderBy("TransactionID").collect()] == [(None,) * 3, lee, lee, ray, (None,) * 3]


def test_research_extract_names_nobody(spark):
    day = D(2024, 5, 1)
    lines = fact(spark, [("P1", day, 1.0, 1.0), ("P1", None, 1.0, 1.0), ("P2", day, 1.0, 1.0), ("P3", day, 1.0, 1.0), (None, day, 1.0, 1.0)])
    known = spark.createDataFrame(
        [("P1", " FEMALE", D(1920, 1, 1)), ("P2", "m", D(2025, 1, 1))], "patient_key string, gender string, dob date"
    )

    def extract(secret):
        rows = patients.deidentified(lines, known, secret)
        assert not {"TransactionID", "FK_PatientID", "ServiceDate", "dob"} & set(rows.columns)
        assert secret not in rows._jdf.queryExecution().toString()
        return rows.collect()

    one = extract("made up for this test")
    assert sorted(((r["gender"], r["age"], r["service_year"]) for r in one), key=str) == sorted(
        [("F", 90, 2024), ("F", None, None), ("M", None, 2024), (None, None, 2024), (None, None, 2024)], key=str
    )
    tokens = {r["patient_token"] for r in one}
    assert len(tokens) == 4 and None not in tokens
    assert not tokens & {r["patient_token"] for r in extract("another one")}
