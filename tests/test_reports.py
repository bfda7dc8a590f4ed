"""Reports on small hand-built facts and dimensions."""

from __future__ import annotations

import datetime as dt

from medledger.plans import gold, reports, revenue
from medledger.sources.landing import CLAIM_COLUMNS

FACT = (
    "TransactionID string, FK_ProviderID string, FK_PatientID string, FK_DeptID string, "
    "ServiceDate date, PaidDate date, Amount double, PaidAmount double, datasource string"
)
D = dt.date


def fact(spark, rows):
    full = []
    for i, (provider, service, paid_on, amount, paid) in enumerate(rows):
        full.append((f"T{i}", provider, f"P{i % 3}", "D1", service, paid_on, amount, paid, "hos-a"))
    return spark.createDataFrame(full, FACT)


def dims(spark):
    providers = spark.createDataFrame(
        [("H1-P1", "Ann", "Lee", "D1-hos-a", 1, "hos-a"), ("H1-P2", "Ann", "Lee", "D1-hos-a", 2, "hos-a")],
        "ProviderID string, FirstName string, LastName string, DeptID string, NPI bigint, datasource string",
    )
    departments = spark.createDataFrame(
        [("D1-hos-a", "D1", "Cardiology", "hos-a")],
        "Dept_Id string, SRC_Dept_Id string, Name string, datasource string",
    )
    return providers, departments


def test_charges_by_provider_department_groups_by_names(spark):
    f = fact(spark, [
        ("H1-P1", D(2024, 1, 1), None, 100.0, None),
        ("H1-P2", D(2024, 1, 2), None, 50.0, None),
        ("H1-UNKNOWN", D(2024, 1, 3), None, 30.0, None),
        ("H1-UNKNOWN", D(2024, 1, 3), None, None, None),
    ])
    got = {(r[0], r[1]): r[2] for r in reports.charges_by_provider_department(f, *dims(spark)).collect()}
    # Namesakes in same-named departments merge; unknown providers form the NULL group.
    assert got == {("Ann Lee", "Cardiology"): 150.0, (None, None): 30.0}


def test_monthly_report_counts_payments_in_service_month_and_sorts(spark):
    f = fact(spark, [
        ("H1-P1", D(2024, 12, 31), D(2025, 1, 10), 80.0, 80.0),
        ("H1-P1", D(2023, 12, 31), D(2024, 1, 5), 70.0, 70.0),
        ("H1-X", D(2024, 2, 1), None, 10.0, None),
    ])
    rows = [tuple(r) for r in reports.monthly_charges_payments(f, *dims(spark)).collect()]
    assert rows == [(None, None, "202402", 10.0, None), ("Ann Lee", "Cardiology", "202412", 80.0, 80.0)]


def test_ar_over_90_share_at_the_benchmark(spark):
    as_of = D(2024, 12, 31)
    f = fact(spark, [
        ("H1-P1", as_of - dt.timedelta(days=90), None, 900.0, None),
        ("H1-P1", as_of - dt.timedelta(days=91), None, 100.0, None),
    ])
    r = reports.ar_over_90_share(f, as_of).first()
    assert (r["ar_total"], r["ar_over_90"], r["over_90_share"], r["exceeds_benchmark"]) == (1000.0, 100.0, 0.1, False)


def test_days_in_ar(spark):
    as_of = D(2024, 12, 31)
    rows = [("H1-P1", as_of - dt.timedelta(days=i), as_of, 10_000.0, 6_000.0) for i in range(100)]
    r = reports.days_in_ar(fact(spark, rows), as_of).first()
    assert (r["ar_total"], r["period_charges"], r["avg_daily_charges"], r["days_in_ar"]) == (
        400_000.0, 1_000_000.0, 10_000.0, 40.0
    )


def test_aging_buckets_all_present(spark):
    as_of = D(2024, 12, 31)
    rows = [("H1-P1", as_of - dt.timedelta(days=d), None, 100.0, None) for d in (30, 60, 90, 91)]
    rows.append(("H1-P1", as_of - dt.timedelta(days=5), as_of, 100.0, 100.0))
    got = {r["bucket"]: (r["balance"], r["expected_collection"]) for r in reports.ar_aging_buckets(fact(spark, rows), as_of).collect()}
    assert got == {"0-30": (100.0, 93.0), "31-60": (100.0, 85.0), "61-90": (100.0, 73.0), "91+": (100.0, None)}
    empty = reports.ar_aging_buckets(fact(spark, rows[:1]), as_of).collect()
    assert len(empty) == 4


def test_top_providers_keeps_ties_at_the_cut(spark):
    rows = [(f"H1-P{i}", D(2024, 1, 1), None, float(100 - i), None) for i in range(25)]
    rows += [("H1-TIE", D(2024, 1, 1), None, 81.0, None)]
    rows += [("H1-NULL", D(2024, 1, 1), None, None, None)]
    got = reports.top_providers(fact(spark, rows), k=20).collect()
    ranks = sorted(r["charge_rank"] for r in got)
    assert len(got) == 21 and ranks[-2:] == [20, 20]
    assert "H1-NULL" not in {r["FK_ProviderID"] for r in got}


def test_sample_per_group_is_seeded_and_bounded(spark):
    rows = [("PAYOR-HOT", f"C{i}") for i in range(300)] + [("SMALL", "C-a"), ("SMALL", "C-b"), (None, "C-n")]
    df = spark.createDataFrame(rows, "PayorID string, ClaimID string")
    first = revenue.sample_per_group(df, "PayorID", 3, seed=1).collect()
    again = revenue.sample_per_group(df.repartition(7), "PayorID", 3, seed=1).collect()
    counts = {}
    for r in first:
        counts[r["PayorID"]] = counts.get(r["PayorID"], 0) + 1
    assert counts == {"PAYOR-HOT": 3, "SMALL": 2, None: 1}
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    assert {r["ClaimID"] for r in first} <= {c for _, c in rows}


def claims(spark, rows):
    """Landed claims, made up for the test, from (id, payor, claim date, status, modified, file)."""
    full = [
        {"ClaimID": i, "TransactionID": "T", "PatientID": "P", "ServiceDate": "2024-01-01", "PayorID": payor,
         "ClaimDate": day, "ClaimStatus": status, "ModifiedDate": modified, "source_file": file}
        for i, payor, day, status, modified, file in rows
    ]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in (*CLAIM_COLUMNS, "source_file")))


def test_first_pass_counts_the_first_of_all_submissions(spark):
    sent = revenue.submissions(claims(spark, [
        ("C1", "A", "2024-01-02", "Denied", "2024-01-03", "hospital1/x.csv"),
        ("C1", "A", "2024-01-02", "Pending", "2024-01-09", "hospital1/x.csv"),
        ("C1", "A", "2024-01-02", "Paid", "2024-02-03", "hospital1/x.csv"),
        ("C1", "A", "2024-01-02", "Paid", "2024-02-03", "hospital1/x.csv"),
        ("C1", "A", "2024-01-02", " paid ", "2024-01-05", "elsewhere/x.csv"),
        (None, "A", "2024-01-02", "Paid", "2024-01-05", "hospital2/x.csv"),
    ]))
    got = [tuple(r) for r in revenue.first_pass_resolution(sent).collect()]
    assert got == [("A", 2, 1, 1, 1, 0.5)]


def test_denial_trend_compares_with_the_calendar_month_before(spark):
    sent = revenue.submissions(claims(spark, [
        ("C1", "A", "2024-01-02", "Denied", "2024-01-03", "hospital1/x.csv"),
        ("C1", "A", "2024-01-02", "Paid", "2024-02-03", "hospital1/x.csv"),
        ("C2", "A", "2024-02-02", "Paid", "2024-02-03", "elsewhere/x.csv"),
        ("C3", "A", "2024-04-02", "Rejected", "2024-04-03", "hospital2/x.csv"),
        ("C4", "A", "unknown", "Paid", "2024-04-03", "hospital2/x.csv"),
    ]))
    got = {r["YYYYMM"]: tuple(r)[2:] for r in revenue.denial_trend(sent).collect()}
    assert got == {
        "202401": (2, 1, 0.5, None), "202402": (1, 0, 0.0, 0.5), "202404": (1, 1, 1.0, None), None: (1, 0, 0.0, None),
    }


def test_star_build_writes_all_silver_tables(spark, small_dir, tmp_path):
    gold.build_star(spark, small_dir, str(tmp_path))
    assert {p.name for p in (tmp_path / "silver").iterdir()} == {
        "transactions", "encounters", "claims", "patients", "providers", "departments", "procedure_codes",
        "npi_extract", "icd_codes",
    }
