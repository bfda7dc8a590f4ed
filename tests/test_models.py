"""Prediction and forecast jobs on small built rows with a planted signal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from medledger.plans import models

TS = dt.datetime(2025, 7, 1)


def test_payment_outcome_learns_a_planted_signal(spark):
    # Made-up charges: amount type "slow" is never paid in time, "fast" always is.
    rows = []
    for i in range(400):
        fast = i % 2 == 0
        service = dt.date(2024, 1, 1) + dt.timedelta(days=i % 200)
        paid = service + dt.timedelta(days=10 if fast else 200)
        rows.append((f"T{i}", "hos-a", service, paid, 100.0, 100.0, "fast" if fast else "slow", "Inpatient",
                     "A01", "H1-P1", "1000", "hos-a"))
    for i, service in enumerate((dt.date(2025, 3, 1), None)):  # scored, though no outcome is known
        rows.append((f"L{i}", "hos-a", service, None, 100.0, 0.0, "slow", None, None, None, None, "hos-a"))
    fact = spark.createDataFrame(
        rows,
        "TransactionID string, datasource string, ServiceDate date, PaidDate date, Amount double, "
        "PaidAmount double, AmountType string, VisitType string, ICDCode string, FK_ProviderID string, "
        "ProcedureCode string, _unused string",
    )
    scored = models.payment_outcome(fact, cutoff=dt.date(2024, 12, 31))
    assert scored.count() == 402
    assert scored.filter(~F.col("outcome_known") & F.col("TransactionID").startswith("L")).count() == 2
    test = scored.filter(F.col("held_out") & F.col("outcome_known"))
    acc = test.select(F.avg((F.col("predicted_paid_in_full") == F.col("paid_in_full")).cast("double"))).first()[0]
    assert test.count() > 0 and acc > 0.95
    assert scored.filter((F.col("p_paid_in_full") < 0) | (F.col("p_paid_in_full") > 1)).count() == 0


def test_claim_denials_learn_a_planted_signal(spark):
    # Made-up claims: payor PYR-D denies everything, PYR-P pays everything.
    claims = []
    for i in range(300):
        denied = i % 3 == 0
        claims.append((f"C{i}-hosa", f"TX{i}", "PYR-D" if denied else "PYR-P", "Denied" if denied else "Paid",
                       "Commercial", "100.00", dt.date(2024, 1, 1), dt.date(2024, 1, 5), "hosa", False, True))
    claims.append(("CP-hosa", "TXP", "PYR-D", "Pending", "Commercial", "10", dt.date(2024, 1, 1), None, "hosa", False, True))
    c = spark.createDataFrame(
        claims,
        "ClaimID string, TransactionID string, PayorID string, ClaimStatus string, PayorType string, "
        "ClaimAmount string, ServiceDate date, ClaimDate date, datasource string, is_quarantined boolean, "
        "is_current boolean",
    )
    t = spark.createDataFrame(
        [(f"TX{i}", "hos-a", "Insurance", "Commercial", 99213, False, True) for i in range(300)],
        "SRC_TransactionID string, datasource string, AmountType string, LineOfBusiness string, "
        "ProcedureCode int, is_quarantined boolean, is_current boolean",
    )
    scored = models.claim_denials(c, t)
    assert scored.count() == 301
    pending = scored.filter(F.col("ClaimID") == "CP-hosa").first()
    assert pending["denied"] is None and pending["p_denied"] > 0.5
    test = scored.filter(F.col("held_out") & F.col("final_status"))
    acc = test.select(F.avg((F.col("predicted_denied") == F.col("denied")).cast("double"))).first()[0]
    assert acc > 0.95


def test_models_score_after_the_session_observed_metrics(spark, small_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    for model, chance in ((models.payment_outcome_model, "p_paid_in_full"), (models.claim_denial_model, "p_denied")):
        scored = model(spark, small_dir)
        assert scored.where(F.col(chance).between(0, 1)).count() == scored.count() > 0


def test_payment_delay_follows_an_exact_line(spark):
    # Made-up payments: delays of 10, 12, 14 days in three consecutive months.
    rows = []
    for month, delay in ((1, 10), (2, 12), (3, 14)):
        service = dt.date(2024, month, 5)
        for _ in range(month):  # unequal weights must not bend an exact line
            rows.append(("PYR1", service, service + dt.timedelta(days=delay), False, True))
    rows.append(("PYR2", dt.date(2024, 6, 1), dt.date(2024, 6, 21), False, True))
    tx = spark.createDataFrame(
        rows, "PayorID string, ServiceDate date, PaidDate date, is_quarantined boolean, is_current boolean"
    )
    got = {(r["PayorID"], r["YYYYMM"], r["kind"]): r["days_to_payment"] for r in models.payment_delay(tx).collect()}
    assert abs(got[("PYR1", "202404", "forecast")] - 16.0) < 1e-9
    assert abs(got[("PYR1", "202406", "forecast")] - 20.0) < 1e-9
    assert got[("PYR2", "202407", "forecast")] == 20.0
    assert got[("PYR1", "202402", "observed")] == 12.0
