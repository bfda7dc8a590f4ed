"""Billing totals that follow every load."""

from __future__ import annotations

import datetime as dt

from medledger.operators.history import history_of_batches
from medledger.plans import restated, silver

UTC = dt.timezone.utc
LOADS = [dt.datetime(2024, m, 28, tzinfo=UTC) for m in (1, 2, 3)]
SHAPE = "TransactionID string, ProviderID string, ServiceDate date, Amount double, PaidAmount double, loaded timestamp, bad boolean"


def versions(spark, rows):
    """Transaction versions that three loads leave; columns not in question are NULL."""
    told = spark.createDataFrame([(*r[:-2], LOADS[r[-2] - 1], r[-1]) for r in rows], SHAPE)
    kinds = {"SRC_ModifiedDate": "cast(loaded as date)", "datasource": "'hos-a'", "is_quarantined": "bad"}
    filled = [kinds.get(c, c if c in told.columns else "cast(null as string)") + f" as {c}" for c in silver.TRANSACTIONS.columns]
    return history_of_batches(told.selectExpr(*filled, "loaded"), "loaded", silver.TRANSACTIONS)


def test_totals_follow_moves_and_losses(spark, tmp_path):
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    rows = [
        ("t1", "p1", jan, 10.1, None, 1, False),
        ("t2", "p1", jan, 20.2, 5.0, 1, False),
        ("t3", None, None, None, None, 1, False),
        ("t1", "p2", jan, 10.1, None, 2, False),  # moves to another provider
        ("t2", "p1", jan, 20.2, 5.0, 2, True),  # is quarantined, so p1 has no line left
        ("t2", "p1", feb, 20.2, 20.2, 3, False),  # comes back in another month
    ]
    history = versions(spark, rows)
    log = restated.keep_totals(spark, history, str(tmp_path))
    found = {(r["load_date"].month, r["FK_ProviderID"], r["YYYYMM"]): tuple(r)[3:] for r in log.collect()}
    assert found == {
        (1, "H1-p1", "202401"): (2, 30.3, 5.0, 2, 30.3, 5.0),
        (1, None, None): (1, 0.0, 0.0, 1, 0.0, 0.0),
        (2, "H1-p1", "202401"): (0, 0.0, 0.0, -2, -30.3, -5.0),
        (2, "H1-p2", "202401"): (1, 10.1, 0.0, 1, 10.1, 0.0),
        (3, "H1-p1", "202402"): (1, 20.2, 20.2, 1, 20.2, 20.2),
    }

    def named():
        return sorted(map(str, map(tuple, spark.table(restated.TOTALS).collect())))

    totals = [("H1-p1", "202402", 1, 20.2, 20.2), ("H1-p2", "202401", 1, 10.1, 0.0), (None, None, 1, 0.0, 0.0)]
    assert named() == sorted(map(str, totals))
    restated.publish_totals(restated.store_changes(history, f"{tmp_path}/changes"), LOADS[2].date(), f"{tmp_path}/totals")
    assert named() == sorted(map(str, totals))
