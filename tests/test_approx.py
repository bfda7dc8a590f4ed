"""Approximate aggregates against exact brute-force answers on the odd tables."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from medledger.functions.dates import month_label
from medledger.plans import gold, revenue


def test_distinct_patients_close_to_exact(spark, odd_dir):
    fact = gold.fact_from_raw(spark, odd_dir)
    approx = {
        (r["datasource"], r["YYYYMM"]): (r["line_count"], r["est_patients"])
        for r in revenue.approx_distinct_patients(fact).collect()
    }
    exact = {
        (r["datasource"], r["YYYYMM"]): (r["n"], r["d"])
        for r in fact.groupBy("datasource", month_label("ServiceDate").alias("YYYYMM"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("FK_PatientID").alias("d"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for key, (n, d) in exact.items():
        lines, est = approx[key]
        assert lines == n
        # 2^14 registers: about 0.8% standard error; allow four of them.
        assert abs(est - d) <= max(1.0, 0.032 * d), (key, est, d)


def test_charge_percentiles_within_rank_error(spark, odd_dir):
    fact = gold.fact_from_raw(spark, odd_dir)
    result = revenue.approx_charge_percentiles(fact).collect()
    amounts = defaultdict(list)
    for r in fact.filter(F.col("Amount").isNotNull()).select("FK_DeptID", "Amount").collect():
        amounts[r["FK_DeptID"]].append(r["Amount"])
    assert {r["FK_DeptID"] for r in result} == set(amounts)
    for r in result:
        values = sorted(amounts[r["FK_DeptID"]])
        n = len(values)
        assert r["n"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            # The answer is a value of the group whose rank is within n / accuracy of p * n.
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            assert hi > lo, (r["FK_DeptID"], p, got)
            slack = 1 + n / revenue.PERCENTILE_ACCURACY
            assert lo - slack <= p * n <= hi + slack, (r["FK_DeptID"], p, got, lo, hi, n)
