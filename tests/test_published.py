"""The star schema under SQL names."""

from __future__ import annotations

from medledger.plans import gold, published, reports


def test_named_tables_match_their_jobs_after_publishing_twice(spark, small_dir):
    published.gold_tables_by_name(spark, small_dir)
    found = published.gold_tables_by_name(spark, small_dir).collect()
    assert {r["table_name"] for r in found} == {f"gold.{name}" for name in gold.STAR_TABLES}
    for name in ("fact_transactions", "dim_patient"):
        rows = getattr(gold, f"gold_{name}")(spark, small_dir)
        kinds = dict(rows.dtypes)
        data = rows.toPandas()
        expected = [
            (f"gold.{name}", c, i + 1, kinds[c], len(data), int(data[c].isna().sum())) for i, c in enumerate(rows.columns)
        ]
        assert sorted(tuple(r) for r in found if r["table_name"] == f"gold.{name}") == sorted(expected)
    report = reports.charges_by_provider_department_report(spark, small_dir)
    by_name = spark.sql("SELECT * FROM gold.charges_by_provider_department")
    assert sorted(map(str, by_name.collect())) == sorted(map(str, report.collect()))


def test_empty_table_still_lists_its_columns(spark, tmp_path):
    spark.createDataFrame([], "a string, b date").createOrReplaceTempView("nothing_here")
    found = [tuple(r) for r in published.column_profile(spark, "nothing_here").collect()]
    assert found == [("nothing_here", "a", 1, "string", 0, 0), ("nothing_here", "b", 2, "date", 0, 0)]
