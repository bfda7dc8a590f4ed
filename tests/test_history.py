"""Type-2 history on small hand-built batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medledger.operators.history import HistorySpec, apply_batch, as_of, change_log, first_load, upsert
from medledger.operators.reduce import latest_per_key

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 1, 1, tzinfo=UTC)
T2 = dt.datetime(2025, 2, 1, tzinfo=UTC)

SPEC = HistorySpec(key="code", columns=("code", "category", "description", "is_quarantined"))
SCHEMA = "code string, category string, description string"


def batch(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("is_quarantined", F.col("code").isNull() | F.col("description").isNull())


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def stored(df):
    return sorted(
        (
            (r["code"], r["category"], r["description"], r["audit_insertdate"], r["audit_modifieddate"], r["is_current"])
            for r in df.collect()
        ),
        key=_order,
    )


FIRST = [
    ("100", "lab", "panel"),
    ("200", "lab", "swab"),
    ("300", None, "scan"),
    ("400", "lab", "assay"),
    ("500", "lab", "smear"),
    (None, "lab", "orphan"),
]
SECOND = [
    ("100", "lab", "panel"),
    ("200", "lab", "culture"),
    ("300", "imaging", "scan"),
    ("400", "lab", None),
    ("600", "lab", "count"),
    ("700", "lab", "a"),
    ("700", "lab", "b"),
    (None, "lab", "orphan"),
]


def run_two(spark, null_safe=True):
    t = first_load(batch(spark, FIRST), SPEC, T1)
    return apply_batch(t, batch(spark, SECOND), SPEC, T2, null_safe=null_safe)


def t1():
    return T1.replace(tzinfo=None)


def t2():
    return T2.replace(tzinfo=None)


def versions(rows, code):
    return [r for r in rows if r[0] == code]


def test_history_outcomes_null_safe(spark):
    rows = stored(run_two(spark))
    assert versions(rows, "100") == [("100", "lab", "panel", t1(), t1(), True)]
    assert sorted(versions(rows, "200"), key=_order) == sorted([
        ("200", "lab", "culture", t2(), t2(), True),
        ("200", "lab", "swab", t1(), t2(), False),
    ], key=_order)
    # A value appearing where there was NULL is a change.
    assert len(versions(rows, "300")) == 2
    # The new current version is quarantined; the old good one is expired.
    assert sorted(r[5] for r in versions(rows, "400")) == [False, True]
    assert versions(rows, "500") == [("500", "lab", "smear", t1(), t1(), True)]
    assert versions(rows, "600") == [("600", "lab", "count", t2(), t2(), True)]
    # Several rows for one new key: exactly one is kept.
    assert len(versions(rows, "700")) == 1
    # An identical NULL-key row is not added again.
    assert len(versions(rows, None)) == 1


def test_plain_inequality_misses_changes_from_null(spark):
    rows = stored(run_two(spark, null_safe=False))
    assert versions(rows, "300") == [("300", None, "scan", t1(), t1(), True)]
    assert len(versions(rows, "200")) == 2


def test_one_current_row_per_key_and_rerun_changes_nothing(spark):
    once = run_two(spark)
    twice = apply_batch(once, batch(spark, SECOND), SPEC, T2)
    assert stored(once) == stored(twice)
    per_key = once.filter(F.col("is_current") & F.col("code").isNotNull()).groupBy("code").count()
    assert per_key.filter("count > 1").count() == 0


def test_expired_rows_never_change(spark):
    once = run_two(spark)
    third = batch(spark, [("200", "lab", "gram stain")])
    later = apply_batch(once, third, SPEC, dt.datetime(2025, 3, 1, tzinfo=UTC))
    expired_before = {r for r in stored(once) if not r[5]}
    expired_after = {r for r in stored(later) if not r[5]}
    assert expired_before <= expired_after


def test_result_does_not_depend_on_partitioning(spark):
    base = stored(run_two(spark))
    t = first_load(batch(spark, FIRST).repartition(5), SPEC, T1)
    other = apply_batch(t.repartition(3), batch(spark, SECOND).repartition(7), SPEC, T2)
    assert stored(other) == base


def test_a_reduced_batch_is_not_reduced_again(spark):
    start = first_load(batch(spark, FIRST), SPEC, T1).localCheckpoint()
    reduced = first_load(batch(spark, SECOND), SPEC, T2).select(*SPEC.columns).localCheckpoint()
    out = apply_batch(start, reduced, SPEC, T2, reduced=True)
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()
    assert stored(out) == stored(run_two(spark))


@pytest.mark.parametrize("null_safe", [True, False])
def test_broadcast_and_shuffled_merges_agree(spark, null_safe):
    def merged():
        t = first_load(batch(spark, FIRST), SPEC, T1)
        out = apply_batch(t, batch(spark, SECOND), SPEC, T2, null_safe=null_safe)
        # Spark can never broadcast a full outer join.
        assert "FullOuter" not in out._jdf.queryExecution().executedPlan().toString()
        return stored(out)

    broadcast = merged()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert merged() == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_small_batch_next_to_large_table(spark):
    many = [(f"{i:04d}", "lab", f"item {i}") for i in range(200)]
    t = first_load(batch(spark, many), SPEC, T1)
    small = batch(spark, [("0001", "lab", "changed"), ("9999", "lab", "new")])
    out = apply_batch(t, small, SPEC, T2)
    rows = stored(out)
    assert len(rows) == 202
    assert sorted((r[2], r[5]) for r in versions(rows, "0001")) == [("changed", True), ("item 1", False)]
    assert versions(rows, "9999") == [("9999", "lab", "new", t2(), t2(), True)]


def test_as_of_returns_table_as_it_stood(spark):
    history = run_two(spark)
    before = as_of(history, SPEC, dt.datetime(2025, 1, 15, tzinfo=UTC))
    first = first_load(batch(spark, FIRST), SPEC, T1)
    assert sorted((r[:3] for r in stored(before)), key=_order) == sorted((r[:3] for r in stored(first)), key=_order)


def test_change_log_names_changed_columns(spark):
    log = {(r["code"], r["column_name"]) for r in change_log(run_two(spark), SPEC).collect()}
    assert ("200", "description") in log
    assert ("300", "category") in log
    assert ("400", "description") in log and ("400", "is_quarantined") in log
    assert not any(code == "100" for code, _ in log)


def test_only_newer_ignores_older_arrivals(spark):
    spec = HistorySpec(key="k", columns=("k", "v", "at"), order_by="at")
    schema = "k string, v string, at date"
    newer = spark.createDataFrame([("a", "new", dt.date(2024, 5, 1))], schema)
    older = spark.createDataFrame([("a", "old", dt.date(2024, 1, 1))], schema)
    t = first_load(newer, spec, T1)
    after = apply_batch(t, older, spec, T2, only_newer=True)
    assert [(r["v"], r["is_current"]) for r in after.collect()] == [("new", True)]
    t = first_load(older, spec, T1)
    after = apply_batch(t, newer, spec, T2, only_newer=True)
    assert sorted((r["v"], r["is_current"]) for r in after.collect()) == [("new", True), ("old", False)]


def test_latest_per_key_prefers_dated_then_complete_rows(spark):
    schema = "k string, a string, at date"
    rows = [
        ("x", "undated", None),
        ("x", "old", dt.date(2024, 1, 1)),
        ("x", None, dt.date(2024, 6, 1)),
        ("x", "new", dt.date(2024, 6, 1)),
        ("y", "only", None),
        (None, "n", None),
        (None, "n", None),
        (None, "m", None),
    ]
    # One key repeated many times must still reduce to one row.
    rows += [("hot", "copy", dt.date(2024, 1, 1))] * 500
    out = latest_per_key(spark.createDataFrame(rows, schema), "k", ["k", "a", "at"], "at").collect()
    got = sorted((r["k"] or "", r["a"]) for r in out)
    assert got == [("", "m"), ("", "n"), ("hot", "copy"), ("x", "new"), ("y", "only")]


def test_upsert_marks_revised_codes(spark):
    cols = ("code", "kind", "text", "inserted", "updated", "current")
    schema = "code string, kind string, text string, inserted date, updated date, current boolean"
    d1, d2 = dt.date(2025, 7, 1), dt.date(2025, 8, 1)
    table = spark.createDataFrame([("A", "T", "old", d1, d1, True), ("B", "T", "same", d1, d1, True)], schema)
    incoming = spark.createDataFrame(
        [("A", "T", "new", d2, d2, True), ("B", "T", "same", d2, d2, True), ("C", "T", "added", d2, d2, True)], schema
    )
    out = upsert(
        table, incoming, "code", cols, ["text"], ["text"], {"updated": F.lit(d2), "current": F.lit(False)}
    )
    got = {r["code"]: tuple(r) for r in out.collect()}
    assert got["A"] == ("A", "T", "new", d1, d2, False)
    assert got["B"] == ("B", "T", "same", d1, d1, True)
    assert got["C"] == ("C", "T", "added", d2, d2, True)


@pytest.mark.parametrize("null_safe", [True, False])
def test_first_load_keeps_identical_null_key_rows_once(spark, null_safe):
    rows = [(None, "lab", "orphan"), (None, "lab", "orphan"), (None, None, "orphan")]
    t = first_load(batch(spark, rows), SPEC, T1)
    assert t.count() == 2
    again = apply_batch(t, batch(spark, rows), SPEC, T2, null_safe=null_safe)
    assert again.count() == 2


def test_stored_batches_write_expired_versions_once(spark, tmp_path):
    from medledger.plans.backfill import replay
    from medledger.sources.history_store import read_current

    root = str(tmp_path / "codes")
    third = batch(spark, [("200", "lab", "gram stain"), ("800", "lab", "stain")])
    t3 = dt.datetime(2025, 3, 1, tzinfo=UTC)
    history = replay(
        [(batch(spark, FIRST), T1), (batch(spark, SECOND), T2), (third, t3)], SPEC, str(root)
    )
    # Same versions as applying each batch to the whole in-memory table.
    whole = apply_batch(run_two(spark), third, SPEC, t3)
    assert stored(history) == stored(whole)
    # Batch 3 stored only the one version it expired; older expired versions stay put.
    expired_3 = spark.read.parquet(f"{root}/batch=3/is_current=false")
    assert [r["description"] for r in expired_3.collect()] == ["culture"]
    current = read_current(spark, root, 3, SPEC)
    assert stored(current) == [r for r in stored(whole) if r[5]]


def test_reduction_limits_each_key_before_the_shuffle(spark):
    df = batch(spark, FIRST + SECOND).repartition(3)
    reduced = latest_per_key(df, "code", SPEC.columns)
    plan = reduced._jdf.queryExecution().executedPlan().toString()
    # A partial per-key limit sits below the exchange, so a hot key is cut down in
    # every map task before it is shuffled.
    below_exchange = plan[plan.index("Exchange hashpartitioning"):]
    assert "WindowGroupLimit" in below_exchange
    assert reduced.filter(F.col("code").isNotNull()).groupBy("code").count().filter("count > 1").count() == 0


def test_reduction_moves_only_the_columns_that_a_report_needs(spark, small_dir):
    from medledger.plans import gold

    totals = gold.fact_from_raw(spark, small_dir).groupBy("FK_ProviderID").agg(F.sum("Amount"))
    node = totals._jdf.queryExecution().sparkPlan()
    while node.nodeName() != "Window":
        node = node.children().head()
    moved = node.children().head().output().mkString(" ")
    assert "Amount#" in moved and "ProviderID#" in moved
    assert "VisitType" not in moved and "MedicaidID" not in moved


def test_tied_rows_give_one_whole_row_whatever_the_partitioning(spark):
    rows = [("a", "x", "1"), ("a", "y", "2"), ("a", "z", None), (None, "x", None), (None, "x", None), (None, None, "x")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    got = {n: sorted(map(tuple, latest_per_key(df.repartition(n), "k", df.columns).collect()), key=str) for n in (1, 5)}
    assert got[1] == got[5]
    assert [r for r in got[1] if r[0]] in ([("a", "x", "1")], [("a", "y", "2")])
    # Rows without a key only lose copies.
    assert sorted((r for r in got[1] if not r[0]), key=str) == sorted([(None, "x", None), (None, None, "x")], key=str)
