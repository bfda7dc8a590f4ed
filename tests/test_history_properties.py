"""Properties of type-2 history over random batches (NULLs and repeated keys included)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medledger.operators.history import HistorySpec, apply_batch, first_load

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 1, 1, tzinfo=UTC)
T2 = dt.datetime(2025, 2, 1, tzinfo=UTC)
T3 = dt.datetime(2025, 3, 1, tzinfo=UTC)

SPEC = HistorySpec(
    key="k", columns=("k", "v", "w", "modified"), order_by="modified",
)
SCHEMA = "k string, v string, w string, modified date"

# Few distinct values, so keys repeat within a batch and values collide across batches.
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
values = st.one_of(st.none(), st.sampled_from(["x", "y"]))
dates = st.one_of(st.none(), st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 6, 1)]))
rows = st.lists(st.tuples(keys, values, values, dates), max_size=8)


def _rows(df):
    return sorted(
        (tuple(r) for r in df.select(*SPEC.all_columns).collect()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=rows, second=rows, third=rows)
def test_history_invariants(spark, first, second, third):
    b1, b2, b3 = (spark.createDataFrame(r, SCHEMA) for r in (first, second, third))
    stored = first_load(b1, SPEC, T1)
    after2 = apply_batch(stored, b2, SPEC, T2)
    after3 = apply_batch(after2, b3, SPEC, T3)

    # At most one current version per non-NULL key, and every key ever seen has one.
    cur = after3.filter(F.col("is_current") & F.col("k").isNotNull())
    assert cur.groupBy("k").count().filter("count > 1").count() == 0
    seen = {r[0] for r in first + second + third if r[0] is not None}
    assert {r["k"] for r in cur.select("k").collect()} == seen

    # Expired versions are never changed or dropped by a later batch.
    expired2 = [r for r in _rows(after2) if r[-1] is False]
    expired3 = _rows(after3)
    for r in expired2:
        assert r in expired3

    # Applying the same batch again changes nothing.
    assert _rows(apply_batch(after3, b3, SPEC, T3)) == _rows(after3)
