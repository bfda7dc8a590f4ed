"""Type-2 history ("slowly changing dimension") without a MERGE statement.

A history table stores every version of every entity: its data columns, an insert
stamp, a modified stamp and a current flag.  Applying a batch:

* reduces the batch to one row per key (``latest_per_key``),
* pairs it with the current rows on the key,
* emits, per key, the unchanged current row, or the expired old row plus the new
  current row, or just the new row, through one ``inline`` over a filtered array,
* passes expired rows and NULL-key rows through untouched, and
* adds NULL-key batch rows unless an identical row is already stored.

NULL keys are kept out of the join: they never match and would all hash to a single
shuffle partition.  The current side holds one row per key and the batch side is
reduced to one row per key, so the join has no skewed key whatever the input's skew.

The functions are pure: they take the stored table as a DataFrame and return the new
table.  Callers write the result to a new location and read it back, which also
truncates lineage between batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.functions.dates import ts_literal
from medledger.operators.reduce import latest_per_key


@dataclass(frozen=True)
class HistorySpec:
    """How one entity is versioned.

    ``columns`` are the data columns in table order, the key included; the three audit
    columns follow them.  ``order_by`` is the batch's recency column.  ``stamp_type``
    is ``timestamp`` or ``date``.
    """

    key: str
    columns: tuple[str, ...]
    order_by: str | None = None
    inserted: str = "audit_insertdate"
    modified: str = "audit_modifieddate"
    current: str = "is_current"
    stamp_type: str = "timestamp"

    @property
    def tracked(self) -> tuple[str, ...]:
        """Columns whose change makes a new version: all data columns but the key."""
        return tuple(c for c in self.columns if c != self.key)

    @property
    def all_columns(self) -> tuple[str, ...]:
        return (*self.columns, self.inserted, self.modified, self.current)

    def stamp(self, run_ts: dt.datetime | dt.date) -> Column:
        if self.stamp_type == "date":
            day = run_ts.date() if isinstance(run_ts, dt.datetime) else run_ts
            return F.lit(day)
        if not isinstance(run_ts, dt.datetime):
            run_ts = dt.datetime(run_ts.year, run_ts.month, run_ts.day)
        return ts_literal(run_ts)


def _differs(old: str, new: str, null_safe: bool) -> Column:
    a, b = F.col(old), F.col(new)
    if null_safe:
        return ~a.eqNullSafe(b)
    # Only a change between two non-NULL values counts; a change to or from NULL is
    # missed, as a plain SQL ``!=`` would miss it.
    return F.coalesce(a != b, F.lit(False))


def first_load(batch: DataFrame, spec: HistorySpec, run_ts) -> DataFrame:
    """Load a batch into an empty history table: every kept row is current."""
    stamp = spec.stamp(run_ts)
    reduced = latest_per_key(batch, spec.key, spec.columns, spec.order_by)
    return reduced.select(
        *spec.columns,
        stamp.alias(spec.inserted),
        stamp.alias(spec.modified),
        F.lit(True).alias(spec.current),
    )


def _recency(prefix: str, spec: HistorySpec) -> Column:
    """Sortable (has date, date, completeness) of a stored or incoming version."""
    at = F.col(f"{prefix}.{spec.order_by}")
    filled = F.lit(0)
    for c in spec.columns:
        filled = filled - F.col(f"{prefix}.{c}").isNull().cast("int")
    return F.struct(at.isNotNull().alias("has"), at.alias("at"), filled.alias("filled"))


def _pair_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stored current versions ``(_k, _t)`` paired with batch rows ``(_k, _b)`` by key.

    Every key of either side appears once, with NULL for the missing side.  A full outer
    join would say the same but can never be broadcast.  Here the stored table is read
    through a left join, and the batch keys it lacks are found from its key column alone,
    so that Spark may broadcast a batch whose measured size is small.
    """
    stored = old.join(new, "_k", "left")
    hit = old.select("_k").join(new.select("_k"), "_k", "left_semi")
    fresh = new.join(hit, "_k", "left_anti").select(
        "_k", F.lit(None).cast(old.schema["_t"].dataType).alias("_t"), "_b"
    )
    return stored.unionByName(fresh)


def apply_batch(
    target: DataFrame,
    batch: DataFrame,
    spec: HistorySpec,
    run_ts,
    null_safe: bool = True,
    only_newer: bool = False,
    reduced: bool = False,
) -> DataFrame:
    """The history table after applying ``batch`` at ``run_ts``.

    ``null_safe=False`` reproduces the plain ``!=`` change test, under which a value
    appearing in or vanishing from a column is not a change.  With ``only_newer`` an
    incoming row replaces the current version only when it is more recent by the
    spec's ``order_by`` column (NULL oldest) or as recent and more complete; older
    arrivals are dropped.  That makes the result independent of arrival order.

    Both inputs are read more than once: pass written tables, not long plans.  ``reduced``
    tells that the batch has gone through ``latest_per_key`` already, as ``first_load``'s rows
    have, so that it isn't shuffled and sorted again for every read.
    """
    key, cols, stamp = spec.key, list(spec.columns), spec.stamp(run_ts)
    is_open = F.coalesce(F.col(spec.current), F.lit(False)) & F.col(key).isNotNull()
    untouched = target.filter(~is_open).select(*spec.all_columns)

    incoming = batch.filter(F.col(key).isNotNull())
    open_rows = target.filter(is_open)
    incoming_unkeyed = batch.filter(F.col(key).isNull()).select(*cols)
    if not reduced:
        incoming = latest_per_key(incoming, key, cols, spec.order_by)
        incoming_unkeyed = incoming_unkeyed.dropDuplicates()

    old = open_rows.select(F.col(key).alias("_k"), F.struct(*spec.all_columns).alias("_t"))
    new = incoming.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b"))
    joined = _pair_versions(old, new)

    differs = F.lit(False)
    for c in spec.tracked:
        differs = differs | _differs(f"_t.{c}", f"_b.{c}", null_safe)
    has_old, has_new = F.col("_t").isNotNull(), F.col("_b").isNotNull()
    if only_newer:
        differs = differs & (_recency("_b", spec) > _recency("_t", spec))
    changed = has_old & has_new & differs

    expired = F.struct(
        *[F.col(f"_t.{c}").alias(c) for c in cols],
        F.col(f"_t.{spec.inserted}").alias(spec.inserted),
        stamp.alias(spec.modified),
        F.lit(False).alias(spec.current),
    )
    added = F.struct(
        *[F.col(f"_b.{c}").alias(c) for c in cols],
        stamp.alias(spec.inserted),
        stamp.alias(spec.modified),
        F.lit(True).alias(spec.current),
    )
    kept = F.when(changed, expired).when(has_old, F.col("_t"))
    inserted = F.when(has_new & (~has_old | changed), added)
    merged = joined.select(
        F.inline(F.filter(F.array(kept, inserted), lambda r: r.isNotNull()))
    )

    stored_unkeyed = (
        target.filter(F.col(key).isNull())
        .select(*[F.col(c).alias(f"_s_{c}") for c in cols])
        .dropDuplicates()
    )
    same_row = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols]
    new_unkeyed = incoming_unkeyed.join(stored_unkeyed, same_row, "left_anti").select(
        *cols,
        stamp.alias(spec.inserted),
        stamp.alias(spec.modified),
        F.lit(True).alias(spec.current),
    )
    return untouched.unionByName(merged).unionByName(new_unkeyed)


def history_of_batches(rows: DataFrame, loaded: str, spec: HistorySpec) -> DataFrame:
    """The history that loading many batches one by one leaves, found in one pass.

    ``loaded`` is the column with the time of the row's batch.  Each batch gives a key at
    most one version, so even a key with very many rows is a short list when its versions
    are compared; the rest is cut where it is read.
    """
    key, cols = spec.key, list(spec.columns)
    slot = F.when(F.col(key).isNotNull(), F.struct(loaded, key))
    latest = latest_per_key(rows.withColumn("_slot", slot), "_slot", [*cols, loaded, "_slot"], spec.order_by)
    by_time = Window.partitionBy(key).orderBy(loaded)
    values = F.struct(*spec.tracked)
    versions = (
        latest.filter(F.col(key).isNotNull())
        .withColumn("_same", F.lag(values).over(by_time).eqNullSafe(values))
        .filter(~F.col("_same"))
        .withColumn("_next", F.lead(loaded).over(by_time))
    )
    unkeyed = latest.filter(F.col(key).isNull()).groupBy(*cols).agg(F.min(loaded).alias(loaded))
    return versions.unionByName(unkeyed, allowMissingColumns=True).select(
        *cols,
        F.col(loaded).alias(spec.inserted),
        F.coalesce("_next", loaded).alias(spec.modified),
        F.col("_next").isNull().alias(spec.current),
    )


def as_of(history: DataFrame, spec: HistorySpec, instant) -> DataFrame:
    """The versions that were current at ``instant`` (a point-in-time view)."""
    at = spec.stamp(instant)
    return history.filter(
        (F.col(spec.inserted) <= at) & (F.col(spec.current) | (F.col(spec.modified) > at))
    )


def current_rows(history: DataFrame, spec: HistorySpec) -> DataFrame:
    return history.filter(F.col(spec.current))


def change_log(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per changed key, the tracked columns that differ between its two versions.

    Only keys with exactly one expired and one current version are compared.  One
    aggregation collects both versions per key (combined map-side), so no self-join
    is needed.
    """
    tracked = list(spec.tracked)
    cur = F.col(spec.current)
    versions = (
        history.filter(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(
            F.count_if(~cur).alias("_expired"),
            F.count_if(cur).alias("_current"),
            F.max(F.when(~cur, F.struct(*tracked))).alias("_old"),
            F.max(F.when(cur, F.struct(*tracked))).alias("_new"),
        )
        .filter((F.col("_expired") == 1) & (F.col("_current") == 1))
    )
    names = F.array(
        *[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in tracked]
    )
    return versions.select(
        F.col(spec.key), F.explode(F.filter(names, lambda n: n.isNotNull())).alias("column_name")
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    columns: Sequence[str],
    compare: Sequence[str],
    take_from_batch: Sequence[str],
    set_on_change: Mapping[str, Column],
) -> DataFrame:
    """Update rows in place when a compared column changes, and add unknown keys.

    For a key present on both sides whose ``compare`` columns differ (NULL equal to
    NULL), the ``take_from_batch`` columns come from the batch, ``set_on_change``
    columns get the given values, and the rest keep the stored values.  Keys only in
    the batch are copied whole; keys only in the table are untouched.  No history is
    kept.  Both sides are first reduced to one row per key.
    """
    cols = list(columns)
    t = latest_per_key(target.filter(F.col(key).isNotNull()), key, cols)
    b = latest_per_key(batch.filter(F.col(key).isNotNull()), key, cols)
    joined = t.select(F.col(key).alias("_k"), F.struct(*cols).alias("_t")).join(
        b.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b")), "_k", "full_outer"
    )
    has_old, has_new = F.col("_t").isNotNull(), F.col("_b").isNotNull()
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_t.{c}").eqNullSafe(F.col(f"_b.{c}"))
    changed = has_old & has_new & differs

    def pick(c: str) -> Column:
        if c in set_on_change:
            on_change = set_on_change[c]
        elif c in take_from_batch:
            on_change = F.col(f"_b.{c}")
        else:
            on_change = F.col(f"_t.{c}")
        return (
            F.when(~has_old, F.col(f"_b.{c}"))
            .when(changed, on_change)
            .otherwise(F.col(f"_t.{c}"))
            .alias(c)
        )

    return joined.select(*[pick(c) for c in cols])
