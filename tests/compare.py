"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "emr_transactions", "emr_encounters", "emr_patients", "emr_providers", "emr_departments",
    "claims_landing", "cpt_landing", "registry_responses", "code_nodes", "load_config", "load_logs",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(map(_norm, v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(map(_norm, v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 4) + 0.0
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False) -> None:
    """Fail when the Spark result and the SQL result differ as bags of rows.

    Column names must match exactly, in order.
    """
    cols, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = spark_df.collect()
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in actual]
        want = [tuple(_norm(v) for v in r) for r in expected]
        assert got == want
        return
    a, e = normalise(actual), normalise(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{sum((e - a).values())} rows missing, {sum((a - e).values())} extra;\n"
            f"missing e.g. {missing}\nextra e.g. {extra}"
        )


# Tables of which the latest row per key counts: the key, and what makes a row later.
LATEST = {
    "emr_transactions": ("TransactionID, datasource", "ModifiedDate"),
    "emr_encounters": ("EncounterID, datasource", "ModifiedDate"),
    "emr_patients": ("PatientID, datasource", "if(datasource = 'hos-a', ModifiedDate, Updated_Date)"),
    "claims_landing": ("ClaimID, contains(source_file, 'hospital1')", "TRY_CAST(trim(ModifiedDate) AS DATE)"),
    "cpt_landing": ("cpt_codes", "1"),
}


def write_without_ties(folder: str, target: str) -> None:
    """Copy the tables, keeping one of different rows that tie as a key's latest.

    A job may keep any one of them, so only without them is its result fixed.  Exact
    copies, earlier versions and rows without a key stay.
    """
    con = duckdb.connect()
    for t in TABLES:
        rows = f"read_parquet('{Path(folder) / t}.parquet')"
        pick = ""
        if t in LATEST:
            key, later = LATEST[t]
            columns = [f'"{c[0]}"' for c in con.execute(f"DESCRIBE SELECT * FROM {rows}").fetchall()]
            nulls = " + ".join(f"({c} IS NULL)::int" for c in columns)
            pick = f"""QUALIFY {key.split(",")[0]} IS NULL
                OR dense_rank() OVER (PARTITION BY {key}, {later}, {nulls} ORDER BY {", ".join(columns)}) = 1"""
        con.execute(f"COPY (SELECT * FROM {rows} {pick}) TO '{Path(target) / t}.parquet' (FORMAT parquet)")
