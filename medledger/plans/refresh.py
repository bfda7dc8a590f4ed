"""The daily run from sources to gold, and recovery of a lost history.

A refresh copies what changed since the last logged load into bronze, unites the
hospitals' extracts by column name, merges them into the stored silver histories,
replaces the provider and department snapshots, and publishes the billing tables again.
A hospital whose load is switched off keeps the rows that it has.

Should a silver history be lost, ``history_from_archive`` rebuilds it from the extracts
that loads have left in bronze and its archive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import ts_literal
from medledger.operators.history import apply_batch, first_load, history_of_batches
from medledger.plans import gold, ingest, silver
from medledger.sources import history_store
from medledger.sources.sinks import replace_table
from medledger.sources.tables import path_exists, read_table

HISTORIES = {
    "transactions": (silver.TRANSACTIONS, silver.shape_transactions),
    "encounters": (silver.ENCOUNTERS, silver.shape_encounters),
    "patients": (silver.PATIENTS, silver.shape_patients),
}
SNAPSHOTS = {"providers": silver.providers, "departments": silver.departments}


def start_histories(bronze: Mapping[str, DataFrame], silver_root: str, run_ts: dt.datetime) -> None:
    """Store the first version of every history below ``silver_root``, as load number 1."""
    for name, (spec, shape) in HISTORIES.items():
        history_store.write_batch(first_load(shape(bronze[name]), spec, run_ts), f"{silver_root}/{name}", 1, spec)


def refresh(
    spark: SparkSession, source_dir: str, config: DataFrame, audit_path: str, root: str, load: int, run_ts: dt.datetime
) -> dict[str, DataFrame]:
    """Load number ``load`` from the sources to gold; returns the gold tables by name.

    Bronze, silver and gold lie below ``root``.  Repeating a load that stopped is safe:
    it reads what load ``load - 1`` stored and replaces what it had written itself.
    """
    bronze, stored = f"{root}/bronze", f"{root}/silver"
    entries = ingest.planned_entries(spark, source_dir, config, spark.read.parquet(audit_path))
    ingest.run_metadata_load(spark, source_dir, config, audit_path, bronze, run_ts)

    def extracts(name: str, of: list[ingest.LoadEntry]) -> list[DataFrame]:
        paths = {ingest.extract_path(bronze, e) for e in of if ingest.source_table(e.tablename) == f"emr_{name}"}
        found = [spark.read.parquet(p) for p in sorted(paths) if path_exists(spark, p)]
        return found or [read_table(spark, source_dir, f"emr_{name}").limit(0)]

    for name, (spec, shape) in HISTORIES.items():
        current = history_store.read_current(spark, f"{stored}/{name}", load - 1, spec)
        merged = apply_batch(current, shape(extracts(name, entries)), spec, run_ts)
        history_store.write_batch(merged, f"{stored}/{name}", load, spec)

    # A snapshot is whole only with the last extract of every hospital, loaded today or not.
    known = ingest.planned_entries(spark, source_dir, config.withColumn("is_active", F.lit(1)), spark.read.parquet(audit_path))
    snapshots = gold.write_all(stored, {
        name: lambda name=name, shape=shape: shape(extracts(name, known)) for name, shape in SNAPSHOTS.items()
    })

    def current_rows(name: str) -> DataFrame:
        return history_store.read_current(spark, f"{stored}/{name}", load, HISTORIES[name][0])

    return gold.write_all(f"{root}/gold", {
        "fact_transactions": lambda: gold.fact_transactions(current_rows("transactions"), run_ts),
        "dim_patient": lambda: gold.dim_patient(current_rows("patients")),
        "dim_provider": lambda: gold.dim_provider(snapshots["providers"]),
        "dim_department": lambda: gold.dim_department(snapshots["departments"]),
    })


def _loaded(stamp: Column) -> Column:
    """The time in an archive folder's name, as a timestamp."""
    parts = F.regexp_replace(stamp, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(\d{6})$", "$1-$2-$3T$4:$5:$6.$7Z")
    return parts.cast("timestamp")


def history_from_archive(spark: SparkSession, bronze_root: str, name: str, target: str) -> DataFrame:
    """Rebuild the history ``name`` from all extracts below ``bronze_root`` and write it to ``target``.

    Archived extracts tell when they were loaded by their folders, and those of the last
    loads, which no later one has archived yet, by the note beside them.  All are read at
    once.  Extracts of one run count as one load, whichever hospital they are from.
    """
    spec, shape = HISTORIES[name]
    file = F.col("_metadata.file_path")
    found = []
    if path_exists(spark, archived := f"{bronze_root}/*/archive/*/*/*/*/{name}"):
        stamp = F.regexp_extract(file, r"/archive/\d{4}/\d\d/\d\d/(\d{8}T\d{12})", 1)
        found.append(spark.read.parquet(archived).select("*", _loaded(stamp).alias("_loaded")))
    if path_exists(spark, notes := ingest.run_note_path(bronze_root, "*", name)):
        runs = spark.read.parquet(notes).select(F.regexp_extract(file, r"([^/]+)/runs/[^/]+/[^/]+$", 1), "run").collect()
        for folder, run in runs:  # one for each hospital
            if path_exists(spark, extract := f"{bronze_root}/{unquote(folder)}/{name}"):
                found.append(spark.read.parquet(extract).withColumn("_loaded", ts_literal(dt.datetime.fromisoformat(run))))
    if not found:
        raise FileNotFoundError(f"no extract of {name} below {bronze_root}")
    return replace_table(history_of_batches(shape(found, also=("_loaded",)), "_loaded", spec), target)
