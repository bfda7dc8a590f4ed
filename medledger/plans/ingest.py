"""Config-driven ingestion into bronze.

A load config lists one entry per source table: its hospital, table, load type
(``Full`` or ``Incremental``), watermark column and target folder.  A metadata load:

1. keeps the active entries (``is_active = 1``),
2. finds, per entry, the date the last logged load ran (``1900-01-01`` if never),
3. copies the entry's rows: every row for a full load, rows whose watermark column is
   on or after that date for an incremental one (a NULL watermark never loads),
4. keeps the previous run's extract under ``archive/yyyy/MM/dd`` before replacing it, in a
   folder that tells when that extract had been loaded, and
5. appends one audit row per completed entry, with the rows counted as they were written.

Only the config and its per-entry watermarks are collected to the driver (one row
per source table); the copies themselves run as Spark jobs, several at a time.  An
extract is always replaced, never appended to, and an entry already logged for this
run is skipped, so a load stopped part-way can simply be started again.

Source tables are read from a folder of tables named ``emr_<table>`` (for a config
table name ``dbo.<table>``); ``sources.jdbc`` reads the same tables from a database.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import ts_literal, utc_date
from medledger.plans.settings import CLAIM_PATH_TAGS, RUN_TS
from medledger.sources.landing import normalize_headers, tag_claims
from medledger.sources.sinks import append_rows, replace_table, write_parquet
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import path_exists, read_table, table_exists

NEVER_LOADED = dt.date(1900, 1, 1)
AUDIT_SCHEMA = (
    "data_source string, tablename string, numberofrowscopied bigint, "
    "watermarkcolumnname string, loaddate timestamp"
)
AUDIT_COLUMNS = ("data_source", "tablename", "numberofrowscopied", "watermarkcolumnname", "loaddate")
# Loads run at once; each is an independent Spark job.
PARALLEL_LOADS = 4
#: How archive folders state the time (UTC) at which an extract was loaded.
STAMP = "%Y%m%dT%H%M%S%f"


def active_entries(config: DataFrame) -> DataFrame:
    """Config rows switched on; 0 and NULL both mean off.  Text is kept as is."""
    return config.filter(F.col("is_active") == 1)


def last_loaded(config: DataFrame, load_logs: DataFrame) -> DataFrame:
    """Per config entry, the UTC date of its latest logged load, else 1900-01-01.

    Matching on hospital and table name is exact; loads that copied nothing count.
    """
    latest = load_logs.groupBy("data_source", "tablename").agg(F.max("loaddate").alias("_last"))
    entries = config.select("datasource", "tablename").distinct()
    joined = entries.join(
        latest,
        (entries["datasource"] == latest["data_source"]) & (entries["tablename"] == latest["tablename"]),
        "left",
    )
    return joined.select(
        entries["datasource"],
        entries["tablename"],
        F.coalesce(utc_date(F.col("_last")), F.lit(NEVER_LOADED)).alias("last_fetched_date"),
    )


def source_table(tablename: str) -> str:
    """Raw table holding a config table name: ``dbo.transactions`` -> ``emr_transactions``."""
    return "emr_" + tablename.split(".", 1)[-1]


def incremental_rows(rows: DataFrame, column: str, since: dt.date) -> DataFrame:
    """Rows whose watermark ``column`` is on or after ``since``; the filter reaches
    the source scan, so only those rows are read."""
    return rows.filter(F.col(column) >= F.lit(since))


@dataclass(frozen=True)
class LoadEntry:
    datasource: str
    tablename: str
    loadtype: str
    watermark: str | None
    targetpath: str
    since: dt.date

    @property
    def incremental(self) -> bool:
        return self.loadtype == "Incremental"

    @property
    def watermark_text(self) -> str:
        return (self.watermark or "") if self.incremental else ""


def planned_entries(spark: SparkSession, source_dir: str, config: DataFrame, load_logs: DataFrame):
    """Active entries naming a supplied table, each with its watermark date."""
    since = last_loaded(config, load_logs)
    rows = (
        active_entries(config)
        .join(since, ["datasource", "tablename"], "left")
        .select("datasource", "tablename", "loadtype", "watermark", "targetpath", "last_fetched_date")
        .distinct()
        .collect()
    )
    entries = [
        LoadEntry(r["datasource"], r["tablename"], r["loadtype"], r["watermark"], r["targetpath"],
                  r["last_fetched_date"] or NEVER_LOADED)
        for r in rows
    ]
    return sorted(
        (e for e in entries if table_exists(spark, source_dir, source_table(e.tablename))),
        key=lambda e: (e.datasource, e.tablename),
    )


def entry_rows(spark: SparkSession, source_dir: str, entry: LoadEntry) -> DataFrame:
    rows = read_table(spark, source_dir, source_table(entry.tablename)).filter(
        F.col("datasource") == F.lit(entry.datasource)
    )
    if entry.incremental:
        rows = incremental_rows(rows, entry.watermark, entry.since)
    return rows


def extract_path(bronze_root: str, entry: LoadEntry) -> str:
    return f"{bronze_root}/{entry.targetpath}/{entry.tablename.split('.', 1)[-1]}"


def archive_path(bronze_root: str, entry: LoadEntry, run_ts: dt.datetime, loaded: dt.datetime | None) -> str:
    """Where the run of ``run_ts`` keeps the extract that it replaces.

    The folder below the day tells when that extract was loaded.  If nobody knows, it
    gets the time of the run that found it.
    """
    table = entry.tablename.split(".", 1)[-1]
    moment = loaded or run_ts
    moment = moment.astimezone(dt.timezone.utc) if moment.tzinfo else moment
    stamp = moment.strftime(STAMP) + ("" if loaded else "-found")
    return f"{bronze_root}/{entry.targetpath}/archive/{run_ts:%Y/%m/%d}/{stamp}/{table}"


def run_note_path(bronze_root: str, targetpath: str, table: str) -> str:
    """Where an extract's folder notes which run wrote it."""
    return f"{bronze_root}/{targetpath}/runs/{table}"


def write_counted(rows: DataFrame, path: str) -> int:
    """Replace the extract at ``path``; the rows are counted while they are written."""
    seen = Observation()
    write_parquet(rows.observe(seen, F.count(F.lit(1)).alias("copied")), path)
    return seen.get["copied"]


def extract_entry(
    spark: SparkSession, source_dir: str, bronze_root: str, entry: LoadEntry, run_ts: dt.datetime
) -> int:
    """Copy one entry's rows to its bronze extract; returns the rows copied.

    An extract of another run is archived first.  Which run writes an extract is noted
    before the extract is touched, so a restarted run knows its own first attempt and
    never archives it.
    """
    target = extract_path(bronze_root, entry)
    note = run_note_path(bronze_root, entry.targetpath, entry.tablename.split(".", 1)[-1])
    run = run_ts.isoformat()
    noted = spark.read.parquet(note).first() if path_exists(spark, note) else None
    if path_exists(spark, target) and (noted is None or noted["run"] != run):
        loaded = dt.datetime.fromisoformat(noted["run"]) if noted else None
        write_parquet(spark.read.parquet(target), archive_path(bronze_root, entry, run_ts, loaded), "overwrite")
    write_parquet(spark.range(1).select(F.lit(run).alias("run")), note, "overwrite")
    return write_counted(entry_rows(spark, source_dir, entry), target)


def logged_this_run(spark: SparkSession, audit_path: str, run_ts: dt.datetime) -> set[tuple[str, str]]:
    if not path_exists(spark, audit_path):
        return set()
    done = spark.read.parquet(audit_path).filter(F.col("loaddate") == ts_literal(run_ts))
    return {(r["data_source"], r["tablename"]) for r in done.select("data_source", "tablename").distinct().collect()}


def log_load(spark: SparkSession, audit_path: str, entry: LoadEntry, copied: int, run_ts) -> None:
    row = spark.createDataFrame(
        [(entry.datasource, entry.tablename, copied, entry.watermark_text)],
        "data_source string, tablename string, numberofrowscopied bigint, watermarkcolumnname string",
    ).withColumn("loaddate", ts_literal(run_ts))
    append_rows(row.select(*AUDIT_COLUMNS), audit_path)


def seed_audit_log(load_logs: DataFrame, audit_path: str) -> None:
    """Start an audit log from past load records (the identity column is not kept)."""
    rows = load_logs.select(
        "data_source", "tablename", F.col("numberofrowscopied").cast("bigint").alias("numberofrowscopied"),
        "watermarkcolumnname", "loaddate",
    )
    write_parquet(rows, audit_path, "overwrite")


def run_metadata_load(
    spark: SparkSession,
    source_dir: str,
    config: DataFrame,
    audit_path: str,
    bronze_root: str,
    run_ts: dt.datetime = RUN_TS,
    only: set[tuple[str, str]] | None = None,
    log: bool = True,
) -> DataFrame:
    """Run every active entry not yet logged for ``run_ts``; returns this run's audit rows.

    ``only`` restricts the run to some (datasource, tablename) entries and
    ``log=False`` skips the audit rows; together they let an operator re-extract
    single tables by hand.
    """
    entries = planned_entries(spark, source_dir, config, spark.read.parquet(audit_path))
    done = logged_this_run(spark, audit_path, run_ts)
    todo = [
        e for e in entries
        if (e.datasource, e.tablename) not in done and (only is None or (e.datasource, e.tablename) in only)
    ]

    # Appends to one folder must not overlap: concurrent writers to the same output
    # path share the committer's staging folder.  Extracts write to separate paths.
    audit_lock = threading.Lock()

    def load(entry: LoadEntry) -> None:
        copied = extract_entry(spark, source_dir, bronze_root, entry, run_ts)
        if log:
            with audit_lock:
                log_load(spark, audit_path, entry, copied, run_ts)

    with ThreadPoolExecutor(max_workers=PARALLEL_LOADS) as pool:
        list(pool.map(load, todo))
    return audit_rows(spark, audit_path, run_ts)


def audit_rows(spark: SparkSession, audit_path: str, run_ts: dt.datetime) -> DataFrame:
    return spark.read.parquet(audit_path).filter(F.col("loaddate") == ts_literal(run_ts)).select(*AUDIT_COLUMNS)


# --- jobs over a folder of raw tables --------------------------------------------


def _fresh_load(spark: SparkSession, source_dir: str):
    root = new_work_dir(spark, "ingest")
    audit = f"{root}/audit/load_logs"
    seed_audit_log(read_table(spark, source_dir, "load_logs"), audit)
    return root, audit, read_table(spark, source_dir, "load_config")


def emr_metadata_load(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Load both hospitals' record tables into bronze as the config says."""
    root, audit, config = _fresh_load(spark, source_dir)
    return run_metadata_load(spark, source_dir, config, audit, f"{root}/bronze", run_ts)


def load_restart_after_stop(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """A load stopped after extracting some tables, then started again.

    The first attempt extracts half of the active entries and stops before logging
    anything; the second attempt runs normally.  Returns the audit rows both attempts
    appended, which equal an uninterrupted run's.
    """
    root, audit, config = _fresh_load(spark, source_dir)
    bronze = f"{root}/bronze"
    entries = planned_entries(spark, source_dir, config, spark.read.parquet(audit))
    first_half = {(e.datasource, e.tablename) for e in entries[: len(entries) // 2]}
    run_metadata_load(spark, source_dir, config, audit, bronze, run_ts, only=first_half, log=False)
    return run_metadata_load(spark, source_dir, config, audit, bronze, run_ts)


def active_load_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_entries(read_table(spark, source_dir, "load_config"))


def last_loaded_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return last_loaded(
        read_table(spark, source_dir, "load_config"), read_table(spark, source_dir, "load_logs")
    )


def _single_incremental(spark, source_dir, datasource, tablename, run_ts) -> DataFrame:
    root, audit, config = _fresh_load(spark, source_dir)
    entry = next(
        e for e in planned_entries(spark, source_dir, config.withColumn("is_active", F.lit(1)),
                                   spark.read.parquet(audit))
        if e.datasource == datasource and e.tablename == tablename
    )
    bronze = f"{root}/bronze"
    copied = extract_entry(spark, source_dir, bronze, entry, run_ts)
    log_load(spark, audit, entry, copied, run_ts)
    return spark.read.parquet(extract_path(bronze, entry))


def incremental_transactions_extract(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Hospital B's transactions changed on or after its last logged load date."""
    return _single_incremental(spark, source_dir, "hos-b", "dbo.transactions", run_ts)


def incremental_patients_extract(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Hospital B's patients updated on or after its last load, by its own watermark."""
    return _single_incremental(spark, source_dir, "hos-b", "dbo.patients", run_ts)


def never_loaded(spark: SparkSession, source_dir: str, config: DataFrame) -> DataFrame:
    """Per incremental entry, its rows and those with a NULL watermark column.

    Those rows can never be picked up by an incremental load.  Each source table is
    scanned once for all of its entries: one aggregation counts every entry's rows
    side by side, then unpivots them into one row per entry.
    """
    entries = (
        config.filter(F.col("loadtype") == "Incremental")
        .select("datasource", "tablename", "watermark")
        .distinct()
        .collect()
    )
    by_table: dict[str, list] = {}
    for e in sorted(entries, key=lambda e: (e["tablename"], e["datasource"], e["watermark"] or "")):
        by_table.setdefault(e["tablename"], []).append(e)
    parts = []
    for tablename, group in by_table.items():
        table = source_table(tablename)
        if not table_exists(spark, source_dir, table):
            continue
        rows = read_table(spark, source_dir, table).filter(
            F.col("datasource").isin(*[e["datasource"] for e in group])
        )
        counts, per_entry = [], []
        for i, e in enumerate(group):
            mine = F.col("datasource") == F.lit(e["datasource"])
            counts += [
                F.count_if(mine).alias(f"n_{i}"),
                F.count_if(mine & F.col(e["watermark"]).isNull()).alias(f"z_{i}"),
            ]
            per_entry.append(
                F.struct(
                    F.lit(e["datasource"]).alias("datasource"),
                    F.lit(tablename).alias("tablename"),
                    F.col(f"n_{i}").cast("bigint").alias("row_count"),
                    F.col(f"z_{i}").cast("bigint").alias("null_watermark_count"),
                )
            )
        parts.append(rows.agg(*counts).select(F.inline(F.array(*per_entry))))
    if not parts:
        return spark.createDataFrame(
            [], "datasource string, tablename string, row_count bigint, null_watermark_count bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def never_loaded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return never_loaded(spark, source_dir, read_table(spark, source_dir, "load_config"))


# --- landing drops ----------------------------------------------------------------


def claims_landing_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag landed claim rows with their hospital and replace the bronze claims."""
    bronze = tag_claims(read_table(spark, source_dir, "claims_landing"), CLAIM_PATH_TAGS)
    return replace_table(bronze, f"{new_work_dir(spark, 'bronze')}/claims")


def cpt_landing_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalise the procedure-code drop's headers and replace the bronze extract."""
    bronze = normalize_headers(read_table(spark, source_dir, "cpt_landing"))
    return replace_table(bronze, f"{new_work_dir(spark, 'bronze')}/cpt_codes")
