"""Insurers' claims in a table with declared types, and what does not fit in another.

Claims arrive as text.  Rows whose dates and amounts can be read go to the accepted table;
the others stay as they came in a reject table, with the names of the columns at fault, so
that no value stops a load and no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.typed import misfits, typed
from medledger.plans.settings import CLAIM_PATH_TAGS
from medledger.sources.catalog import append_table, refresh_table, register_tables
from medledger.sources.landing import CLAIM_COLUMNS, tag_by_path
from medledger.sources.storage import new_work_dir

ACCEPTED, REJECTED = "billing.claims", "billing.claims_rejected"
DATES = ("ServiceDate", "ClaimDate", "InsertDate", "ModifiedDate")
AMOUNTS = ("ClaimAmount", "PaidAmount", "Deductible", "Coinsurance", "Copay")
#: Columns that are not text, in the order of the claims' own columns.
KINDS = {c: "date" if c in DATES else "double" for c in CLAIM_COLUMNS if c in DATES + AMOUNTS}

_HEAD = "source_file string, datasource string, "
ACCEPTED_COLUMNS = _HEAD + ", ".join(f"{c} {KINDS.get(c, 'string')}" for c in CLAIM_COLUMNS)
REJECTED_COLUMNS = _HEAD + ", ".join(f"{c} string" for c in CLAIM_COLUMNS) + ", misfits array<string>"


def _with_types(claims: DataFrame, *also: str) -> DataFrame:
    columns = [typed(c, KINDS[c]).alias(c) if c in KINDS else F.col(c) for c in CLAIM_COLUMNS]
    return claims.select("source_file", "datasource", *columns, *also)


def _sorted_out(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows with their types, and rejected rows as they came."""
    told = landed.select("*", tag_by_path(F.col("source_file"), CLAIM_PATH_TAGS).alias("datasource"), misfits(KINDS).alias("misfits"))
    fits = F.size("misfits") == 0
    return _with_types(told.filter(fits)), told.filter(~fits)


def append_claims(landed: DataFrame, folder: str) -> None:
    """Append the claims of files that the tables do not hold yet; a file loaded again adds nothing.

    Each table is asked for its own files, so a load that stopped between the two can be repeated.
    """
    spark = landed.sparkSession
    for rows, name, columns in zip(_sorted_out(landed), (ACCEPTED, REJECTED), (ACCEPTED_COLUMNS, REJECTED_COLUMNS), strict=True):
        if spark.catalog.tableExists(name):
            loaded = spark.table(name).select("source_file").distinct()
            rows = rows.join(loaded, rows["source_file"].eqNullSafe(loaded["source_file"]), "left_anti")
        append_table(rows, name, columns, f"{folder}/{name}")


def reload_claims(landed: DataFrame, folder: str) -> None:
    """Replace both tables by what all files hold."""
    accepted, rejected = _sorted_out(landed)
    refresh_table(accepted, ACCEPTED, ACCEPTED_COLUMNS, f"{folder}/{ACCEPTED}")
    refresh_table(rejected, REJECTED, REJECTED_COLUMNS, f"{folder}/{REJECTED}")


def all_claims(spark: SparkSession) -> DataFrame:
    """Every claim of both tables with types; ``misfits`` names the columns that are NULL for want of a readable value."""
    accepted = spark.table(ACCEPTED).withColumn("misfits", F.array().cast("array<string>"))
    return accepted.unionByName(_with_types(spark.table(REJECTED), "misfits"))


def typed_claims_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name the raw claims ``claims`` for SQL, and load all of them into two new tables."""
    register_tables(spark, source_dir, {"claims": "claims_landing"})
    folder, landed = new_work_dir(spark, "claims"), spark.table("claims")
    reload_claims(landed.limit(0), folder)
    append_claims(landed, folder)
    return all_claims(spark)
