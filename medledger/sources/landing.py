"""File drops in the landing zone: insurer claims and procedure codes.

Drops are CSV with a header.  They are read with every column as text and with the
header checked against the declared columns, so a drop whose columns were reordered
fails instead of silently binding values to the wrong names.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLAIM_COLUMNS = (
    "ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID",
    "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus",
    "PayorType", "Deductible", "Coinsurance", "Copay", "InsertDate", "ModifiedDate",
)


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_landing_csv(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], null_value: str = ""
) -> DataFrame:
    """Read headed CSV drops as text, with each row's file path in ``source_file``.

    ``enforceSchema=False`` makes Spark compare every file's header with ``columns``
    and fail on a mismatch.  ``null_value`` is the drop's text for a missing value.
    """
    df = (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("nullValue", null_value)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    return df.select(*columns, F.col("_metadata.file_path").alias("source_file"))


def read_drops(spark: SparkSession, root: str, folder: str, columns: Sequence[str]) -> DataFrame:
    """All CSV drops below ``root/folder`` as text, each bound by its own header's names.

    Headers may name the columns in any order, with spaces for ``_`` and capitals; a file
    whose header names other columns fails.  A drop is a file, or a folder of part files that
    is named like one; ``source_file`` is its path below ``root``.  Empty fields are NULL.
    """
    cells = [f"c{i}" for i in range(len(columns))]
    lines = (
        spark.read.schema(text_schema(cells))
        .options(multiLine=True, escape='"', recursiveFileLookup=True)
        .csv(f"{root}/{folder}")
        .select(F.array(*cells).alias("_cells"), F.col("_metadata.file_path").alias("_file"))
    )
    names = F.transform("_cells", lambda c: F.lower(F.replace(c, F.lit(" "), F.lit("_"))))
    wanted = F.array(*[F.lit(c) for c in sorted(c.lower() for c in columns)])
    is_header = F.array_sort(names).eqNullSafe(wanted)
    headers = lines.filter(is_header).groupBy("_file").agg(F.first(names).alias("_names"))
    unnamed = F.raise_error(F.concat(F.lit("no header with the expected columns: "), "_file")).cast("string")

    def cell(name: str) -> Column:
        value = F.get("_cells", (F.array_position("_names", F.lit(name.lower())) - 1).cast("int"))
        return F.when(F.col("_names").isNull(), unnamed).when(value != "", value).alias(name)

    below = re.sub(r"^\w+:/+", "/", root)
    path = F.regexp_extract("_file", rf"\Q{below}\E/(.+?)(/part-[^/]*)?$", 1)
    rows = lines.filter(~is_header).join(headers, "_file", "left")
    return rows.select(*[cell(c) for c in columns], path.alias("source_file"))


def tag_by_path(path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The tag of the first rule whose text ``path`` contains, else NULL."""
    tag = F.lit(None).cast("string")
    for needle, value in reversed(list(rules)):
        tag = F.when(path.contains(needle), F.lit(value)).otherwise(tag)
    return tag


def tag_claims(landed: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Bronze claims: the claim columns as text plus the hospital tag from the path."""
    return landed.select(
        *CLAIM_COLUMNS, tag_by_path(F.col("source_file"), rules).alias("datasource")
    )


def normalize_header(name: str) -> str:
    """Header to column name: each space becomes ``_``, then lower case."""
    return name.replace(" ", "_").lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_header(c) for c in df.columns])
