"""Claim drops to bronze as files land.

Each new CSV file in the landing folder is read once (the file source records which
files it has processed in the checkpoint), tagged with its hospital from the file
path and appended to bronze Parquet through the file sink, whose commit log makes
the append exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medledger.plans.settings import CLAIM_PATH_TAGS
from medledger.sources.landing import CLAIM_COLUMNS, tag_by_path, text_schema
from medledger.streaming.common import with_trigger


def start_claims_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    rules=CLAIM_PATH_TAGS,
    files_per_batch: int = 100,
    available_now: bool = True,
    null_value: str = "",
) -> StreamingQuery:
    """Start appending newly landed claim files to bronze claims.

    ``null_value`` is the text a drop uses for a missing value; with a marker such as
    ``\\N`` an empty field stays an empty string.
    """
    landed = (
        spark.readStream.schema(text_schema(CLAIM_COLUMNS))
        .option("header", True)
        .option("nullValue", null_value)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(landing_dir)
    )
    tagged = landed.select(
        *CLAIM_COLUMNS, tag_by_path(F.col("_metadata.file_path"), rules).alias("datasource")
    )
    writer = (
        tagged.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, available_now).start()
