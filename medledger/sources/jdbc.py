"""Reading hospital record tables straight from their relational databases.

A table is read in parallel slices of a numeric or date partition column; filters
applied to the returned DataFrame (such as an incremental watermark) are pushed into
the database's WHERE clause, so only new rows cross the network.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
    datasource: str | None = None,
) -> DataFrame:
    """One source table; ``datasource`` tags every row with its hospital.

    With ``partition_column`` and bounds the read is split into ``num_partitions``
    range queries that run on executors in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    if datasource is not None:
        df = df.withColumn("datasource", F.lit(datasource))
    return df
