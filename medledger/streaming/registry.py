"""Provider-registry responses to bronze as they land.

Responses arrive interleaved, and a detail may land before the search that lists its
number.  The stream therefore keeps, per provider number, whether a successful search
has listed it and its latest detail response (by fetch time) as aggregation state,
and on each micro-batch rewrites the bronze extract from that state: numbers that are
listed and whose latest detail succeeded with results.  State is one row per number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medledger.plans.codesets import SEARCH_BODY, flatten_details
from medledger.plans.settings import RUN_DATE

RESPONSE_SCHEMA = (
    "request_kind string, request_key string, status int, body string, fetched_at timestamp"
)


def registry_state(responses: DataFrame) -> DataFrame:
    """Per number: listed by a successful search, and its latest detail response."""
    is_search = (F.col("request_kind") == "search") & (F.col("status") == 200)
    is_detail = F.col("request_kind") == "detail"
    listed = F.from_json("body", SEARCH_BODY)["results"]["number"]
    numbers = F.when(is_search, listed).when(is_detail, F.array(F.col("request_key")))
    events = responses.select(
        F.explode(numbers).alias("number"),
        is_search.alias("_search"),
        F.when(is_detail, F.struct("fetched_at", "status", "body")).alias("_detail"),
    ).filter(F.col("number").isNotNull())
    return events.groupBy("number").agg(
        F.max(F.col("_search").cast("int")).alias("listed"),
        F.max("_detail").alias("latest"),
    )


def bronze_from_state(state: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    details = state.filter((F.col("listed") == 1) & F.col("latest").isNotNull()).select(
        F.col("latest.status").alias("status"), F.col("latest.body").alias("body")
    )
    return flatten_details(details, run_date)
