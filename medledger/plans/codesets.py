"""Code sets from landed web-service responses.

Two reference sources arrive as landed HTTP responses, one row per call with the
response body as JSON text:

* the **provider registry**: search calls list provider numbers, detail calls
  describe one number each;
* the **diagnosis-code hierarchy**: one fetched node per row, inner nodes listing
  their children's URLs, leaves carrying a code and a title.

The extracts parse the bodies with ``from_json`` and do all selection with joins and
aggregations, so no response is handled one by one on the driver.  Silver keeps
type-2 history of registry details and upserts diagnosis codes in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.hierarchy import descend
from medledger.operators.history import HistorySpec, apply_batch, first_load, upsert
from medledger.plans.settings import RUN_DATE
from medledger.sources.sinks import append_rows, replace_table
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import read_table

SEARCH_BODY = "result_count int, results array<struct<number: string>>"
DETAIL_BODY = (
    "result_count int, results array<struct<number: string, enumeration_type: string, "
    "basic: map<string, string>>>"
)
NODE_BODY = "code string, title map<string, string>, child array<string>"

# Root of the diagnosis-code release the jobs descend.
CODE_ROOT = "https://id.codes.example/release/2027/root"
DIAGNOSIS_CODE_TYPE = "ICD-10"
# Registry enumeration type of an individual provider; others are organisations.
INDIVIDUAL = "NPI-1"

REGISTRY_COLUMNS = (
    "npi_id", "first_name", "last_name", "position", "organisation_name", "last_updated",
)
REGISTRY = HistorySpec(
    key="npi_id",
    columns=REGISTRY_COLUMNS,
    inserted="inserted_date",
    modified="updated_date",
    current="is_current_flag",
    stamp_type="date",
)
DIAGNOSIS_COLUMNS = (
    "icd_code", "icd_code_type", "code_description", "inserted_date", "updated_date",
    "is_current_flag",
)


def _pick_response(rows: DataFrame, key: str, latest: bool) -> DataFrame:
    """The latest (or earliest) response per ``key`` by ``fetched_at``.

    A ``max``/``min`` over a struct led by the fetch time: one aggregation, combined
    map-side, however often a key was fetched.
    """
    ranked = F.struct("fetched_at", "status", "body")
    agg = F.max(ranked) if latest else F.min(ranked)
    return rows.groupBy(key).agg(agg.alias("_r")).select(
        key, F.col("_r.status").alias("status"), F.col("_r.body").alias("body"),
        F.col("_r.fetched_at").alias("fetched_at"),
    )


# --- provider registry ------------------------------------------------------------


def searched_numbers(responses: DataFrame) -> DataFrame:
    """Distinct provider numbers listed by successful search calls."""
    searches = responses.filter((F.col("request_kind") == "search") & (F.col("status") == 200))
    return (
        searches.select(F.explode(F.from_json("body", SEARCH_BODY)["results"]).alias("r"))
        .select(F.col("r.number").alias("number"))
        .filter(F.col("number").isNotNull())
        .distinct()
    )


def _basic_text(key: str) -> Column:
    """A ``basic`` field: its text, NULL for JSON null, empty text when absent."""
    basic = F.col("r.basic")
    return F.when(F.map_contains_key(basic, key), basic[key]).otherwise(F.lit(""))


def flatten_details(details: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Provider rows from chosen detail responses (``status``, ``body``).

    Only successful responses with results yield rows, one per result.  Individuals
    are named by their own names, organisations by their authorized official's.
    """
    results = details.filter(F.col("status") == 200).select(
        F.explode(F.from_json("body", DETAIL_BODY)["results"]).alias("r")
    )
    individual = F.coalesce(F.col("r.enumeration_type") == F.lit(INDIVIDUAL), F.lit(False))
    return results.select(
        F.col("r.number").alias("npi_id"),
        F.when(individual, _basic_text("first_name"))
        .otherwise(_basic_text("authorized_official_first_name"))
        .alias("first_name"),
        F.when(individual, _basic_text("last_name"))
        .otherwise(_basic_text("authorized_official_last_name"))
        .alias("last_name"),
        _basic_text("authorized_official_title_or_position").alias("position"),
        _basic_text("organization_name").alias("organisation_name"),
        _basic_text("last_updated").alias("last_updated"),
        F.lit(run_date).alias("refreshed_at"),
    )


def registry_extract_rows(
    responses: DataFrame, run_date: dt.date = RUN_DATE, latest: bool = True
) -> DataFrame:
    """One row per registered provider from landed search and detail responses.

    Only numbers some successful search listed count; for each, only its latest
    detail response (``latest=False``: earliest) is used.
    """
    details = _pick_response(
        responses.filter(F.col("request_kind") == "detail"), "request_key", latest
    )
    listed = details.join(
        searched_numbers(responses), details["request_key"] == F.col("number"), "left_semi"
    )
    return flatten_details(listed, run_date)


def registry_history(responses: DataFrame, first_run, second_run) -> DataFrame:
    """Registry history over two extract runs: earliest details, then latest ones.

    Each extract is written before it is merged, so the responses are parsed once a run.
    """
    root = new_work_dir(responses.sparkSession, "registry")
    first, second = (
        replace_table(registry_extract_rows(responses, run, latest).select(*REGISTRY_COLUMNS), f"{root}/{name}")
        for name, run, latest in (("first", first_run, False), ("second", second_run, True))
    )
    return apply_batch(first_load(first, REGISTRY, first_run), second, REGISTRY, second_run)


# --- diagnosis-code hierarchy -----------------------------------------------------


def code_graph(code_nodes: DataFrame, latest: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parsed nodes and parent-to-child links from each node's chosen fetch.

    Only status-200 fetches count; ``latest`` picks the newest one per node, else the
    oldest.  A node is inner when its body has a ``child`` key, even an empty list.
    """
    fetched = _pick_response(code_nodes.filter(F.col("status") == 200), "request_key", latest)
    parsed = fetched.select(
        F.col("request_key").alias("url"),
        F.from_json("body", NODE_BODY).alias("n"),
        F.array_contains(F.json_object_keys("body"), "child").alias("inner"),
    )
    nodes = parsed.select(
        "url",
        F.col("n.code").alias("code"),
        F.col("n.title")["@value"].alias("title"),
        F.coalesce(F.col("inner"), F.lit(False)).alias("inner"),
    )
    links = parsed.select(
        F.col("url").alias("parent"), F.explode(F.col("n.child")).alias("child")
    ).filter(F.col("child").isNotNull())
    return nodes, links


def reachable(code_nodes: DataFrame, root: str = CODE_ROOT, latest: bool = True):
    """Nodes reachable from ``root`` with shortest depth, plus nodes and links.

    Fails when a reachable node has no successful fetch, since its subtree would be
    silently missing from every result.
    """
    nodes, links = code_graph(code_nodes, latest)
    spark = code_nodes.sparkSession
    starts = spark.createDataFrame([(root, root)], "start string, node string")
    reached = descend(links, starts)
    missing = reached.join(nodes, reached["node"] == nodes["url"], "left_anti")
    lost = [r["node"] for r in missing.select("node").limit(5).collect()]
    if lost:
        raise RuntimeError(f"reachable code nodes were never fetched successfully: {lost}")
    return reached, nodes, links


def emitted_leaves(reached: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reached leaves (no ``child`` key) having both a code and a title text."""
    return (
        reached.select(F.col("node").alias("url"), "depth")
        .join(nodes, "url")
        .filter(~F.col("inner") & F.col("code").isNotNull() & F.col("title").isNotNull())
    )


def hierarchy_leaves(
    code_nodes: DataFrame,
    run_date: dt.date = RUN_DATE,
    root: str = CODE_ROOT,
    latest: bool = True,
) -> DataFrame:
    """Every reachable titled leaf code once, as diagnosis-code rows."""
    reached, nodes, _ = reachable(code_nodes, root, latest)
    leaves = emitted_leaves(reached, nodes)
    return leaves.select(
        F.col("code").alias("icd_code"),
        F.lit(DIAGNOSIS_CODE_TYPE).alias("icd_code_type"),
        F.col("title").alias("code_description"),
        F.lit(run_date).alias("inserted_date"),
        F.lit(run_date).alias("updated_date"),
        F.lit(True).alias("is_current_flag"),
    )


def leaf_depths(code_nodes: DataFrame, root: str = CODE_ROOT) -> DataFrame:
    """Per emitted leaf: shortest depth below the root and number of reached parents."""
    reached, nodes, links = reachable(code_nodes, root)
    leaves = emitted_leaves(reached, nodes)
    reached_urls = reached.select(F.col("node").alias("parent"))
    parents = (
        links.join(reached_urls, "parent", "left_semi")
        .groupBy(F.col("child").alias("url"))
        .agg(F.countDistinct("parent").alias("parent_count"))
    )
    return leaves.join(parents, "url", "left").select(
        F.col("code").alias("icd_code"),
        F.col("depth").cast("int").alias("min_depth"),
        F.coalesce(F.col("parent_count"), F.lit(0)).cast("int").alias("parent_count"),
    )


def chapter_leaves(code_nodes: DataFrame, root: str = CODE_ROOT) -> DataFrame:
    """Chapters (the root's children) with the codes of the emitted leaves below them.

    Returns ``chapter_url, chapter_code, icd_code``; a chapter without leaves appears
    once with a NULL ``icd_code``.
    """
    reached, nodes, links = reachable(code_nodes, root)
    leaves = emitted_leaves(reached, nodes).select("url", "code")
    chapters = links.filter(F.col("parent") == root).select(F.col("child").alias("start")).distinct()
    below = descend(links, chapters.select("start", F.col("start").alias("node")))
    chapter_codes = chapters.join(nodes, chapters["start"] == nodes["url"]).select(
        "start", F.col("code").alias("chapter_code")
    )
    hits = below.join(leaves, below["node"] == leaves["url"]).select(
        "start", F.col("code").alias("icd_code")
    ).distinct()
    return chapter_codes.join(hits, "start", "left").select(
        F.col("start").alias("chapter_url"), "chapter_code", "icd_code"
    )


def diagnosis_codes(code_nodes: DataFrame, first_run: dt.date, second_run: dt.date) -> DataFrame:
    """Diagnosis codes after an upsert of the latest release over the earliest one.

    A changed description overwrites the stored one, takes the second run's date and
    marks the code revised (``is_current_flag`` false); new codes are added whole.
    """
    first = hierarchy_leaves(code_nodes, first_run, latest=False)
    second = hierarchy_leaves(code_nodes, second_run, latest=True)
    return upsert(
        first,
        second,
        key="icd_code",
        columns=DIAGNOSIS_COLUMNS,
        compare=["code_description"],
        take_from_batch=["code_description"],
        set_on_change={
            "updated_date": F.lit(second_run),
            "is_current_flag": F.lit(False),
        },
    )


# --- jobs over a folder of raw tables --------------------------------------------

REGISTRY_FIRST_RUN = dt.date(2025, 7, 1)
REGISTRY_SECOND_RUN = dt.date(2025, 7, 2)
DIAGNOSIS_FIRST_RUN = dt.date(2025, 7, 1)
DIAGNOSIS_SECOND_RUN = dt.date(2025, 8, 1)


def registry_extract(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Bronze registry extract from landed responses; replaces the previous extract."""
    rows = registry_extract_rows(read_table(spark, source_dir, "registry_responses"), run_date)
    return replace_table(rows, f"{new_work_dir(spark, 'bronze')}/npi_extract")


def diagnosis_hierarchy_extract(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE
) -> DataFrame:
    """Bronze diagnosis codes: the reachable titled leaves, appended to the extract."""
    rows = hierarchy_leaves(read_table(spark, source_dir, "code_nodes"), run_date)
    path = f"{new_work_dir(spark, 'bronze')}/icd_codes"
    append_rows(rows, path)
    return spark.read.parquet(path)


def silver_provider_registry_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry history after two extract runs, written as the silver table."""
    rows = registry_history(
        read_table(spark, source_dir, "registry_responses"), REGISTRY_FIRST_RUN, REGISTRY_SECOND_RUN
    )
    return replace_table(rows, f"{new_work_dir(spark, 'silver')}/npi_extract")


def silver_diagnosis_codes_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = diagnosis_codes(
        read_table(spark, source_dir, "code_nodes"), DIAGNOSIS_FIRST_RUN, DIAGNOSIS_SECOND_RUN
    )
    return replace_table(rows, f"{new_work_dir(spark, 'silver')}/icd_codes")


def diagnosis_code_depths(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaf_depths(read_table(spark, source_dir, "code_nodes"))
