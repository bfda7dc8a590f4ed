"""Registry and diagnosis-hierarchy extracts on small landed responses.

All bodies, numbers and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from medledger.plans.codesets import chapter_leaves, hierarchy_leaves, leaf_depths, registry_extract_rows

SCHEMA = "request_kind string, request_key string, status int, body string, fetched_at timestamp"


def ts(minute):
    return dt.datetime(2025, 1, 6, 1, minute, tzinfo=dt.timezone.utc)


def search(numbers, minute, status=200):
    body = json.dumps({"result_count": len(numbers), "results": [{"number": n} for n in numbers]})
    return ("search", f"search?skip={minute}", status, body, ts(minute))


def detail(number, minute, kind, basic, status=200):
    body = json.dumps({"result_count": 1, "results": [{"number": number, "enumeration_type": kind, "basic": basic}]})
    return ("detail", number, status, body, ts(minute))


def test_registry_rows(spark):
    rows = [
        search(["1", "2", "3", "4", "5"], 0),
        search(["9"], 1, status=502),
        ("search", "search?bad", 200, "Bad gateway", ts(2)),
        detail("1", 3, "NPI-1", {"first_name": "ANA", "last_name": "ROOK", "last_updated": "2024-01-01"}),
        detail("2", 4, "NPI-2", {"organization_name": "Clinic", "authorized_official_first_name": "SOREL",
                                 "authorized_official_last_name": "CORVANE",
                                 "authorized_official_title_or_position": "CEO"}),
        detail("3", 5, "NPI-1", {"first_name": None, "last_name": "NULLFIRST"}),
        ("detail", "4", 200, json.dumps({"result_count": 0, "results": []}), ts(6)),
        detail("5", 7, "NPI-1", {"first_name": "OLD", "last_name": "X"}),
        detail("5", 8, "NPI-1", {"first_name": "NEW", "last_name": "X"}),
        detail("6", 9, "NPI-1", {"first_name": "UNLISTED", "last_name": "X"}),
        detail("9", 10, "NPI-1", {"first_name": "FAILEDSEARCH", "last_name": "X"}),
        detail("1", 2, "NPI-1", {"first_name": "EARLY", "last_name": "ROOK"}, status=500),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["npi_id"]: r for r in registry_extract_rows(df, dt.date(2025, 7, 1)).collect()}
    assert set(got) == {"1", "2", "3", "5"}
    assert (got["1"]["first_name"], got["1"]["position"], got["1"]["organisation_name"]) == ("ANA", "", "")
    assert (got["2"]["first_name"], got["2"]["last_name"], got["2"]["position"]) == ("SOREL", "CORVANE", "CEO")
    assert got["3"]["first_name"] is None and got["3"]["last_updated"] == ""
    assert got["5"]["first_name"] == "NEW"
    earliest = {r["npi_id"]: r for r in registry_extract_rows(df, dt.date(2025, 7, 1), latest=False).collect()}
    assert earliest["5"]["first_name"] == "OLD"
    # Number 1's earliest detail failed, so the earliest run has no row for it.
    assert "1" not in earliest


ROOT = "https://id.codes.example/release/2027/root"
NODE = "https://n/{}".format


def node(url, minute=0, status=200, **body):
    return (url, status, json.dumps(body), ts(minute))


def title(text):
    return {"@language": "en", "@value": text}


def graph_rows():
    return [
        node(ROOT, child=[NODE("A"), NODE("B")]),
        node(NODE("A"), code="A", title=title("Chapter A"), child=[NODE("A1"), NODE("S"), NODE("C1")]),
        node(NODE("B"), code="B", title=title("Chapter B"), child=[NODE("S"), NODE("E"), NODE("NT"), NODE("NV")]),
        node(NODE("A1"), code="A1", title=title("Leaf one")),
        node(NODE("S"), code="S", title=title("Shared leaf")),
        node(NODE("E"), code="E", title=title("Empty inner"), child=[]),
        node(NODE("C1"), code="C1", title=title("Cycle"), child=[NODE("A")]),
        node(NODE("NT"), code="NT"),
        node(NODE("NV"), code="NV", title={"@language": "en"}),
        node(NODE("X"), code="X", title=title("Unreachable")),
        node(NODE("A1"), minute=5, code="A1", title=title("Leaf one revised")),
        node(NODE("A1"), minute=9, status=503, error="timeout"),
    ]


def test_hierarchy_leaves(spark):
    df = spark.createDataFrame(graph_rows(), "request_key string, status int, body string, fetched_at timestamp")
    got = {r["icd_code"]: r["code_description"] for r in hierarchy_leaves(df, dt.date(2025, 7, 1)).collect()}
    assert got == {"A1": "Leaf one revised", "S": "Shared leaf"}
    early = {r["icd_code"]: r["code_description"] for r in hierarchy_leaves(df, latest=False).collect()}
    assert early["A1"] == "Leaf one"
    depths = {r["icd_code"]: (r["min_depth"], r["parent_count"]) for r in leaf_depths(df).collect()}
    assert depths == {"A1": (2, 1), "S": (2, 2)}
    chapters = {(r["chapter_code"], r["icd_code"]) for r in chapter_leaves(df).collect()}
    assert chapters == {("A", "A1"), ("A", "S"), ("B", "S")}


def test_missing_reachable_node_fails(spark):
    rows = [node(ROOT, child=[NODE("A")]), node(NODE("A"), status=503, error="down")]
    df = spark.createDataFrame(rows, "request_key string, status int, body string, fetched_at timestamp")
    with pytest.raises(RuntimeError):
        hierarchy_leaves(df).collect()
