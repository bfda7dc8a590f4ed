"""A Merkle tree over a dataset, with a proof of membership for every document.

Documents are the leaves of one tree per group (a source, say), whose roots are the leaves
of a last tree.  Every node is labelled with the interval of leaf ranks that it covers, so
ancestors are found by containment: intervals of one level are equally wide, which turns
the search into an equality join on ``first // width``.  What a parent's interval holds
beside the node's own are its siblings, which make up the proof.

A tree is built level by level, each a third of the one below, and written to the shared
folder.  Proofs then grow from the root downwards: all nodes below a parent share its path,
so only the last step touches every document.  No step gathers more than ``FANOUT`` nodes.

Results for unusual rows: a NULL group is a group of its own, before all others; a NULL
value differs from an empty one; repeated ids stand side by side, ordered by digest, and
each row has its own leaf; a lone document is its group's root; an empty table has no root
and gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.llm.ranks import group_key, ranked
from medledger.sources.storage import new_work_dir

#: Consecutive nodes under one parent.
FANOUT = 3


def digest_of(values: list[Column]) -> Column:
    """Hex SHA-256 of some values, each led by its length in bytes, so that no two lists look alike."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of all levels, leaves first: ``tree, size, first, last, digest`` and, above them, ``children``."""
    spark, levels, width = leaves.sparkSession, [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        growing = levels[-1].where(F.col("size") > width)
        width *= FANOUT
        children = F.sort_array(F.collect_list(F.struct("first", "last", "digest")))
        parents = growing.groupBy("tree", "size", F.expr(f"first div {width}").alias("bucket")).agg(children.alias("children"))
        path = f"{folder}/level{len(levels)}"
        parents.select(
            "tree",
            "size",
            F.col("children")[0]["first"].alias("first"),
            F.element_at("children", -1)["last"].alias("last"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            "children",
        ).write.parquet(path)
        levels.append(spark.read.parquet(path))
    return levels


_IS_ROOT = "first = 0 and last = size - 1"


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree, from the level where it ends."""
    found = [level.where(_IS_ROOT).select("tree", "digest") for level in levels]
    roots = found[0]
    for more in found[1:]:
        roots = roots.union(more)
    return roots


def _with_paths(levels: list[DataFrame], above: DataFrame, folder: str) -> DataFrame:
    """The leaves with ``path``: their siblings at every level, then what ``above`` (``tree, path, subroot``) says.

    A step of a path has the digests ``before`` and ``after`` the node, each joined to one text.
    Levels are written as they are done, which keeps plans short however high the trees are.
    """
    placed = None
    for level, nodes in reversed(list(enumerate(levels))):
        found = nodes.where(_IS_ROOT).join(above, "tree")
        if placed is not None:
            width = FANOUT ** (level + 1)
            parents = placed.select(
                "tree", F.expr(f"first div {width}").alias("bucket"), F.col("children").alias("family"), "path", "subroot"
            )
            within = nodes.where(f"not ({_IS_ROOT})").withColumn("bucket", F.expr(f"first div {width}")).join(parents, ["tree", "bucket"])
            step = F.expr(
                "struct(array_join(filter(family, x -> x.last < first).digest, '') as before,"
                " array_join(filter(family, x -> x.first > last).digest, '') as after)"
            )
            within = within.withColumn("path", F.concat(F.array(step), "path")).drop("bucket", "family")
            found = within.unionByName(found)
        if level:
            found.write.parquet(f"{folder}/paths{level}")
            found = found.sparkSession.read.parquet(f"{folder}/paths{level}")
        placed = found
    return placed


def prove(documents: DataFrame, leaf: Column, group: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: ``order``, the columns of ``keep``, ``leaf, subroot, root, path``.

    ``leaf`` is a document's digest, ``group`` names the column that trees are built by, and
    ``order`` the column that sorts their leaves.  ``fold`` computes a root from a leaf and its path.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "merkle")
    kept = F.struct(F.col(order), *(value.alias(name) for name, value in (keep or {}).items()))
    rows = documents.select(group_key(group).alias("tree"), F.col(order).alias("place"), leaf.alias("digest"), kept.alias("kept"))

    def leaves(nodes: DataFrame, by: list[str]) -> DataFrame:
        return ranked(nodes, "tree", [F.col(c) for c in by], "first", "size").withColumn("last", F.col("first"))

    levels = _levels(leaves(rows, ["place", "digest"]), f"{folder}/groups")
    subroots = _roots(levels).select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _levels(leaves(subroots, ["name"]), f"{folder}/top")
    root = _roots(top).first()
    start = spark.createDataFrame([("all", [], "")], "tree string, path array<struct<before: string, after: string>>, subroot string")
    above = _with_paths(top, start, f"{folder}/top").select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"))
    above.write.parquet(f"{folder}/above")
    found = _with_paths(levels, spark.read.parquet(f"{folder}/above"), f"{folder}/groups")
    return found.select(
        "kept.*", F.col("digest").alias("leaf"), "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "path"
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; differs from the dataset's if either was changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
