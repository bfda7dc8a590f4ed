"""Breadth-first descent of a parent-to-child link table.

The descent runs one join per level, all on executors: the frontier is joined to the
link table, nodes already reached from the same start are removed with an anti join,
and the loop ends when a level adds nothing.  Each node is therefore reached once per
start, at its shortest depth, and cycles end their path.  The number of iterations is
the depth of the hierarchy, not its size.  Each level's result is checkpointed to the
session's checkpoint folder so that lineage stays short and a lost executor only
recomputes one level.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.sources.storage import work_root


def descend(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Every node reachable from each start, with its shortest depth.

    ``links`` has columns ``parent`` and ``child``; ``starts`` has ``start`` and
    ``node``.  Returns ``start, node, depth`` with the start node itself at depth 0.

    The link table is materialised once; each level is checkpointed on its own and
    the nodes reached so far are the union of those level checkpoints, so no level
    is ever recomputed or rewritten.
    """
    spark = links.sparkSession
    work_root(spark)  # make sure a checkpoint folder is configured
    edges = links.select("parent", "child").dropDuplicates().checkpoint()
    level = starts.select("start", "node").dropDuplicates().withColumn("depth", F.lit(0)).checkpoint()
    levels = [level]
    for depth in count(1):
        reached = reduce(DataFrame.unionByName, levels).select("start", "node")
        step = (
            level.join(edges, level["node"] == edges["parent"])
            .select("start", F.col("child").alias("node"))
            .dropDuplicates()
            .join(reached, ["start", "node"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if step.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(step)
        level = step
