"""Connected components of a graph given by its links, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Of links ``(a, b)`` between numbers: ``node, root``, one row for each linked node.

    ``root`` is the smallest node of the component.  Each round connects the neighbours
    of every node to the smallest among them, first the larger ones, then the others, which
    halves paths; links never multiply, and the number of rounds grows with the logarithm
    of the longest path.  A round's links are checkpointed, so a lost executor costs one
    round.  Links of a node with itself and repeated links change nothing.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            larger.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
            .select("link.a", "link.b")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
