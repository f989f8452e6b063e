"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node that links lead to.

    ``links`` has two columns of node ids. In every round each node joins the
    neighbour that a fresh random order puts first, and links between joined nodes
    go. That takes about as many rounds as the logarithm of the longest path, and
    every round leaves fewer links. No step gathers a node's neighbours.
    """
    left = stored(links.toDF("a", "b").where("a != b").distinct(), "components")
    joined: list[DataFrame] = []
    while not left.isEmpty():
        order = F.struct(F.xxhash64("to", F.lit(len(joined))).alias("draw"), F.col("to"))
        near = left.selectExpr("a AS node", "b AS to").union(left.selectExpr("b AS node", "a AS to"))
        itself = F.struct(F.xxhash64("node", F.lit(len(joined))).alias("draw"), F.col("node").alias("to"))
        best = near.groupBy("node").agg(F.min(order).alias("best"))
        joined.append(stored(best.select("node", F.least("best", itself)["to"].alias("to")), "components"))
        ends = joined[-1]
        moved = left.join(ends.toDF("a", "to_a"), "a").join(ends.toDF("b", "to_b"), "b")
        left = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a != b").distinct(), "components")
    if not joined:
        return left.selectExpr("a AS node", "a AS component")
    roots = joined[0].withColumnRenamed("to", "root")
    for ends in joined[1:]:
        roots = roots.join(ends.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    roots = stored(roots, "components")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
