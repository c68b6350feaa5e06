"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.llm.scratch import ScratchSpace, materialise


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. Each iteration repoints every node
    from its smallest parent to that node's smallest parent (pointer jumping), and links its other
    parents to the smallest. This halves path lengths, never increases the edge count, and avoids
    collecting any node's neighbours in one place.
    """
    table = materialise(edges_df.select("node", "parent").distinct())
    while True:
        with table as previous_table:
            table = materialise(_compress_paths(previous_table.rows))
        if table.rows.filter("moved").isEmpty():
            return scratch.enter_context(table).rows.select(
                "node", F.col("parent").alias("root")
            )


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("low"))
    # Roots are skewed join keys. Rebalancing makes this a plain join, whose skew Spark can split.
    grandparents_df = min_parents_df.toDF("parent", "up").hint("rebalance")
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("low")
    dst = F.coalesce("up", parent)
    src = F.when(parent == min_parent, node).otherwise(min_parent)
    return (
        edges_df.join(min_parents_df, "node")
        .join(grandparents_df, "parent", "left")
        .filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .agg(F.bool_or((parent != min_parent) | (parent != dst)).alias("moved"))
    )
