"""Connected components of a graph stored as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.workspace import stage_narrow


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest id reachable from it.

    The smallest node of each component is omitted from the result.

    Each iteration makes a node's smallest neighbour its parent, shortcuts the node to its grandparent, and moves its
    other edges to the parent (Liu and Tarjan, 2019). Path lengths halve, so even long chains converge quickly. Minima
    are partially aggregated before the shuffle, and Spark splits the skewed join partition of a high-degree parent.
    """
    src_col, dst_col = edge_list.columns
    oriented = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("lower"),
    )
    edges = stage_narrow(oriented.filter(F.col("node") != F.col("lower")))
    while True:
        parents = stage_narrow(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        new_src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("next", "lower")
        has_changed = (F.col("lower") != F.col("parent")) | F.col("next").isNotNull()
        edges = stage_narrow(
            edges.join(parents, "node")
            .join(parents.toDF("lower", "next"), "lower", "left")
            .filter(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("lower"),
            )
            .agg(F.bool_or(has_changed).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("lower").alias("component"))
