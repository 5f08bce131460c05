"""Distributed union-find using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import CountedDataFrame, materialise_counted
from ordermill.operators.skew import SALT, SALTS, salted_join, with_salt, collect_salts


def connected_components(edges: CountedDataFrame) -> CountedDataFrame:
    """Return ``(id, root)`` for each non-root node of the edges ``(a, b)``. A component's root is its smallest node.

    In each iteration, every node points to its smallest neighbour. The edge to that neighbour
    moves up one level (path halving); every other edge is rewired to the two nodes that its
    endpoints point to (union). The edge count never grows, and the algorithm converges when
    every component is a star graph. Edges keep their salt throughout, which spreads high-degree
    nodes across tasks to avoid skew. Edges with a null endpoint are ignored.
    """
    edges_df = with_salt(edges.rows.filter("a != b"), ["a", "b"])
    edges_df = edges_df.selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent", SALT
    )
    changed_count = edges.size
    while changed_count:
        edges_df, changed_count = materialise_counted(
            _union_and_compress(edges_df, 2 * edges.size), counting="moved"
        )
    return materialise_counted(
        edges_df.selectExpr("child AS id", "parent AS root").distinct()
    )


def _union_and_compress(edges_df: DataFrame, max_nodes: int) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        "explode(array(child, parent)) AS node", "parent", SALT
    )
    parents_df = endpoints_df.groupBy("node").agg(
        F.min("parent").alias("up"), collect_salts()
    )
    for endpoint in ("child", "parent"):
        edges_df = salted_join(
            edges_df,
            parents_df.toDF(endpoint, f"{endpoint}_up", SALTS),
            [endpoint],
            at_most=max_nodes,
        )
    rewired_df = edges_df.withColumn(
        "start", F.expr("if(parent = child_up, child, child_up)")
    )
    # A null-safe comparison avoids an inferred filter on just one side, so both joins can reuse parents_df.
    return rewired_df.filter("NOT start <=> parent_up").selectExpr(
        "greatest(start, parent_up) AS child",
        "least(start, parent_up) AS parent",
        SALT,
        "start != child OR parent_up != parent AS moved",
    )
