"""Connected components implemented with DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from rowcast.operators.lookups import HotKeys
from rowcast.storage import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it.

    The two columns of ``input_edges`` are the endpoints of undirected edges. Self-loops and edges
    with a null endpoint are ignored.

    In each iteration, a node's parent is its smallest neighbour. The edge to the parent is
    redirected to the grandparent (pointer jumping), and every other edge is moved to its endpoints'
    parents. This preserves components and roughly halves path lengths until only stars remain.
    Joins on high-degree nodes are salted to reduce skew. Each iteration is materialized, so losing
    an executor recomputes at most one iteration.
    """
    edges = _orient_edges(input_edges, *map(col, input_edges.columns))
    while True:
        endpoints_sql = (
            "stack(2, high, low, true, low, low, false) AS (node, parent, has_parent)"
        )
        nodes = stored(
            edges.selectExpr(endpoints_sql)
            .groupBy("node")
            .agg(
                F.min("parent").alias("parent"),
                count("*").alias("degree"),
                (F.max("has_parent") & (count("*") > 1)).alias("is_inner"),
            ),
            "nodes",
        )
        if not nodes.agg(F.max("is_inner")).first()[0]:
            return nodes.selectExpr("node", "parent AS component")
        hot_keys = HotKeys(nodes, ["node"], "degree")
        for endpoint in ("high", "low"):
            parents = nodes.selectExpr(
                f"node AS {endpoint}", f"parent AS {endpoint}_parent"
            )
            edges = hot_keys.join(edges, parents, [endpoint])
        new_endpoint = expr("if(low = high_parent, high, high_parent)")
        edges = _orient_edges(edges, new_endpoint, col("low_parent"))


def _orient_edges(df: DataFrame, node: Column, other: Column) -> DataFrame:
    oriented = df.select(
        greatest(node, other).alias("high"), least(node, other).alias("low")
    )
    return stored(oriented.filter("high > low").distinct(), "edges")
