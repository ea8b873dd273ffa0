"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never increases, and the number of iterations grows only logarithmically with path length.
Edges always point from the larger node, `high`, to the smaller one, `low`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loanloom.operators.joins import HOT_KEY_ROWS, hottest, salted_left_join
from loanloom.runtime import IterationCheckpointer


def find_connected_components(
    links_df: DataFrame, hot_degree_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `links_df` has two columns of non-null nodes. Nodes that are their own root are omitted. Joins are
    salted for nodes with a degree of at least `hot_degree_threshold` to avoid skew.
    """
    pairs_df = links_df.toDF("one", "other").filter("one != other")
    checkpointer = IterationCheckpointer(links_df.sparkSession)
    edges_df = checkpointer.replace(
        pairs_df.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while True:
        degrees_df = _compute_degrees(edges_df)
        # The graph has converged to a set of stars once every node with a smaller neighbour has degree 1.
        not_converged, max_degree = degrees_df.selectExpr(
            "bool_or(smaller_neighbours > 0 AND count > 1)", "max(count)"
        ).first()
        if not not_converged:
            return edges_df.selectExpr("high AS node", "low AS root")
        hot_nodes = (
            hottest(degrees_df, "node", hot_degree_threshold)
            if max_degree >= hot_degree_threshold
            else []
        )
        edges_df = checkpointer.replace(
            _small_star(_large_star(edges_df, hot_nodes), hot_nodes)
        )


def _compute_degrees(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, 1, low, 0) AS (node, points_down)"
    )
    return endpoints_df.groupBy("node").agg(
        count("*").alias("count"), F.sum("points_down").alias("smaller_neighbours")
    )


def _find_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges_df: DataFrame, hot_nodes: list) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents_df = _find_parents(edges_df).withColumnRenamed("high", "low")
    joined_df = salted_left_join(
        edges_df, parents_df, ["low"], hot_nodes, spread_by="high"
    )
    return joined_df.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges_df: DataFrame, hot_nodes: list) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that neighbour."""
    joined_df = salted_left_join(
        edges_df, _find_parents(edges_df), ["high"], hot_nodes, spread_by="low"
    )
    return joined_df.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()
