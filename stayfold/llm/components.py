"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

No step increases the edge count or collects adjacency lists: each is a min aggregation followed by
a join. A path graph converges in a number of steps logarithmic in its length. Every step is
materialized to shared storage.
"""

from pyspark.sql import DataFrame

from stayfold.functions.columns import alias_columns
from stayfold.operators.skew import attach
from stayfold.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edge list to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    edges_df = _materialize_edges(pairs_df)
    while True:
        bidirectional_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        neighbour_aggs = alias_columns(
            least="least(min(neighbour), node)", degree="count(*)"
        )
        nodes_df = materialize(
            bidirectional_df.groupBy("node").agg(*neighbour_aggs), "nodes"
        )
        if nodes_df.filter("least < node AND degree > 1").isEmpty():
            return edges_df.selectExpr("high AS node", "low AS root")
        edges_df = _apply_small_star(_apply_large_star(edges_df, nodes_df))


def _apply_large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = attach(
        edges_df, nodes_df.selectExpr("node AS low", "least"), "low", spread_by="high"
    )
    return materialize(joined_df.selectExpr("high", "least AS low"), "edges")


def _apply_small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = materialize(
        edges_df.groupBy("high").agg(*alias_columns(least="min(low)")), "nodes"
    )
    joined_df = attach(edges_df, min_neighbour_df, "high", spread_by="low")
    return _materialize_edges(
        joined_df.selectExpr("if(low = least, high, low) AS a", "least AS b")
    )


def _materialize_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return materialize(edges_df.distinct(), "edges")
