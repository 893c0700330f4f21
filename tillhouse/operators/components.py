"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows, and the
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import with_group_aggregate
from tillhouse.sources.scratch import materialize, create_scratch_folder


def link_by_shared_value(members_df: DataFrame) -> DataFrame:
    """Return edges (node, peer) that connect all nodes in ``members_df`` (value, node) that share a value.

    Each node is linked to the smallest node with its value, so a value shared by n nodes produces n - 1 edges rather
    than all pairs.
    """
    return (
        _with_group_min(members_df.distinct(), "value", "node")
        .filter("node != least")
        .selectExpr("node", "least AS peer")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node of the undirected ``edges_df`` (node, peer) to its ``root``, the smallest node in its component.

    Roots themselves, including isolated nodes, are omitted.
    """
    directed_df = edges_df.filter("node != peer").selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    folder = create_scratch_folder(edges_df.sparkSession)
    edges_df = materialize(directed_df.distinct(), folder.path)
    while not _is_forest_of_stars(edges_df):
        previous_folder = folder
        folder = create_scratch_folder(edges_df.sparkSession)
        edges_df = materialize(_small_star(_large_star(edges_df)), folder.path)
        previous_folder.discard()
    return edges_df.withColumnRenamed("peer", "root")


def _with_group_min(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    return with_group_aggregate(
        df, group_col, value_col, "least", F.min(value_col), combine=F.min
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its neighbourhood minimum. Edges point from larger to smaller nodes."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, peer, peer, node) AS (center, neighbour)"
    )
    larger_neighbours_df = _with_group_min(
        bidirectional_df, "center", "neighbour"
    ).filter("neighbour > center")
    return larger_neighbours_df.selectExpr(
        "neighbour AS node", "least(center, least) AS peer"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours_df = _with_group_min(edges_df, "node", "peer")
    return smaller_neighbours_df.selectExpr(
        "if(peer = least, node, peer) AS node", "least AS peer"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Check for convergence: every node has either a single outgoing edge or incoming edges, but not both."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, peer, 0, 1) AS (node, outgoing, incoming)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        (F.sum("outgoing") + F.max("incoming")).alias("roles")
    )
    return degrees_df.filter("roles > 1").isEmpty()
