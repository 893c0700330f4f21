from itertools import pairwise
from random import Random

from tests.support.comparison import values
from tillhouse.operators.components import connected_components, link_by_shared_value
from tillhouse.sources.literals import create_literal_df


def flood_fill_roots(edges):
    root_by_node = {node: node for edge in edges for node in edge}
    while any(root_by_node[a] != root_by_node[b] for a, b in edges):
        for a, b in edges:
            root_by_node[a] = root_by_node[b] = min(root_by_node[a], root_by_node[b])
    return sorted((node, root) for node, root in root_by_node.items() if node != root)


def test_connected_components_finds_min_node_in_long_chains_cycles_and_stars(spark):
    rng = Random(3)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    star_edges = [(2500, leaf) for leaf in range(2000, 2400)]
    edges = chain_edges + random_edges + star_edges + [(5000, 5000), *chain_edges[:3]]
    assert values(
        connected_components(create_literal_df(spark, edges, "node int, peer int"))
    ) == flood_fill_roots(edges)


def test_shared_value_links_nodes_to_min_node_instead_of_all_pairs(spark):
    members_df = spark.range(10_000).selectExpr(
        "'placeholder' AS value", "id % 5000 AS node"
    )
    assert values(link_by_shared_value(members_df)) == [
        (node, 0) for node in range(1, 5000)
    ]
