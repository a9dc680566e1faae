import random
from collections import defaultdict

import pytest

from loadproof.operators import graph
from tests.support import assert_rows_equal, make_df, collect_rows


def make_random_edges(seed):
    """Generate a hub, an attached long chain with random ids, sparse clusters, self-loops and duplicate edges."""
    rng = random.Random(seed)
    chain = [0, *rng.sample(range(1000, 2**60), 400)]
    edges = [(0, leaf) for leaf in range(1, 200)] + list(zip(chain, chain[1:]))
    edges += [(rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(200)]
    return [*edges, (500, 500), (1, 0), (1, 0)]


def multi_source_bfs(edges, sources):
    """Return (hops, nearest source) for each reachable node using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    frontier = labels = {source: (0, source) for source in sources}
    while frontier:
        candidates = [
            ((hops + 1, source), neighbour)
            for node, (hops, source) in frontier.items()
            for neighbour in neighbours[node]
        ]
        frontier = {
            node: label
            for label, node in sorted(candidates, reverse=True)
            if node not in labels
        }
        labels = labels | frontier
    return labels


@pytest.mark.parametrize("block_edges", [graph.BLOCK_EDGES, 300])
def test_connected_components_match_bfs(spark, block_edges):
    edges = make_random_edges(1)
    components = defaultdict(list)
    for node, component in collect_rows(
        graph.connected_components(
            make_df(spark, "src long, dst long", edges), block_edges
        )
    ):
        components[component].append(node)
    assert sum(map(len, components.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        sorted(members) == sorted(multi_source_bfs(edges, [component]))
        for component, members in components.items()
    )


@pytest.mark.parametrize("block_edges", [graph.BLOCK_EDGES, 600])
def test_nearest_sources_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch, block_edges
):
    checkpoints = []
    original_write_table = graph.write_table
    monkeypatch.setattr(
        graph,
        "write_table",
        lambda df, location: checkpoints.append(original_write_table(df, location))
        or checkpoints[-1],
    )
    edges = make_random_edges(2)
    sources = [5, 3, 500, 777, *range(-300, -1, 40)]
    expected = multi_source_bfs(edges, sources)

    sources_df = make_df(spark, "node long, source long", zip(sources, sources))
    result_df = graph.find_nearest_sources(
        make_df(spark, "src long, dst long", edges), sources_df, block_edges
    )
    assert_rows_equal(result_df, [(node, *label) for node, label in expected.items()])
    assert max(hops for hops, _ in expected.values()) > 400
    assert len(checkpoints) < 25
    # Only improved labels are written, so the checkpoints total little more than one label per node.
    assert sum(checkpoint.count() for checkpoint in checkpoints) < 2 * len(expected)


def test_graph_without_edges_returns_only_source_nodes(spark):
    edges_df = make_df(spark, "src string, dst string", [])
    assert_rows_equal(graph.connected_components(edges_df), [])
    assert_rows_equal(
        graph.find_nearest_sources(
            edges_df, make_df(spark, "node string, source long", [("a", 1)])
        ),
        [("a", 0, 1)],
    )


def test_small_graph_is_partitioned_into_min_blocks(spark, monkeypatch):
    block_counts = []
    original_contract = graph._contract
    monkeypatch.setattr(
        graph,
        "_contract",
        lambda edges, *args: block_counts.append(edges.blocks)
        or original_contract(edges, *args),
    )
    chain_df = make_df(spark, "src long, dst long", [(n, n + 1) for n in range(40)])
    assert (
        graph.connected_components(chain_df).select("component").distinct().count() == 1
    )
    assert block_counts[0] == graph.MIN_BLOCKS > 1
