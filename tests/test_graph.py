"""Tests that compare the graph algorithms with brute-force reference results."""

from itertools import pairwise, product
from random import Random

import pytest

from tallyhouse.operators import graph
from tallyhouse.sources.literals import literal_table
from tests.support import assert_rows, run_checks_concurrently


def build_test_graph():
    """Build a hub, a ladder that needs several passes, long and linked cycles, and random edges."""
    rng = Random(5)
    ids = rng.sample(range(1000), 140)
    hub = ids[0]
    ladder = ids[1:23]
    cycle = ids[23:34]
    other_nodes = ids[34:]
    edges = [*pairwise(ladder), *pairwise(ladder[::2]), *pairwise([*cycle, cycle[0]])]
    edges += [(hub, node) for node in rng.sample(other_nodes, 50)]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(70)]
    edges += pairwise(
        [cycle[3], 2000, 2001, 2000, 2003, 2002, 2003, 2004, 2005, 2005, 2006]
    )
    return edges + edges[:9]


EDGES = build_test_graph()
NODES = sorted({node for edge in EDGES for node in edge})


def compute_hop_counts(start, edges=EDGES):
    """Return the minimum hop count (at least one) from ``start`` to each reachable node."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


HOP_COUNTS = {node: compute_hop_counts(node) for node in NODES}
SHORTEST_PATHS = [
    (src, dst, hops)
    for src in NODES
    for dst, hops in HOP_COUNTS[src].items()
    if src != dst
]
CYCLIC_NODES = [node for node in NODES if node in HOP_COUNTS[node]]


def check_all_shortest_paths(nodes, edges):
    assert_rows(graph.all_shortest_paths(edges), SHORTEST_PATHS)


def check_shortest_paths_from(nodes, edges):
    paths = graph.shortest_paths_from(edges.filter("src < 600"), edges)
    assert_rows(paths, [path for path in SHORTEST_PATHS if path[0] < 600])


def check_longest_path_levels(nodes, edges):
    levels = {
        node: 0
        for node in NODES
        if not any(node in HOP_COUNTS[start] for start in CYCLIC_NODES)
    }
    for _ in NODES:
        for src, dst in EDGES:
            if dst in levels:
                levels[dst] = max(levels[dst], levels[src] + 1)
    assert max(levels.values()) > 2 * graph.JOINS_PER_LABEL_PASS
    assert_rows(
        graph.longest_path_levels(nodes, edges), [(n, levels.get(n)) for n in NODES]
    )


def check_connected_groups(nodes, edges):
    undirected_edges = EDGES + [edge[::-1] for edge in EDGES]
    assert_rows(
        graph.connected_groups(edges),
        [(n, min(compute_hop_counts(n, undirected_edges))) for n in NODES],
    )


def check_cyclic_groups(nodes, edges):
    expected = [
        (n, min(other for other in HOP_COUNTS[n] if n in HOP_COUNTS[other]))
        for n in CYCLIC_NODES
    ]
    assert_rows(graph.cyclic_groups(edges), expected)


CHECKS = {
    "all_shortest_paths": check_all_shortest_paths,
    "shortest_paths_from": check_shortest_paths_from,
    "longest_path_levels": check_longest_path_levels,
    "connected_groups": check_connected_groups,
    "cyclic_groups": check_cyclic_groups,
}


def create_graph_tables(spark, edges):
    nodes = literal_table(
        spark, {(node,) for edge in edges for node in edge}, "node bigint"
    )
    return nodes, literal_table(spark, edges, "src bigint, dst bigint")


@pytest.fixture(scope="module")
def on_the_tangle(request, large_spark):
    return run_checks_concurrently(
        request, lambda job: CHECKS[job](*create_graph_tables(large_spark, EDGES))
    )


@pytest.mark.parametrize("job", CHECKS)
def test_matches_brute_force(on_the_tangle, job):
    on_the_tangle[job].result()


def test_all_shortest_paths_has_no_depth_limit(spark):
    _, chain = create_graph_tables(spark, list(pairwise(range(131))))
    expected = [(src, dst, dst - src) for dst in range(131) for src in range(dst)]
    assert_rows(graph.all_shortest_paths(chain), expected)


def test_traversals_have_no_depth_limit(spark):
    nodes, edges = create_graph_tables(spark, [*pairwise(range(131)), (130, 128)])
    paths = graph.shortest_paths_from(edges.filter("src = 0"), edges)
    assert_rows(paths, [(0, node, node) for node in range(1, 131)])
    levels = graph.longest_path_levels(nodes, edges)
    assert_rows(levels, [(node, node if node < 128 else None) for node in range(131)])


def test_traversal_avoids_cross_product_of_hub_edges(monkeypatch, spark):
    hub_edges = [
        edge for node in range(100, 200) for edge in ((node, -1), (-1, node + 100))
    ]
    nodes, edges = create_graph_tables(spark, [*pairwise(range(11)), *hub_edges])
    row_counts = []
    materialize_measured = graph.materialize_measured

    def materialize_spy(df, **metric_exprs):
        materialized_df, metrics = materialize_measured(df, **metric_exprs)
        row_counts.append(
            materialized_df.filter("hops > 0").count() if "hops" in df.columns else 0
        )
        return materialized_df, metrics

    monkeypatch.setattr(graph, "materialize_measured", materialize_spy)
    paths = graph.shortest_paths_from(edges.filter("src = 0"), edges)
    assert_rows(paths, [(0, node, node) for node in range(1, 11)])
    levels = graph.longest_path_levels(nodes, edges).filter("node BETWEEN 0 AND 10")
    assert_rows(levels, [(node, node) for node in range(11)])
    assert max(row_counts) <= edges.count()


def test_traversal_materializes_each_pair_once_in_dense_graph_with_hub(
    monkeypatch, spark
):
    layers = [range(start, start + 6) for start in range(0, 72, 6)]
    dense_edges = [
        edge
        for parents, children in pairwise(layers)
        for edge in product(parents, children)
    ]
    _, edges = create_graph_tables(
        spark, [*dense_edges, *((node, -1) for node in range(72))]
    )
    row_counts = []
    materialize_measured = graph.materialize_measured

    def materialize_spy(df, **metric_exprs):
        materialized_df, metrics = materialize_measured(df, **metric_exprs)
        row_counts.append(metrics["row_count"] if "longest" in metric_exprs else 0)
        return materialized_df, metrics

    monkeypatch.setattr(graph, "materialize_measured", materialize_spy)
    assert graph.all_shortest_paths(edges).count() == 66 * 36 + 72
    assert sum(row_counts) == 66 * 36 - len(dense_edges)


def test_long_shuffled_chain_is_one_connected_component(spark):
    _, chain = create_graph_tables(
        spark, list(pairwise(Random(1).sample(range(500), 500)))
    )
    assert_rows(graph.connected_groups(chain), [(node, 0) for node in range(500)])


@pytest.mark.parametrize(
    "depth", [graph.JOINS_PER_LABEL_PASS - 1, graph.JOINS_PER_LABEL_PASS]
)
def test_chain_ending_at_pass_boundary_is_not_flagged_as_cycle(spark, depth):
    levels = graph.longest_path_levels(
        *create_graph_tables(spark, list(pairwise(range(depth + 1))))
    )
    assert_rows(levels, [(node, node) for node in range(depth + 1)])
