"""Tests comparing graph operators with brute force on chains, hubs, cycles and random graphs."""

import random

import pytest

from noticemill.operators import breadth_first, components, cycles, hierarchy
from noticemill.operators.breadth_first import find_nearest_origin
from noticemill.operators.components import connected_components
from noticemill.operators.nearest import find_nearest_other_origin
from noticemill.operators.pagerank import pagerank
from tests.support import sort_rows, to_sorted_tuples


def make_chain_edges(prefix, length):
    return [(f"{prefix}{n:04d}", f"{prefix}{n + 1:04d}") for n in range(length)]


def make_random_edges(num_nodes, num_edges, seed=0):
    rng = random.Random(seed)
    return [
        (f"t{rng.randrange(num_nodes)}", f"t{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def reverse_edges(edges):
    return [(dst, src) for src, dst in edges]


def shortest_distances(edges, origin):
    distances, frontier, hops = {origin: 0}, {origin}, 0
    while frontier := {dst for src, dst in edges if src in frontier} - distances.keys():
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


def create_edges_df(spark, edges, schema="src string, dst string"):
    return spark.createDataFrame(edges, schema)


def create_nodes_df(spark, nodes):
    return spark.createDataFrame([(node,) for node in nodes], "node string")


@pytest.mark.parametrize("edges_per_task", [2, 200_000])
def test_connected_components(spark, at_any_size, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "_EDGES_PER_TASK", edges_per_task)
    hub_edges = [("hub", f"spoke{n}") for n in range(300)]
    edges = (
        make_chain_edges("c", 600)
        + hub_edges
        + make_random_edges(120, 70)
        + [("self", "self"), ("𠮷", ""), ("𠮷", "")]
    )
    members = {}
    for node, component in to_sorted_tuples(
        connected_components(create_edges_df(spark, edges))
    ):
        members.setdefault(component, []).append(node)
    assert sum(map(len, members.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, nodes in members.items():
        assert sorted(nodes) == sorted(
            shortest_distances(edges + reverse_edges(edges), component)
        )


def test_strongly_connected_components(spark, as_if_huge):
    hub_edges = [
        edge for n in range(30) for edge in (("hub", f"spoke{n}"), (f"spoke{n}", "hub"))
    ]
    bridged_cycle = [
        ("a", "b"),
        ("b", "a"),
        ("b", "between"),
        ("between", "hub"),
        ("self", "self"),
    ]
    edges = hub_edges + bridged_cycle * 2 + make_random_edges(30, 45)
    reachable = {
        node: shortest_distances(edges, node) for edge in edges for node in edge
    }
    sccs = (
        {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    )
    members = {}
    for node, component in to_sorted_tuples(
        cycles.strongly_connected_components(create_edges_df(spark, edges))
    ):
        members.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in members.items())
    expected = {tuple(sorted(scc)) for scc in sccs if len(scc) > 1}
    assert {tuple(sorted(nodes)) for nodes in members.values()} == expected


def test_long_cycle_does_not_require_one_iteration_per_edge(spark, monkeypatch):
    length = 5_000
    stage_calls = []
    original_stage = cycles.stage
    monkeypatch.setattr(
        cycles,
        "stage",
        lambda *args, **kwargs: stage_calls.append(args[1])
        or original_stage(*args, **kwargs),
    )
    cycle_df = create_edges_df(
        spark, [(str(n), str((n + 1) % length)) for n in range(length)]
    )
    sizes_df = (
        cycles.strongly_connected_components(cycle_df).groupBy("component").count()
    )
    assert [size for _, size in to_sorted_tuples(sizes_df)] == [length]
    assert len(stage_calls) < 50


def nearest_by_brute_force(edges, origins, itself):
    nearest = {}
    for origin in origins:
        for node, hops in shortest_distances(edges, origin).items():
            if itself or node != origin:
                nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))
    return sort_rows((node, origin, hops) for node, (hops, origin) in nearest.items())


def test_nearest_origin_on_undirected_graph(spark, at_any_size):
    edges = make_random_edges(40, 50) + make_chain_edges("c", 6)
    origins = ["t1", "t2", "t30", "c0000", "c0006", "alone"]
    result_df = find_nearest_origin(
        create_edges_df(spark, edges), create_nodes_df(spark, origins)
    )
    assert to_sorted_tuples(result_df) == nearest_by_brute_force(
        edges + reverse_edges(edges), origins, itself=True
    )


@pytest.mark.parametrize("free_paths", [0, 10_000_000])
def test_bfs_with_path_doubling_finds_all_reachable_nodes(
    spark, monkeypatch, free_paths
):
    monkeypatch.setattr(breadth_first, "_FREE_PATHS", free_paths)
    # The two searches meet at the chain's midpoint, which leads to a cycle and a random subgraph.
    cycle = [
        ("c0016", "r0000"),
        *make_chain_edges("r", 21),
        ("r0021", "r0000"),
        ("r0009", "t0"),
    ]
    edges = (
        make_chain_edges("c", 32)
        + cycle
        + make_random_edges(20, 30)
        + make_chain_edges("x", 9)
    )
    origins = ["c0000", "c0032"]
    result_df = find_nearest_origin(
        create_edges_df(spark, edges), create_nodes_df(spark, origins)
    )
    assert to_sorted_tuples(result_df) == nearest_by_brute_force(
        edges + reverse_edges(edges), origins, itself=True
    )


def test_nearest_other_origin_handles_long_chain_and_cycle_without_origin(spark):
    cycle = [
        *make_chain_edges("r", 4),
        ("r0004", "r0000"),
        ("r0002", "below"),
        ("r0003", "c0700"),
    ]
    edges = make_chain_edges("c", 2000) + cycle + [("c0010", "c1500")]
    origins = ["c0003", "c1900"]
    result_df = find_nearest_other_origin(
        create_edges_df(spark, edges), create_nodes_df(spark, origins)
    )
    assert to_sorted_tuples(result_df) == nearest_by_brute_force(
        edges, origins, itself=False
    )


def test_nearest_other_origin_excludes_self_on_cycle(spark, at_any_size):
    cycle = [("a", "x"), ("x", "a"), ("far", "y"), ("y", "z"), ("z", "x")]
    cycle += [("only", "w"), ("w", "only")]
    edges = cycle + make_random_edges(25, 45)
    origins = ["a", "far", "only", "t1", "t2", "t3"]
    result_df = find_nearest_other_origin(
        create_edges_df(spark, edges), create_nodes_df(spark, origins)
    )
    assert to_sorted_tuples(result_df) == nearest_by_brute_force(
        edges, origins, itself=False
    )


def totals_by_brute_force(edges, amounts):
    rows = []
    for ancestor in {parent for _, parent in edges}:
        descendants = shortest_distances(reverse_edges(edges), ancestor)
        del descendants[ancestor]
        if descendants:
            total = sum(amounts.get(node, 0) for node in descendants)
            rows.append(
                (
                    ancestor,
                    amounts.get(ancestor, 0),
                    len(descendants),
                    max(descendants.values()),
                    total,
                )
            )
    return sort_rows(rows)


def test_descendant_totals_count_each_descendant_once(spark):
    diamond = [
        ("d", "l"),
        ("d", "r"),
        ("l", "top"),
        ("r", "top"),
        ("d", "top"),
        ("d", "d"),
    ]
    tree = [(f"b{n}", f"b{n // 3}") for n in range(1, 120)] + [("b0", "d")]
    edges = diamond * 2 + tree + make_chain_edges("c", 40) + make_random_edges(15, 22)
    amounts = {child: len(child) for child, _ in edges[::2]} | {"top": 7, "stranger": 1}
    result_df = hierarchy.descendant_totals(
        create_edges_df(spark, edges, "child string, parent string"),
        spark.createDataFrame(list(amounts.items()), "node string, amount bigint"),
    )
    assert to_sorted_tuples(result_df) == totals_by_brute_force(edges, amounts)


def test_tree_contraction_preserves_cycles_and_multi_parent_nodes(spark, as_if_huge):
    cycle = [
        *make_chain_edges("r", 4),
        ("r0004", "r0000"),
        *make_chain_edges("below", 11),
        ("below0011", "r0002"),
    ]
    edges = (
        cycle
        + make_chain_edges("c", 3)
        + [("shared", "c0000"), ("shared", "c0002"), ("leaf", "shared")]
    )
    amounts = {child: len(child) for child, _ in edges}
    result_df = hierarchy.descendant_totals(
        create_edges_df(spark, edges, "child string, parent string"),
        spark.createDataFrame(list(amounts.items()), "node string, amount bigint"),
    )
    assert to_sorted_tuples(result_df) == totals_by_brute_force(edges, amounts)


def test_contracts_chain_too_long_for_transitive_closure(spark):
    length = 50_000
    edges_df = spark.range(length).selectExpr(
        "string(id) AS child", "string(id + 1) AS parent"
    )
    result_df = hierarchy.descendant_totals(
        edges_df, edges_df.selectExpr("child AS node", "2L AS amount")
    )
    expected = [(str(n), 2 * (n < length), n, n, 2 * n) for n in range(1, length + 1)]
    assert to_sorted_tuples(result_df) == sort_rows(expected)


def test_contracts_long_chain_attached_to_cycle(spark, monkeypatch):
    length = 12_000
    captured_dfs = []
    original_shortest_paths = hierarchy.shortest_paths
    monkeypatch.setattr(
        hierarchy,
        "shortest_paths",
        lambda df: captured_dfs.append(df) or original_shortest_paths(df),
    )
    edges = [(str(n), str(n + 1)) for n in range(length)] + [
        ("12000", "x"),
        ("x", "12000"),
    ]
    edges = create_edges_df(spark, edges, "child string, parent string")
    result_df = hierarchy.descendant_totals(
        edges, edges.selectExpr("child AS node", "2L AS amount")
    )
    expected = [(str(n), 2, n, n, 2 * n) for n in range(1, length)]
    expected += [("12000", 2, 12_001, 12_000, 24_002), ("x", 2, 12_001, 12_001, 24_002)]
    assert to_sorted_tuples(result_df) == sort_rows(expected)
    assert captured_dfs[0].count() == 2


def test_shortest_paths_are_complete_for_node_with_many_ancestors(spark):
    edges = make_chain_edges("c", 7) + [("c0000", f"owner{n}") for n in range(254)]
    expected = [
        (child, ancestor, hops)
        for child in {child for child, _ in edges}
        for ancestor, hops in shortest_distances(edges, child).items()
        if hops
    ]
    result_df = hierarchy.shortest_paths(
        create_edges_df(spark, edges, "child string, parent string")
    )
    assert to_sorted_tuples(result_df) == sort_rows(expected)


def pagerank_by_brute_force(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    adjacency = {node: {dst for src, dst in edges if src == node} for node in nodes}
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contribs = dict.fromkeys(adjacency, 0.0)
        for node, rank in ranks.items():
            for target in adjacency[node] or adjacency:
                contribs[target] += rank / len(adjacency[node] or adjacency)
        ranks = {
            node: 0.15 / len(adjacency) + 0.85 * value
            for node, value in contribs.items()
        }
    return ranks


def test_pagerank(spark, at_any_size):
    edges = (
        make_random_edges(12, 20)
        + [("hub", f"t{n}") for n in range(12)]
        + [("t1", "sink")] * 2
    )
    result_df = pagerank(
        create_edges_df(spark, edges), iterations=20, damping=0.85
    ).select("node", "rank")
    assert dict(to_sorted_tuples(result_df)) == pytest.approx(
        pagerank_by_brute_force(edges, 20), rel=1e-12
    )


def test_pagerank_without_sinks_keeps_nodes_with_no_incoming_edges(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b")]
    ranks = dict(
        to_sorted_tuples(
            pagerank(create_edges_df(spark, edges), 20, damping=0.85).select(
                "node", "rank"
            )
        )
    )
    assert ranks == pytest.approx(pagerank_by_brute_force(edges, 20), rel=1e-12)
    assert (ranks["a"], sum(ranks.values())) == pytest.approx((0.05, 1))
