import random
from itertools import pairwise

from docketry.operators.graph import connected_components, find_reachable_nodes
from tests.brute_force import groups_of
from tests.tables import local, collect_rows


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    edges = list(pairwise(range(1500))) + [(2000, leaf) for leaf in range(2001, 2500)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3400, 3800)) for _ in range(400)
    ]
    edges_df = local(
        spark, "source int, target int", [*edges, *edges[:9], (9999, 9999)]
    )

    components = {}
    for node, component in collect_rows(
        connected_components(edges_df), "node", "component"
    ):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, groups_of(edges))
    )


def test_find_reachable_nodes_follows_only_paths_from_start_nodes(spark):
    edges = [("a", n, n + 2) for n in range(41)] + [
        ("b", 0, 5),
        ("b", 1, 5),
        ("b", 5, 0),
    ]
    result_df = find_reachable_nodes(
        local(spark, "graph string, node int", [("a", 0), ("b", 0), ("c", 7)]),
        local(spark, "graph string, source int, target int", edges),
        ["graph"],
    )
    expected = [("a", n) for n in range(0, 43, 2)] + [("b", 0), ("b", 5), ("c", 7)]
    assert sorted(collect_rows(result_df, "graph", "node")) == expected
