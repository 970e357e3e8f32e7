import random

from tests.llm import brute_force
from tests.llm.support import to_multiset
from tickertone.llm.groups import connected_components, with_predecessor


def test_assigns_predecessor_to_all_but_earliest_rows_per_key(spark):
    rows = [("hot", n // 2) for n in range(4, 400)] + [
        ("cold", 9),
        (None, 1),
        (None, 2),
    ]
    result = with_predecessor(
        spark.createDataFrame(rows, "key string, place int"), ["key"], "place"
    ).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(rows)
    earliest_rows = [("hot", 2), ("hot", 2), ("cold", 9), (None, 1)]
    assert to_multiset(row[:2] for row in result if row.earlier is None) == to_multiset(
        earliest_rows
    )
    assert all(
        row.earlier < row.place and (row.key, row.earlier) in rows
        for row in result
        if row.earlier is not None
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(40)] + [(399, n) for n in range(100, 399)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(110)]
    component_by_node = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (77, 77)], "one int, other int")
    )
    assert to_multiset(result) == to_multiset(
        (node, min(component)) for node, component in component_by_node.items()
    )
