"""Check single-task and distributed graph operators against plain Python results."""

import random

import pytest
from faunaflow.operators.components import connected_components


@pytest.mark.parametrize("edges_per_task", [10_000, 20])
def test_connected_components_of_long_chains_and_large_stars(spark, edges_per_task):
    nodes = random.Random(2).sample(range(-1_000, 1_000), 400)
    chain = nodes[:200]
    star = nodes[200:360]
    pair_nodes = nodes[360:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [
        *zip(pair_nodes[::2], pair_nodes[1::2]),
        *zip(pair_nodes[1::2], pair_nodes[::2]),
    ]
    components = [chain, star, *zip(pair_nodes[::2], pair_nodes[1::2])]
    edges_df = spark.createDataFrame(
        [*edges, (5_000, 5_000), (5_001, None)], "a bigint, b bigint"
    )
    assert dict(connected_components(edges_df, edges_per_task).collect()) == {
        node: min(component) for component in components for node in component
    }
