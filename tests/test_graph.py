from itertools import pairwise
from random import Random

import pytest

from logtally.operators.graph import connected_components, page_rank
from tests.support import make_df, collect_dict

EDGES_SCHEMA = "source int, target int, weight bigint"


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = Random(4).sample(range(300), 300)
    star = [(2000, leaf) for leaf in range(1000, 1500)]
    edges_df = make_df(
        spark, "a int, b int", [*pairwise(chain), *star, *star[:9], (5000, 5000)]
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
    assert collect_dict(connected_components(edges_df), "node", "component") == expected


def test_page_rank_handles_hub_self_loops_and_dangling_nodes(spark):
    nodes = range(20_000)
    edges = [(0, node, 1 + node % 3) for node in nodes[:-1]] + [
        (1, 0, 5),
        (1, 2, 1),
        (2, 2, 1),
    ]
    out_weights = {
        source: sum(w for s, _, w in edges if s == source) for source in (0, 1, 2)
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    ranks_df = page_rank(
        make_df(spark, EDGES_SCHEMA, [*edges, (None, nodes[-1], 1)]), 3, 0.85
    )
    assert collect_dict(ranks_df, "node", "score") == pytest.approx(scores, rel=1e-9)


def test_empty_graphs(spark):
    assert page_rank(make_df(spark, EDGES_SCHEMA, []), 3, 0.85).count() == 0
    assert connected_components(make_df(spark, "a int, b int", [])).count() == 0
