import random
from itertools import pairwise

import pyarrow as pa
import pytest

from findaid.operators import graph
from tests.support import rows


@pytest.fixture(scope="module")
def links():
    """Return edges for a long path of shuffled IDs ending in a cycle, a star, an isolated cycle and a random graph."""
    rng = random.Random(5)
    chain = rng.sample(range(150), 150)
    random_edges = {tuple(rng.sample(range(300, 330), 2)) for _ in range(45)}
    cycle_edges = pairwise([400, 401, 402, 400])
    return sorted(
        {
            *pairwise([*chain, chain[-6]]),
            *((leaf, 250) for leaf in range(200, 250)),
            *cycle_edges,
            *random_edges,
        }
    )


@pytest.fixture
def link_table(spark, links):
    return spark.createDataFrame(
        pa.Table.from_pylist([{"src": src, "dst": dst} for src, dst in links])
    )


def reference_bfs(links, sources):
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbor in [
            dst for src, dst in links if src == node and dst not in distances
        ]:
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def get_nodes(links):
    return {node for link in links for node in link}


def test_shortest_paths(links, link_table):
    expected = [
        (src, *node_distance)
        for src in get_nodes(links)
        for node_distance in reference_bfs(links, [src]).items()
        if node_distance[1]
    ]
    assert rows(graph.shortest_paths(link_table)) == sorted(expected)


def test_shortest_distances(spark, links, link_table):
    sources = [*(get_nodes(links) - {dst for _, dst in links}), 300]
    distances_df = graph.shortest_distances(
        link_table, spark.createDataFrame(pa.table({"node": sources}))
    )
    assert rows(distances_df) == sorted(reference_bfs(links, sources).items())


def test_connected_components(links, link_table):
    undirected_links = links + [(dst, src) for src, dst in links]
    roots = {
        node: min(reference_bfs(undirected_links, [node])) for node in get_nodes(links)
    }
    assert rows(graph.connected_components(link_table)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "part", ["true", "dst = 250"], ids=["with loops", "all walks end early"]
)
def test_pagerank(link_table, part):
    links = rows(link_table.filter(part))
    nodes = get_nodes(links)
    targets = {
        node: [dst for src, dst in links if src == node] or nodes for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node in nodes:
            for target in targets[node]:
                scores[target] += 0.85 * previous_scores[node] / len(targets[node])
    assert dict(
        rows(graph.pagerank(link_table.filter(part), 7), "node", "score")
    ) == pytest.approx(scores, rel=1e-10)
