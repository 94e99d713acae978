"""Clusters by modularity: planted circles are found, and the division keeps its three guarantees."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from bridgeflow import reports
from bridgeflow.graph import algorithms, clusters, funds
from bridgeflow.graph.algorithms import label_propagation
from bridgeflow.graph.clusters import modularity_clusters

EDGES = "a string, b string, w long"


def modularity(edges, cluster):
    total, inside, ends = sum(w for *_, w in edges), 0, defaultdict(int)
    for a, b, w in edges:
        inside += w * (cluster[a] == cluster[b])
        ends[cluster[a]] += w
        ends[cluster[b]] += w
    return inside / total - sum((d / (2 * total)) ** 2 for d in ends.values())


def connected(edges, nodes):
    seen, todo = set(), [min(nodes)]
    while todo:
        node = todo.pop()
        if node not in seen:
            seen.add(node)
            todo += [b if a == node else a for a, b, _ in edges if node in (a, b) and {a, b} <= nodes]
    return seen == nodes


@pytest.mark.parametrize("seed", [1, 2])
def test_planted_circles_and_guarantees(spark, seed):
    """Made-up graph: 6 circles of 8 addresses, a hub that deals with everyone, and a few random pairs."""
    draw = random.Random(seed)
    weights = {}
    for circle in range(6):
        for a, b in itertools.combinations([f"{circle}-{i}" for i in range(8)], 2):
            if draw.random() < 0.7:
                weights[a, b] = draw.randint(3, 9)
    for _ in range(20):
        a, b = sorted(draw.sample([f"{c}-{i}" for c in range(6) for i in range(8)], 2))
        weights.setdefault((a, b), 1)
    weights |= {(f"{c}-{i}", "hub"): 1 for c in range(6) for i in range(8)}
    edges = [(a, b, w) for (a, b), w in weights.items()]
    table = spark.createDataFrame(edges, EDGES)
    start = label_propagation(table)
    found = {r.node: r for r in modularity_clusters(table, start).collect()}
    cluster = {node: r.cluster for node, r in found.items()}

    assert len({cluster[f"{c}-0"] for c in range(6)}) == 6
    assert all(cluster[f"{c}-{i}"] == cluster[f"{c}-0"] for c in range(6) for i in range(8))
    score = modularity(edges, cluster)
    assert score >= modularity(edges, {r.node: r.label for r in start.collect()}) - 1e-12
    for one, other in itertools.combinations(sorted(set(cluster.values())), 2):
        assert modularity(edges, {n: one if c == other else c for n, c in cluster.items()}) <= score + 1e-12
    for name in set(cluster.values()):
        nodes = {n for n, c in cluster.items() if c == name}
        assert min(nodes) == name and connected(edges, nodes)
        row = found[name]
        assert row["size"] == len(nodes)
        assert row.inside == sum(w for a, b, w in edges if {a, b} <= nodes)
        assert row.outside == sum(w for a, b, w in edges if len({a, b} & nodes) == 1)


def test_no_pairs(spark):
    empty = spark.createDataFrame([], EDGES)
    assert modularity_clusters(empty, label_propagation(empty)).collect() == []


@pytest.mark.parametrize("report", [
    "address_clusters",
    "address_communities",
    "address_personal_pagerank",
    "trace_funds_forward",
    "address_pagerank",
])
def test_rounds_move_numbers_instead_of_addresses(spark, sf0001, monkeypatch, report):
    steps, cut = [], algorithms.cut

    def noted(rows):
        steps.append(dict(rows.dtypes))
        return cut(rows)

    for module in (algorithms, clusters, funds):
        monkeypatch.setattr(module, "cut", noted, raising=False)
    assert getattr(reports, report)(spark, sf0001).first()[0]
    assert len(steps) > 3 and not any("string" in kind for types in steps for kind in types.values())
