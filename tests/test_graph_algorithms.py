"""Graph jobs on tiny hand graphs and against brute force on the sample address graph."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bridgeflow import reports
from bridgeflow.graph import algorithms
from bridgeflow.graph.edges import undirected_edges


def und(spark, pairs):
    rows = [(min(a, b), max(a, b)) for a, b in pairs if a != b]
    df = spark.createDataFrame(sorted(set(rows)), "a string, b string")
    return df.withColumn("w", F.lit(1).cast("long"))


def directed(spark, pairs):
    return spark.createDataFrame([(a, b, 1) for a, b in pairs], "src string, dst string, n long")


def test_empty_graph(spark, tmp_path):
    e = und(spark, [])
    assert algorithms.connected_components(e, state_dir=str(tmp_path / "c")).count() == 0
    assert algorithms.triangles(e).count() == 0
    assert algorithms.k_core(e, 2).count() == 0
    assert algorithms.pagerank(directed(spark, [])).count() == 0


def test_components_two_parts_and_isolated(spark, tmp_path):
    e = und(spark, [("1", "2"), ("3", "4"), ("4", "5")])
    extra = spark.createDataFrame([("9",)], "address string")
    got = {r.node: r.component for r in algorithms.connected_components(e, extra, str(tmp_path / "c")).collect()}
    assert got == {"1": "1", "2": "1", "3": "3", "4": "3", "5": "3", "9": "9"}


def test_components_resume_from_stored_rounds(spark, tmp_path):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    state = str(tmp_path / "state")
    first = algorithms.connected_components(und(spark, chain), state_dir=state)
    stamps = {d: os.path.getmtime(f"{state}/{d}") for d in os.listdir(state) if d.startswith("round=")}
    again = algorithms.connected_components(und(spark, chain), state_dir=state)
    # a finished run is not redone: no round is added or rewritten
    assert {d: os.path.getmtime(f"{state}/{d}") for d in os.listdir(state) if d.startswith("round=")} == stamps
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert {r.component for r in again.collect()} == {"n000"}


def test_triangle_with_tail(spark):
    got = {r.node: r for r in algorithms.triangles(und(spark, [("1", "2"), ("2", "3"), ("1", "3"), ("3", "4")]))
           .collect()}
    assert {k: v.triangles for k, v in got.items()} == {"1": 1, "2": 1, "3": 1, "4": 0}
    assert got["3"].clustering == pytest.approx(1 / 3)
    assert got["4"].clustering is None


def test_k_core(spark):
    e = und(spark, [("1", "2"), ("2", "3"), ("1", "3"), ("3", "4")])
    assert {r.node: r.core_degree for r in algorithms.k_core(e, 2).collect()} == {"1": 2, "2": 2, "3": 2}
    assert algorithms.k_core(und(spark, [("1", "2"), ("2", "3"), ("3", "4")]), 2).count() == 0


def test_pagerank_dangling_mass_and_sum(spark):
    ranks = {r.node: r.rank for r in algorithms.pagerank(directed(spark, [("1", "2")])).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    # node 2 has no out-edge; its rank is spread over both nodes each round
    assert ranks["2"] > ranks["1"]


def test_hops_on_path(spark):
    e = directed(spark, [("1", "2"), ("2", "3"), ("3", "4"), ("4", "5")])
    seeds = spark.createDataFrame([("1",)], "node string")
    got = {r.node: r.hops for r in algorithms.hops_from(e, seeds, 3).collect()}
    assert got == {"1": 0, "2": 1, "3": 2, "4": 3}


def test_cheapest_paths_prefer_cost_then_hops(spark):
    e = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("a", "c", 2.0), ("c", "d", 5.0), ("a", "d", 9.0)],
                              "src string, dst string, cost double")
    seeds = spark.createDataFrame([("a",)], "node string")
    got = {r.node: (r.cost, r.hops) for r in algorithms.cheapest_paths(e, seeds).collect()}
    assert got == {"a": (0.0, 0), "b": (1.0, 1), "c": (2.0, 1), "d": (7.0, 2)}


def _clique(prefix):
    return [(f"{prefix}{i}", f"{prefix}{j}") for i in range(4) for j in range(i + 1, 4)]


def test_label_propagation_two_cliques(spark):
    clique = _clique
    labels = {r.node: r.label for r in algorithms.label_propagation(und(spark, clique("a") + clique("b")), 10)
              .collect()}
    assert len({labels[f"a{i}"] for i in range(4)}) == 1
    assert len({labels[f"b{i}"] for i in range(4)}) == 1


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_address_components_match_union_find(spark, sf001, tmp_path):
    got = {r.address: (r.component, r.size) for r in
           reports.address_components(spark, sf001, str(tmp_path / "state")).collect()}
    valid = reports._data(spark, sf001).valid_transfers
    pairs = [(r.a, r.b) for r in undirected_edges(valid).collect()]
    roots = _union_find(pairs)
    selfs = {r.sender_key for r in valid.where(F.lower(F.trim("recipient")) == F.col("sender_key")).collect()}
    for s in selfs:
        roots.setdefault(s, s)
    members = defaultdict(list)
    for node, root in roots.items():
        members[root].append(node)
    want = {node: (min(members[root]), len(members[root])) for node, root in roots.items()}
    assert got == want


def test_address_k_core_invariant(spark, sf001):
    core = {r.address: r.core_degree for r in reports.address_k_core(spark, sf001, 3).collect()}
    assert core and all(d >= 3 for d in core.values())
    pairs = [(r.a, r.b) for r in reports._address_edges(spark, sf001).collect()]
    inside = defaultdict(int)
    for a, b in pairs:
        if a in core and b in core:
            inside[a] += 1
            inside[b] += 1
    assert dict(inside) == core


def test_address_pagerank_sums_to_one(spark, sf001):
    total = reports.address_pagerank(spark, sf001).agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-9)


def test_components_resume_after_a_stop(spark, tmp_path):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    state = str(tmp_path / "state")
    # a run stopped after three rounds: the stored rounds are all that remain of it
    algorithms.connected_components(und(spark, chain), state_dir=state)
    last = max(int(d.split("=")[1]) for d in os.listdir(state) if d.startswith("round="))
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    for d in ["edges"] + [f"round={k}" for k in range(min(3, last) + 1)]:
        os.symlink(f"{state}/{d}", f"{partial}/{d}")
    resumed = algorithms.connected_components(und(spark, chain), state_dir=partial)
    assert {r.component for r in resumed.collect()} == {"n000"}
    assert resumed.count() == 41


def test_address_components_store_numbers_by_round(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    found = reports.address_components(spark, sf0001, state)
    assert found.where("component <= address").count() == found.count() > 0
    assert dict(spark.read.parquet(f"{state}/round=0").dtypes) == {"node": "bigint", "label": "bigint"}
