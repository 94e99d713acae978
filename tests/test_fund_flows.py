"""Tracing, circles and journeys of funds against plain versions on made-up transfers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from bridgeflow.graph import circles, funds
from bridgeflow.operators import journeys
from bridgeflow.operators.busy_keys import BusyKeys

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def at(hour: int) -> dt.datetime:
    return START + dt.timedelta(hours=hour)


def made_up_transfers(rng: random.Random, n: int) -> list[tuple]:
    """Few addresses and few instants, so that paths are long and ties are common; ``hub`` sends half of all."""
    names = [f"a{i}" for i in range(14)]
    return [("hub" if rng.random() < 0.5 else rng.choice(names), rng.choice([*names, "hub"]), at(rng.randrange(-2, 40)),
             f"{rng.randrange(6)}", i) for i in range(n)]


def time_ordered_pass(transfers: list[tuple], seed: str) -> dict[str, tuple]:
    reached = {seed: (START, None, None, None, 0)}
    for src, dst, when, tx, log in sorted(transfers, key=lambda t: t[2:]):
        carries = src in reached and (reached[src][0] < when or src == seed and reached[src][0] <= when)
        if carries and dst not in reached:
            reached[dst] = (when, src, tx, log, reached[src][4] + 1)
    return reached


@pytest.mark.parametrize("n", [25, 60])
def test_funds_are_traced_as_in_a_time_ordered_pass(spark, n, monkeypatch):
    monkeypatch.setattr(funds, "EDGES_PER_TASK", 5)
    transfers = made_up_transfers(random.Random(n), n)
    moves = spark.createDataFrame(transfers, "src string, dst string, at timestamp, tx_hash string, log_index int")
    seed = spark.createDataFrame([("hub",)], "node string")
    found = funds.earliest_arrivals(moves, seed, "2025-01-01").selectExpr(
        "node", "unix_micros(reached_at)", "from_node", "tx_hash", "log_index", "hops").collect()
    expected = {(a, int(r[0].timestamp() * 1e6), *r[1:]) for a, r in time_ordered_pass(transfers, "hub").items()}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_a_seed_that_sends_nothing_is_all_there_is(spark):
    moves = spark.createDataFrame([("a", "b", at(1), "x", 0), ("b", "z", at(2), "x", 0)],
                                  "src string, dst string, at timestamp, tx_hash string, log_index int")
    seed = spark.createDataFrame([("z",)], "node string")
    assert [(r.node, r.from_node, r.hops) for r in funds.earliest_arrivals(moves, seed, "2025-01-01").collect()] == [("z", None, 0)]
    edges = moves.selectExpr("src", "dst", "1.0D as weight")
    assert [tuple(r) for r in funds.personal_pagerank(edges, seed).collect()] == [("z", 1.0)]


def mutual_reach(edges: list[tuple[str, str]]) -> dict[str, str]:
    nodes = sorted({n for e in edges for n in e})
    reach = {n: {n} for n in nodes}
    for _ in nodes:
        for a, b in edges:
            for r in reach.values():
                if a in r:
                    r.add(b)
    return {n: min(m for m in nodes if m in reach[n] and n in reach[m]) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_strong_components_are_the_groups_that_reach_each_other(spark, monkeypatch, seed):
    monkeypatch.setattr(circles, "EDGES_PER_TASK", 3)
    rng = random.Random(seed)
    nodes = [f"n{i:02}" for i in range(24)]
    # two circles joined by one edge, a long tail, a self-transfer, and random edges
    edges = [("p1", "p2"), ("p2", "p3"), ("p3", "p1"), ("p3", "q9"), ("q9", "q1"), ("q1", "q9"), ("q1", "t1"), ("t1", "t2"), ("s", "s")]
    edges += [tuple(rng.sample(nodes, 2)) for _ in range(30)]
    table = spark.createDataFrame(edges, "src string, dst string")
    expected = mutual_reach(edges)
    assert {r.node: r.component for r in circles.strong_components(table).collect()} == expected
    backwards = table.selectExpr("dst as src", "src as dst")
    assert {r.node: r.component for r in circles.strong_components(backwards).collect()} == expected
    assert circles.strong_components(table.limit(0)).count() == 0


def test_personal_ranks_are_within_the_stated_error(spark, monkeypatch):
    monkeypatch.setattr(funds, "EDGES_PER_TASK", 5)
    rng = random.Random(5)
    weights = {(rng.randrange(40), rng.randrange(60)): rng.uniform(0.1, 100) for _ in range(150)}
    edges = spark.createDataFrame([(*e, w) for e, w in weights.items() if e[0] != e[1]], "src long, dst long, weight double")
    step = np.zeros((60, 60))
    for (a, b), w in weights.items():
        if a != b:
            step[b, a] = w
    step /= np.maximum(step.sum(axis=0), 1e-300)
    exact = np.linalg.solve(np.eye(60) - 0.85 * step, np.eye(60)[7])
    exact /= exact.sum()
    found = np.zeros(60)
    for r in funds.personal_pagerank(edges, spark.createDataFrame([(7,)], "node long")).collect():
        found[r.node] = r["rank"]
    assert np.abs(found - exact).sum() < 0.001 and abs(found.sum() - 1) < 1e-9


@pytest.mark.parametrize("bucket", [3600, 7 * 3600, 10**7])
def test_next_event_equals_looking_at_every_pair(spark, bucket):
    rng = random.Random(bucket)
    def key() -> str:  # one dominant address
        return "busy" if rng.random() < 0.7 else rng.choice("abc")

    rows = [(key(), at(rng.randrange(60)), i) for i in range(80)]
    events = [(key(), at(rng.randrange(60)), rng.randrange(50), i) for i in range(60)]
    found = journeys.next_event(
        spark.createDataFrame(rows, "k string, t timestamp, row_id int"),
        spark.createDataFrame(events, "k string, t timestamp, tie int, event_id int"),
        ["k"], "t", ["tie", "event_id"], [], 5 * 3600, bucket)
    got = {r.row_id: r.next and r.next.event_id for r in found.collect()}
    expected = {}
    for k, t, i in rows:
        later = [(u, tie, j) for k2, u, tie, j in events if k2 == k and t < u <= t + dt.timedelta(hours=5)]
        expected[i] = min(later)[2] if later else None
    assert got == expected


def test_rows_of_a_busy_key_are_spread_and_joined_once(spark):
    rows = spark.range(1000).selectExpr("if(id < 900, 0, id) as k", "id")
    keyed = spark.range(0, 1000, 2).selectExpr("id as k", "id * 10 as v")
    counts = rows.groupBy("k").count().withColumnRenamed("count", "n")
    busy = BusyKeys.of(counts, ["k"], 100)
    assert busy.spread(rows).where("k = 0").select("_copy").distinct().count() == 9
    joined = {r.id: r.v for r in busy.join(rows, keyed, "left").collect()}
    assert joined == {i: 0 if i < 900 else (i * 10 if i % 2 == 0 else None) for i in range(1000)}
