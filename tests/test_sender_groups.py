"""Wallet farms are found by their shared behaviour; busy and ordinary senders stay out."""

from __future__ import annotations

import random

from bridgeflow.graph.lookalikes import sender_groups
from rawdata import ts

COLUMNS = "sender_key string, source_chain_id long, destination_chain_id long, symbol string, amount double, block_time timestamp"


def test_planted_farms_are_found_and_others_stay_out(spark):
    """Made-up transfers: two farms, 300 ordinary senders, and a router that does everything all the time."""
    draw = random.Random(5)

    def any_transfer(sender):
        return (sender, draw.randint(1, 6), draw.randint(7, 12), draw.choice("ABCD"), 10 ** draw.uniform(0, 5),
                ts(draw.randint(1, 28), draw.randint(0, 23)))

    rows = [any_transfer(f"user{i}") for i in range(300) for _ in range(draw.randint(1, 8))]
    rows += [any_transfer("router") for _ in range(3000)]
    for farm, wallets in (("farm", 40), ("mill", 3)):
        plan = [any_transfer(farm) for _ in range(6)]
        for i in range(wallets):
            # each wallet follows the plan but for one transfer of its own, within minutes and with equal amounts
            own = i % 6
            rows += [(f"{farm}{i}", *(any_transfer("")[1:] if j == own else step[1:])) for j, step in enumerate(plan)]
    rows += [("twin0", 1, 7, "A", 50.0, ts(3)), ("twin1", 1, 7, "A", 50.0, ts(3))]  # one equal transfer is no pattern
    rows += rows[:50]
    found = {r.sender: r for r in sender_groups(spark.createDataFrame(rows, COLUMNS)).collect()}
    groups = {}
    for r in found.values():
        groups.setdefault(r.group, set()).add(r.sender)
    assert sorted(map(sorted, groups.values())) == sorted(
        [sorted(f"farm{i}" for i in range(40)), sorted(f"mill{i}" for i in range(3))])
    assert all(r.group_size == len(groups[r.group]) and r.group == min(groups[r.group]) for r in found.values())
    assert all(r.actions == 6 and 0.5 <= r.similarity <= 1 for r in found.values())


def test_no_transfers(spark):
    assert sender_groups(spark.createDataFrame([], COLUMNS)).collect() == []
