import hashlib
import random

import pytest

from bridgeflow.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def walked_trie(sequences: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The same figures from every beginning of every conversation, one by one."""
    members: dict[tuple, list[int]] = {}
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, who in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in who if len(sequences[c]) == len(node))))
        out.add((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children), len(leaves),
                 saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("part", [3, 10_000])
def test_equals_a_walked_trie_however_conversations_are_split(spark, monkeypatch, part):
    monkeypatch.setattr(conversation_trie, "PART", part)
    rng = random.Random(part)
    # made up for the test: few different turns, so that many conversations start alike
    made = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "añadir 😀")]
    sequences = {c: [rng.choice(made[:2 + c % 3]) for _ in range(rng.choice([0, 1, 2, 4, 9]))] for c in range(-3, 50)}
    sequences |= {c: sequences[7] for c in range(90, 110)}
    rows = [(c, 10 * i - 20, *turn) for c, turns in sequences.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == walked_trie(sequences)


def test_odd_turns(spark):
    # made up for the test: null and repeated turns, null roles and texts, a column named like a result
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 5, "user", "b"), (2, None, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA + ", depth int")
    found = set(map(tuple, conversation_trie.prefix_trie(turns).collect()))
    b = ("user", "b")
    assert found == walked_trie({1: [("", ""), b, b], 2: [("", "")]})
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
    assert conversation_trie.prefix_trie(turns.limit(0), turns.limit(0)).count() == 0


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 20_000, "b", "x"), (1, 3, "b", "x"), (1, 3, "a", "y"), (1, -5, "c", None), (1, None, "z", "z")]
    numbered = conversation_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [tuple(r) for r in numbered] == [
        (1, 1, "z", "z"), (1, 2, "c", ""), (1, 3, "a", "y"), (1, 4, "b", "x"), (1, 5, "b", "x")]
