"""Near-duplicates against comparing all pairs."""

from __future__ import annotations

import random
import re

from textdata import documents

from bridgeflow.llm.near_dedup import components, near_duplicates

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(pairs):
    sets = {i: shingles(t) for i, t in pairs}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                label[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited_texts(seed):
    """Made-up texts with chains of edits, groups of copies and one passage in most of them."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(55)]
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice([2, 20, 60, 90, 300]))]
        if rng.random() < 0.7:
            words[len(words) // 2:len(words) // 2] = passage
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                for _ in range(rng.randint(1, 1 + len(words) // 40)):
                    words[rng.randrange(len(words))] = word()
    rng.shuffle(texts)
    return texts


def test_equals_all_pairs(spark, odd_texts):
    for texts in (odd_texts, edited_texts(1)):
        docs = documents(spark, texts).withColumnRenamed("lang", "size").withColumnRenamed("source", "id")
        assert result(near_duplicates(docs)) == expected(list(enumerate(texts)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "one two three four five six"
    rows = near_duplicates(documents(spark, [text, text, text, text], ids=[3, 3, 5, None])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [
        (0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, 100 + i) for i in range(1, 60)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(chain + hub, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
