"""Text statistics against plain Python; learned rules on held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from textdata import documents

from bridgeflow.llm.quality_rules import apply_rules, labelled_statistics, learn_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_statistics_equal_plain_version(spark, odd_texts):
    docs = documents(spark, odd_texts).withColumnRenamed("lang", "words").withColumnRenamed("source", "i")
    got = {r.doc_id: tuple(r)[1:] for r in apply_rules(docs, []).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {i: expected(t) for i, t in enumerate(odd_texts)}


def made_up_documents(spark, seed, n=600):
    """Made-up prose; a quarter of it is spoiled with symbols and labelled poor."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        poor = i % 4 == 0
        texts.append(" ".join(f"w{rng.randrange(5000)}" + "#*" * (poor and rng.random() < 0.5) for _ in range(60)))
        labels.append((i, 0 if poor else 1))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int")


def test_rules_hold_on_other_documents(spark):
    rules = learn_rules(labelled_statistics(*made_up_documents(spark, 1)))
    docs, labels = made_up_documents(spark, 2)
    rows = apply_rules(docs, rules).select("row.doc_id", "kept").join(labels, "doc_id").collect()
    assert rules and sum(r.kept == (r.quality == 1) for r in rows) >= 0.98 * len(rows)


def test_without_usable_labels_the_base_rules_decide(spark):
    docs = documents(spark, ["one two three four five six seven eight nine ten", "short", None])
    labels = spark.createDataFrame([(0, None), (0, 1), (0, 0), (None, 1)], "doc_id long, quality int")
    rules = learn_rules(labelled_statistics(docs, labels))
    assert rules == []
    assert [r.kept for r in apply_rules(docs, rules).orderBy("row.doc_id").collect()] == [True, False, False]
    assert apply_rules(documents(spark, []), rules).count() == 0
