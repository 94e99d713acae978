"""The byte network: gradients, held-out accuracy, and texts without a language."""

from __future__ import annotations

import random
import zlib

import numpy as np
from textdata import SCHEMA, documents

from bridgeflow.llm.language_id import ByteGru, held_out, identify, least_score, train_on


def test_gradients_equal_finite_differences():
    network, rng = ByteGru(["a", "b", "c"]), np.random.default_rng(0)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    rows, labels = rng.integers(97, 100, (5, 6)).astype(np.uint8), np.array([0, 1, 2, 0, 1])

    def loss():
        return -np.log(network.probabilities(rows)[:, np.arange(5), labels]).mean()

    gradients = network.gradients(rows, labels)
    for name, at in (("xf", (98, 3)), ("xb", (97, 40)), ("uf", (2, 20)), ("ub", (5, 45)), ("of", (1, 2)), ("xf", (99, 20))):
        w, step = network.weights[name], 1e-2
        w[at] += step
        up = loss()
        w[at] -= 2 * step
        down = loss()
        w[at] += step
        assert abs((up - down) / (2 * step) - gradients[name][at]) < 1e-4


def made_up_languages(spark, n=400):
    """Made-up languages with their own syllables."""
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ka", "strä", "ünd", "lo"], "cc": ["eau", "mi", "qué", "tu"]}
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(syllables))
        text = " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(5, 60)))
        rows.append((i, text, lang, "s", len(text)))
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_accuracy_and_odd_texts(spark, odd_texts):
    docs = made_up_languages(spark)
    network = train_on(docs)
    rows = identify(docs, network).select("row.lang", "row.doc_id", "lang_pred", "score").where(held_out()).collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = identify(documents(spark, odd_texts).withColumnRenamed("source", "score"), network).collect()
    for r in odd:
        letters = any(c.isalpha() for c in r.row.text or "")
        assert (r.lang_pred != "und") == letters and 0 <= r.score <= 1


def test_no_labels_and_empty_table(spark):
    docs = documents(spark, ["word"]).selectExpr("doc_id", "text", "string(null) as lang")
    assert train_on(docs) is None
    assert identify(docs, None).first().lang_pred == "und"
    assert identify(docs.limit(0), None).count() == 0


def test_least_score_counts_every_held_out_document(spark):
    found = spark.range(9_000).selectExpr(
        "named_struct('doc_id', id, 'lang', if(id % 5 = 0, null, 'aa')) as row", "if(id % 7 = 0, 'bb', 'aa') as lang_pred", "1 - id / 10000 as score")
    right = [i for i in range(9_000) if i % 5 and i % 7 and zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(right) > 2_000 and least_score(found) == 1 - max(right) / 10_000
