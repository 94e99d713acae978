"""Fingerprints: equal inside equal substrings, and right about edits."""

from __future__ import annotations

import hashlib
import random

from textdata import documents

from bridgeflow.llm.fingerprints import edited_text, fingerprint_documents, fingerprints, likeness


def noise(rng, n):
    return "".join(rng.choice("abcdefgh éß") for _ in range(n))


def test_shared_passages_share_names_at_any_offset():
    rng = random.Random(1)
    passage = noise(rng, 2000)
    texts = [noise(rng, k) + passage + noise(rng, 40 - k) for k in range(0, 40, 3)]
    found = fingerprints(texts, size=10_000)
    assert all(likeness(found[0], f, 10_000) > 0.85 for f in found)
    assert likeness(*fingerprints([noise(rng, 2000), noise(rng, 2000)])) < 0.05


def test_result_does_not_depend_on_neighbours_in_the_batch():
    rng = random.Random(2)
    texts = [noise(rng, rng.choice([0, 1, 2, 3, 50, 900])) for _ in range(80)] + ["a" * 500, "ab" * 300]
    together = fingerprints(texts)
    assert all((fingerprints([t])[0] == f).all() for t, f in zip(texts, together))


def test_edits_and_order(spark, odd_texts):
    texts = [t or "" for t in odd_texts]
    ids = [7 * i - 30 for i in range(len(texts))]
    rows = {r.doc_id: r for r in fingerprint_documents(documents(spark, odd_texts, ids=ids).withColumnRenamed("lang", "range")).collect()}
    assert len(rows) == len(texts)
    for k, (i, text) in enumerate(zip(ids, texts)):
        edited = edited_text(text, texts[k - 1])
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, following = fingerprints([text, edited, texts[k - 1]])
        assert (rows[i].near_edited, rows[i].near_next) == (likeness(own, changed), likeness(own, following))
    same = [rows[i].fingerprint for i, t in zip(ids, texts) if t == texts[6]]
    assert len(same) > 1 and len(set(same)) == 1


def test_many_ranges_single_rows_and_empty_table(spark):
    texts = [f"text number {i} of the table" for i in range(30)]
    ids = [i * 1500 for i in range(30)]
    rows = {r.doc_id: r.edited_sha256 for r in fingerprint_documents(documents(spark, texts, ids=ids)).collect()}
    assert rows == {i: hashlib.sha256(edited_text(t, texts[k - 1]).encode()).hexdigest() for k, (i, t) in enumerate(zip(ids, texts))}
    assert fingerprint_documents(documents(spark, ["alone"], ids=[None])).first().near_next == 1
    assert fingerprint_documents(documents(spark, [])).count() == 0
