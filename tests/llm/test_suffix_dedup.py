"""Removal of repeated passages against looking at every string of the text."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from textdata import documents

from bridgeflow.llm import suffix_dedup
from bridgeflow.llm.suffix_dedup import common_length, deep_shallow_sort, remove_repeated_passages


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out.append((len(t), sum(covered), runs, bytes(b for b, c in zip(t, covered) if not c)))
    return out


def result(df):
    rows = sorted(df.collect(), key=lambda r: r.doc_id)
    return [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows]


def patched_texts(seed):
    """Made-up texts that share passages of many lengths, some of them edited."""
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(rng.choice([30, 60, 90, 300])) for _ in range(8)]
    texts = []
    for _ in range(60):
        text = noise(rng.randrange(80))
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            a, b = sorted((rng.randrange(len(p)), rng.randrange(len(p))))
            text += rng.choice([p, p[a:b], p[:a] + "X" + p[a:]]) + noise(rng.choice([0, 1, 50]))
        texts.append(text)
    return texts


@pytest.mark.parametrize("length, seed", [(40, 1), (57, 2)])
def test_equals_plain_version(spark, length, seed):
    texts = patched_texts(seed)
    assert result(remove_repeated_passages(documents(spark, texts), length)) == expected(texts, length)


@pytest.mark.parametrize("sorted_most", [1, 4])
def test_large_groups_are_counted(spark, sorted_most):
    texts = [*patched_texts(3), "z" * 90, "ab" * 60]
    assert result(remove_repeated_passages(documents(spark, texts), 40, sorted_most)) == expected(texts, 40)


def test_a_common_phrase_does_not_gather_its_surroundings(spark, monkeypatch):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase = noise(60)
    texts = [noise(300) + phrase + noise(300) for _ in range(300)]
    texts[7] = texts[7][:200] + texts[8][200:450] + texts[7][450:]

    # tasks get this version with their code
    def few_at_once(names, befores, afters, length, compare=suffix_dedup.repeated_offsets):
        if len(names) > 40:
            raise ValueError(f"{len(names)} surroundings in one task")
        return compare(names, befores, afters, length)

    monkeypatch.setattr(suffix_dedup, "repeated_offsets", few_at_once)
    assert result(suffix_dedup.remove_repeated_passages(documents(spark, texts))) == expected(texts, 200)


def test_odd_texts_with_production_length(spark, odd_texts):
    texts = [*odd_texts, "z" * 450, "ab" * 300, odd_texts[-6]]
    docs = documents(spark, texts).withColumnRenamed("lang", "place").withColumnRenamed("source", "spans")
    assert result(remove_repeated_passages(docs)) == expected(texts, 200)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(250)) + "q"
    rows = remove_repeated_passages(documents(spark, [text, text, "short", text], ids=[1, 1, 2, None])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 251), (1, 251), (1, 251), (2, 0)]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_sort_orders_and_measures():
    rng = random.Random(5)
    base = bytes(rng.randrange(3) for _ in range(90))
    strings = [base[:rng.randrange(90)] + bytes(rng.randrange(3) for _ in range(rng.randrange(9))) for _ in range(700)]
    order, common = deep_shallow_sort(strings)
    assert [strings[i] for i in order] == sorted(strings)
    assert common[1:].tolist() == [common_length(a, b) for a, b in zip(sorted(strings), sorted(strings)[1:])]


def test_texts_without_common_passages_leave_nothing_stored(spark, monkeypatch):
    rng, stored, rows = random.Random(8), suffix_dedup.stored, []

    def counted(spark, df, name):
        out = stored(spark, df, name)
        rows.append(out.count())
        return out

    monkeypatch.setattr(suffix_dedup, "stored", counted)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(5)]
    assert result(remove_repeated_passages(documents(spark, texts))) == expected(texts, 200)
    assert rows and not any(rows)
