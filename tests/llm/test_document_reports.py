"""The reports over a stored documents table: their columns, types and values."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from textdata import documents

from bridgeflow.llm import (
    fingerprints,
    grouped_packing,
    language_id,
    line_dedup,
    near_dedup,
    quality_rules,
    suffix_dedup,
    token_counts,
)


def prose(seed, n):
    return " ".join(random.Random(seed).choices("stone river lamp light the of moss tree wind barn road hill".split(), k=n))


LINE = "This line stands in three of the documents"
#: Made-up texts: two copies, one null, one long, and three with a line in common.
TEXTS = [prose(1, 90), prose(1, 90), None, prose(2, 2500), f"{LINE}\nfirst", f"{LINE}\nsecond", f"{LINE}\nthird"]
SHA = [hashlib.sha256((t or "").encode()).hexdigest() for t in TEXTS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    documents(spark, TEXTS).coalesce(1).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int").coalesce(
        1).write.parquet(f"{path}/labels.parquet")
    return path


def result(df, columns):
    """Rows by document, after a look at the names and types of the columns."""
    types = dict(df.dtypes)
    assert {c: types.get(c) for c in columns} == columns
    rows = df.select("doc_id", *(c for c in columns if c != "doc_id")).collect()
    assert sorted({r.doc_id for r in rows}) == list(range(len(TEXTS)))
    return sorted(tuple(r) for r in rows)


def test_quality_rules(spark, folder):
    rows = result(quality_rules.quality_rules_report(spark, folder), {
        "doc_id": "bigint", "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
        "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean"})
    assert [r[1] for r in rows] == [len((t or "").split()) for t in TEXTS]
    assert [r[6] for r in rows][2] and not any(r[7] for r in rows if r[6])


@pytest.mark.parametrize("report", [near_dedup.near_duplicates_report])
def test_copies_share_a_component(spark, folder, report):
    rows = result(report(spark, folder), {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint"})
    assert [r[2] for r in rows] == [0, 0, 2, 3, 4, 5, 6]
    assert rows[2][1] == 0


def test_kept_near_duplicates(spark, folder):
    rows = result(near_dedup.near_duplicates_report(spark, folder), {"doc_id": "bigint", "kept": "boolean"})
    assert [r[1] for r in rows] == [True, False, True, True, True, True, True]


def test_languages(spark, folder):
    rows = result(language_id.language_report(spark, folder), {
        "doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"})
    assert [r[1] for r in rows] == [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(TEXTS))]
    assert [r[2] for r in rows] == ["en", "en", "und", "en", "en", "en", "en"]
    assert all(0 <= r[3] <= 1 for r in rows)


def test_lines(spark, folder):
    rows = result(line_dedup.line_dedup_report(spark, folder), {
        "doc_id": "bigint", "n_lines": "bigint", "n_dropped": "bigint", "kept_sha256": "string"})
    cut = [hashlib.sha256(t.encode()).hexdigest() for t in ("first", "second")]
    assert rows == [(i, 2 if i > 3 else 1, int(i in (4, 5)), cut[i - 4] if i in (4, 5) else SHA[i]) for i in range(7)]


def test_packing(spark, folder):
    rows = result(grouped_packing.grouped_packing_report(spark, folder), {
        "doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint",
        "sequence_id": "bigint", "offset": "bigint"})
    end = {}
    for _, _, _, length, _, sequence, offset in sorted(rows, key=lambda r: r[5:]):
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= 1024
    assert rows[2][:5] == (2, 0, 0, 1, zlib.crc32((2).to_bytes(4, "little")))


def test_fingerprints(spark, folder):
    rows = result(fingerprints.fingerprint_report(spark, folder), {
        "doc_id": "bigint", "n_chars": "bigint", "edited_sha256": "string", "fingerprint": "string",
        "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"})
    assert [r[1] for r in rows] == [len(t or "") for t in TEXTS]
    assert rows[0][3] == rows[1][3] != rows[3][3] and rows[1][6] == 1
    assert rows[2][2] == SHA[2]


def test_token_counts(spark, folder):
    rows = result(token_counts.token_count_report(spark, folder), {
        "doc_id": "bigint", "n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"})
    assert [r[3] for r in rows] == [False, False, False, True, False, False, False]
    assert rows[2][1:3] == (0, 0)


def test_passages(spark, folder):
    rows = result(suffix_dedup.passage_dedup_report(spark, folder), {
        "doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string"})
    size = len(TEXTS[0])
    assert rows[:2] == [(i, size, size, 1, SHA[2]) for i in (0, 1)]
    assert [r[2:] for r in rows[2:]] == [(0, 0, sha) for sha in SHA[2:]]
