"""Line dedup against a plain-Python version of its rule."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from textdata import documents

from bridgeflow.llm.line_dedup import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(pairs):
    holders = defaultdict(set)
    keys = {}
    for i, text in pairs:
        keys[i] = [(line, line.strip(BLANKS).translate(LOWER)) for line in (text or "").split("\n")]
        for _, key in keys[i]:
            holders[key].add(i)
    out = {}
    for i, lines in keys.items():
        kept = [line for line, key in lines
                if len(key) < 20 or len(holders[key]) < 3 or i == max(holders[key])]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def result(df):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in df.collect()}


def test_equals_plain_version(spark, odd_texts):
    got = result(drop_repeated_lines(documents(spark, odd_texts)))
    assert got == expected(list(enumerate(odd_texts)))
    assert any(dropped for _, dropped, _ in got.values())


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    line = "a line of more than twenty characters"
    docs = documents(spark, [line, line, line, f"{line}\nown"], ids=[1, 1, 2, None])
    assert result(drop_repeated_lines(docs.withColumnRenamed("lang", "pos"))) == {
        1: (1, 0, line), 2: (1, 0, line), None: (2, 0, f"{line}\nown")}
    more = docs.union(documents(spark, [line], ids=[3])).withColumnRenamed("lang", "dropped")
    rows = drop_repeated_lines(more).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.kept_text) for r in rows) == [
        (0, 1, "own"), (1, 1, ""), (1, 1, ""), (2, 1, ""), (3, 0, line)]


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_digest_is_of_utf8(spark):
    from pyspark.sql import functions as F
    row = documents(spark, ["é"]).select(F.sha2("text", 256).alias("h")).first()
    assert row.h == hashlib.sha256("é".encode()).hexdigest()
