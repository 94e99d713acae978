"""The stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random
import zlib

from test_language_id import made_up_languages
from textdata import SCHEMA

import corpus_pipeline


def test_each_stage_decides_and_clean_documents_stay(spark, odd_texts):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))
    shared_line, passage, long_text = prose(12), prose(80), prose(200)
    texts = [prose(60), None, "12 + 34 &", f"{shared_line}\n{prose(30)}", f"{shared_line}\n{prose(30)}", f"{shared_line}\n{prose(30)}",
             long_text, long_text + " more", f"{prose(50)} {passage} {prose(50)}", f"{prose(60)} {passage} {prose(40)}"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs, kept = spark.createDataFrame(rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
        assert docs.columns == before
        kept.append({r.doc_id: r.text for r in docs.collect()})
    language, lines, near, passages = kept
    assert set(language) == {0, 3, 4, 5, 6, 7, 8, 9}
    assert [shared_line in lines[i] for i in (3, 4, 5)] == [False, False, True]
    assert set(near) == {0, 3, 4, 5, 6, 8, 9}
    assert passages[0] == texts[0] and not any(passage in t for t in passages.values())
    placed = corpus_pipeline.packed(spark, docs, "")
    assert {r.doc_id for r in placed.collect()} == set(near)


def test_one_copy_of_a_repeated_document_stays_whole(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(90))
    twice, half_named, unnamed, single = prose(), prose(), prose(), prose()
    rows = [(1, twice), (1, twice), (None, half_named), (2, half_named), (None, unnamed), (None, unnamed), (3, single)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
    kept = sorted(((r.doc_id or 0, r.text) for r in docs.collect()))
    assert kept == [(0, unnamed), (1, twice), (2, half_named), (3, single)]
    assert corpus_pipeline.packed(spark, docs, "").count() == 4


def test_documents_without_usable_labels_stay(spark):
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 3 == 1)
    texts = {held: "plain words", 100: "été", 101: "语言", 102: "12 + 34 &", 103: None, 104: ""}
    for label in (None, "en"):  # no label at all, or only one that is never learned from
        rows = [(i, t, label if i == held else None, "s", len(t or "")) for i, t in texts.items()]
        kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
        assert {r.doc_id for r in kept.collect()} == {held, 100, 101}


def test_unlabelled_texts_stay_or_go_by_their_score(spark):
    labelled = made_up_languages(spark)
    clean = [r.text for r in labelled.collect() if len(r.text) > 200][:20]
    rng = random.Random(5)
    # made up for the test: characters in no order, from a script without labels
    junk = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200)) for _ in range(20)]
    rows = [(1000 + i, t, None, "s", len(t)) for i, t in enumerate(clean + junk)]
    kept = corpus_pipeline.known_language(spark, labelled.union(spark.createDataFrame(rows, SCHEMA)), "")
    assert {r.doc_id for r in kept.collect()} == {*range(400), *range(1000, 1020)}


def test_languages_are_told_without_a_stored_copy(spark, monkeypatch):
    def no_copy(*_):
        raise AssertionError("the documents were stored")

    monkeypatch.setattr(corpus_pipeline, "stored", no_copy)
    docs = made_up_languages(spark)
    assert corpus_pipeline.known_language(spark, docs, "").count() == docs.count()


def test_cuts_fall_between_characters_and_the_rest_stays(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=250))
    # é and © end with the same byte, é and è begin with the same one; the replacement characters are made up for the test
    texts = [f"one \ufffd é{passage}é tail \ufffd", f"two ©{passage}è end"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], SCHEMA)
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert kept == {0: ("one \ufffd  tail \ufffd", 13), 1: ("two  end", 8)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
