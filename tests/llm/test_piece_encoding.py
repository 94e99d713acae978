"""Piece ids against the sentencepiece library, best scores, and exact round trips."""

from __future__ import annotations

import random

import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format
from textdata import documents

from bridgeflow.llm.common import tokenizer_file
from bridgeflow.llm.piece_encoding import PieceCodec, decode_pieces, encode_pieces

MODEL = "piece_bpe_32k.model"


def ids(codec, text):
    return memoryview(codec.encode(text)).cast("i").tolist()


def best_score(scores, text, unknown):
    """By trying every piece at every place."""
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max([best[end - k] + scores[text[end - k:end]] for k in range(1, min(end, 16) + 1) if text[end - k:end] in scores],
                        default=best[end - 1] + unknown)
    return best[-1]


def test_score_is_the_best_and_the_library_reads_the_ids():
    spec = model_format.ModelProto.FromString(tokenizer_file(MODEL))
    scores = {p.piece: p.score for p in spec.pieces if p.type == 1}
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    codec, rng = PieceCodec(tokenizer_file(MODEL)), random.Random(3)
    words = ["the", "river", "unbelievable", "über", "naïve", "(light)", "ententions", "ça", "end.", "über-the-river"]
    for _ in range(300):
        text = " ".join(rng.choice(words) + rng.choice(["", "s", "ing"]) for _ in range(rng.randint(1, 30)))
        found = ids(codec, text)
        assert sum(spec.pieces[i].score for i in found) == best_score(scores, "▁" + text.replace(" ", "▁"), -2e9)
        assert library.decode(found) == text


def test_table_round_trip(spark, odd_texts):
    texts = [*odd_texts, "  two  blanks ", "▁ a▁b \U0010ffff", "漢字 ͸ 🦜"]
    docs = documents(spark, texts).withColumnRenamed("lang", "ids").withColumnRenamed("source", "decoded")
    model = tokenizer_file(MODEL)
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    assert {r.row.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(docs.limit(0), model).count() == 0
