"""Encode texts into SentencePiece ids and back.

An Aho-Corasick automaton over all pieces reads the text once.  At each place
its output links give every piece that ends there, and each of them may improve
the best score up to that place; the best path is the encoding.  Characters
without a piece become byte pieces, so decoding gives the text back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from bridgeflow.llm.common import read_documents, tokenizer_file

SPACE = "▁"
#: Stands for a real U+2581 while matching: no piece has it, so it is encoded as bytes.
UNKNOWN = "\U0010ffff"
#: Pieces have blanks only in front, so the best path never crosses these cuts.
UNITS = re.compile(" +[^ ]*|[^ ]+")


class PieceCodec:
    def __init__(self, model: bytes, remembered: int = 200_000):
        spec = model_format.ModelProto.FromString(model)
        kinds = model_format.ModelProto.SentencePiece
        self.bytes = [i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE]
        usable = {i: p for i, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        if len(self.bytes) != 256 or any(SPACE in p.piece.lstrip(SPACE) for p in usable.values()):
            raise ValueError("the model needs byte pieces, and blanks only at the front of pieces")
        self.automaton = ahocorasick.Automaton()
        for i, p in usable.items():
            self.automaton.add_word(p.piece, (len(p.piece), p.score, i))
        self.automaton.make_automaton()
        self.single = {p.piece for p in usable.values() if len(p.piece) == 1}
        self.unknown_score = min(p.score for p in usable.values()) - 10
        self.piece_bytes = [p.replace(SPACE, " ").encode() for p in (p.piece for p in spec.pieces)]
        for b, i in enumerate(self.bytes):
            self.piece_bytes[i] = bytes([b])
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def best_path(self, unit: str) -> list[int]:
        text = unit.replace(SPACE, UNKNOWN).replace(" ", SPACE)
        best, back = [0.0] + [-np.inf] * len(text), [(0, -1)] * (len(text) + 1)
        matches = self.automaton.iter(text)
        end, piece = next(matches, (-1, None))
        for i, character in enumerate(text):
            if character not in self.single:
                best[i + 1], back[i + 1] = best[i] + self.unknown_score, (i, -1)
            while end == i:
                length, score, number = piece
                start = i + 1 - length
                if best[start] + score > best[i + 1]:
                    best[i + 1], back[i + 1] = best[start] + score, (start, number)
                end, piece = next(matches, (-1, None))
        ids, at = [], len(text)
        while at:
            start, number = back[at]
            ids += [number] if number >= 0 else [self.bytes[b] for b in reversed(unit[start:at].encode())]
            at = start
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers; the text gets a blank in front, as the format wants."""
        out = []
        for unit in UNITS.findall(" " + text) if text else ():
            ids = self.known.get(unit)
            if ids is None:
                ids = np.array(self.best_path(unit), np.int32).tobytes()
                if len(unit) < 64:
                    if len(self.known) >= self.remembered:
                        self.known.clear()
                    self.known[unit] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.piece_bytes.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """``row, ids`` of every row; null and empty texts have no ids.

    Repeated rows are encoded each time, and an empty table stays empty.  With
    ``decoded``, the text that the ids give comes along.
    """
    def encode(batches):
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                ids = [codec(model).encode(t or "") for t in part["text"].to_pylist()]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                columns = {"row": part["row"], "ids": pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))}
                if decoded:
                    columns["decoded"] = pa.array([codec(model).decode(np.frombuffer(i, np.int32).tolist()) for i in ids], pa.string())
                yield pa.record_batch(columns)

    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.select("row").schema.add("ids", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(encode, schema.add("decoded", "string") if decoded else schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``; null ids give a null text."""
    def decode(batches):
        for batch in batches:
            texts = [None if i.as_py() is None else codec(model).decode(i.values.to_numpy(zero_copy_only=False).tolist())
                     for i in batch["ids"]]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def piece_encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives its text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_pieces(docs, model, decoded=True).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
        (F.coalesce("row.text", F.lit("")) == F.col("decoded")).alias("restored"))
