"""Token ids of whole texts under a byte-level BPE vocabulary.

A task encodes texts with tiktoken from the vocabulary of a ``tokenizers`` file;
both libraries give the same ids, tiktoken in a quarter of the time.  Its time grows
with the square of a word, however, and it gives up on very long runs of blanks, so
texts that have either are left to ``tokenizers``.
"""

from __future__ import annotations

import json
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """Printable stand-ins of the 256 bytes: visible Latin-1 characters stand for
    themselves, the others for 256, 257, ... in byte order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def byte_level_encoding(tokenizer: bytes) -> tiktoken.Encoding:
    """The encoding of a ``tokenizers`` JSON file; strings of special tokens count as such."""
    spec = json.loads(tokenizer)
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["model"]["type"] != "BPE":
        raise ValueError("only byte-level BPE without a normalizer is supported")
    byte_of = byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


LONG_RUN = 2000
BLANK_RUN = re.compile(r"\s{%d}" % LONG_RUN)


@lru_cache(maxsize=4)
def plain_tokenizer(tokenizer: bytes) -> Tokenizer:
    plain = Tokenizer.from_str(tokenizer.decode())
    plain.no_truncation()
    plain.no_padding()
    return plain


def token_ids(text: str, tokenizer: bytes) -> np.ndarray:
    """Ids of a text without added special tokens."""
    if len(text) >= LONG_RUN and (BLANK_RUN.search(text) or max(map(len, text.split()), default=0) >= LONG_RUN):
        return np.array(plain_tokenizer(tokenizer).encode(text, add_special_tokens=False).ids, np.uint32)
    return byte_level_encoding(tokenizer).encode_to_numpy(text, allowed_special="all")


PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Documents as token ids plus ``end_id``, cut into pieces of at most ``capacity``.

    Columns ``doc_id, piece, start, length, ids_crc32, ids``.  Only documents
    longer than ``capacity`` are cut, and only their first piece may be shorter.
    ``ids`` holds little-endian unsigned 32-bit ids if ``keep_ids``, else null.
    A null text is an empty one: a single piece with the end id.
    """
    def encode(batches):
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(text.as_py(), tokenizer), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    data = ids[a:b].tobytes()
                    for name, value in zip(out, (doc_id, k, a, b - a, zlib.crc32(data), data if keep_ids else None)):
                        out[name].append(value)
            yield pa.record_batch([pa.array(out[n], t) for n, t in zip(out, (
                pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))], names=list(out))

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, PIECES)
