"""Pack token sequences by best-fit-decreasing and write id matrices for training.

Each task packs its own documents in blocks of a few million tokens.  A block
leaves at most a few of its thousands of sequences partly empty, and no ids
ever cross the network.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from bridgeflow.llm.common import read_documents, tokenizer_file
from bridgeflow.llm.sequences import Sequences
from bridgeflow.llm.tokens import token_pieces

MATRICES = ("sequence_id long, ids binary, segment_ends array<int>, positions binary, "
            "doc_ids array<long>, pieces array<int>")


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Sequences:
    """Longest pieces first, each into the sequence where the least room is left."""
    sequences = Sequences(capacity)
    for length in sorted(counts, reverse=True):
        sequences.best_fit(length, counts[length])
    return sequences


def packed_block(pieces: list[tuple[int, int, bytes]], capacity: int, pad_id: int, first_id: int) -> pa.RecordBatch:
    """Matrix rows of the given ``(doc_id, piece, ids)``."""
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[len(piece[2]) // 4].append(piece)
    packing = best_fit_decreasing({length: len(own) for length, own in by_length.items()}, capacity)
    ids = np.full((packing.count, capacity), pad_id, "<u4")
    positions = np.zeros((packing.count, capacity), "<u4")
    segments: list[list[tuple]] = [[] for _ in range(packing.count)]
    for length, rank, count, each, first, offset in packing.rows:
        for n, (doc_id, piece, data) in enumerate(by_length[length][rank:rank + count]):
            row, start = first + n // each, offset + n % each * length
            ids[row, start:start + length] = np.frombuffer(data, "<u4")
            positions[row, start:start + length] = np.arange(length)
            segments[row].append((start + length, doc_id, piece))
    for own in segments:
        own.sort(key=lambda s: s[0])
    return pa.record_batch({
        "sequence_id": pa.array(range(first_id, first_id + packing.count), pa.int64()),
        "ids": pa.array([row.tobytes() for row in ids], pa.binary()),
        "segment_ends": pa.array([[0, *(s[0] for s in own)] for own in segments], pa.list_(pa.int32())),
        "positions": pa.array([row.tobytes() for row in positions], pa.binary()),
        "doc_ids": pa.array([[s[1] for s in own] for own in segments], pa.list_(pa.int64())),
        "pieces": pa.array([[s[2] for s in own] for own in segments], pa.list_(pa.int32()))})


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 50256,
                   block_tokens: int = 4_000_000) -> DataFrame:
    """All documents as packed matrix rows of ``capacity`` ids; overlong ones are split without loss.

    ``ids`` and ``positions`` are rows of little-endian unsigned 32-bit numbers;
    unused room holds ``end_id``, and positions restart at 0 with each segment.
    ``segment_ends`` starts with 0 and adds up the segments' lengths;
    ``doc_ids`` and ``pieces`` name them.

    Null texts count as empty, an empty table gives no sequence, and repeated
    rows are packed as often as they occur.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        block, tokens = [], 0
        for batch in batches:
            for piece in zip(*(batch[name].to_pylist() for name in ("doc_id", "piece", "ids"))):
                block.append(piece)
                tokens += len(piece[2]) // 4
                if tokens >= block_tokens:
                    yield (out := packed_block(block, capacity, end_id, next_id))
                    next_id, block, tokens = next_id + len(out), [], 0
        if block:
            yield packed_block(block, capacity, end_id, next_id)

    return token_pieces(docs, tokenizer, capacity, end_id, keep_ids=True).mapInArrow(pack, MATRICES)


def packed_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 ids."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
