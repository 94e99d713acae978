"""Pack documents into few sequences by linear grouping.

Large pieces are sorted and cut into groups of equal cardinality, and each is
rounded up to the largest of its group.  With so few sizes, the best mix of
configurations (which sizes share a sequence) is a small linear program, solved
by column generation.  The actual pieces then take the places of their rounded
sizes, and best fit puts the small pieces into the room that is left.

All of this runs on the driver over the number of pieces of each length, which
does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.common import read_documents, stored, tokenizer_file
from bridgeflow.llm.sequences import Sequences, length_counts, place_pieces
from bridgeflow.llm.tokens import token_pieces


def group_sizes(counts: dict[int, int], groups: int) -> list[dict[int, int]]:
    """Counts by length, largest first, in ``groups`` parts of equal cardinality."""
    each, parts, room = -(-sum(counts.values()) // groups), [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                parts.append({})
                room = each
            n = min(left, room)
            parts[-1][length] = n
            left, room = left - n, room - n
    return parts


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """The sizes that fit one sequence and are worth most together (knapsack)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        best[room] = best[room - 1]
        if len(fits):
            worth = best[room - sizes[fits]] + values[fits]
            if worth.max() > best[room]:
                best[room], last[room] = worth.max(), fits[worth.argmax()]
    chosen, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            chosen[last[room]] += 1
            room -= sizes[last[room]]
    return chosen


def configuration_mix(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """How often to use which configuration, so that few sequences meet the demand.

    Simplex with columns made on demand; amounts are rounded down, so a few
    pieces of each size stay for best fit.
    """
    basis = np.diag(capacity // sizes).astype(float)
    amounts = demand / np.diag(basis)
    while True:
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = best_configuration(sizes, prices, capacity)
        if column @ prices <= 1 + 1e-7:
            break
        direction = np.linalg.solve(basis, column)
        ratio = np.where(direction > 1e-9, amounts / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(ratio.argmin())
        amounts = np.maximum(amounts - ratio[leaving] * direction, 0)
        amounts[leaving], basis[:, leaving] = ratio[leaving], column
    return [(basis[:, j].astype(int).tolist(), int(amounts[j] + 1e-6)) for j in range(len(sizes))]


def pack_by_groups(counts: dict[int, int], capacity: int, groups: int = 96, small: float = 0.45) -> Sequences:
    """The packing of pieces with these lengths; ``small`` is the share of a sequence below which best fit decides."""
    sequences = Sequences(capacity)
    counts = dict(counts)
    sequences.best_fit(capacity, counts.pop(capacity, 0))  # nothing fits beside these
    large = {length: n for length, n in counts.items() if length > small * capacity}
    parts = group_sizes(large, groups)
    if parts:
        sizes, demand = np.array([max(p) for p in parts]), np.array([sum(p.values()) for p in parts], float)
        for configuration, amount in configuration_mix(sizes, demand, capacity):
            slots = [g for g, n in enumerate(configuration) for _ in range(n)]
            amount = min([amount, *(sum(parts[g].values()) // configuration[g] for g in slots)])
            first = sequences.open(amount)
            while amount:
                # as many sequences as have the same actual length in each slot
                stretch = min([amount, *(max(parts[g][max(parts[g])] // configuration[g], 1) for g in slots)])
                offset = 0
                for g in slots:
                    length = max(parts[g])
                    sequences.put(length, first, stretch, 1, offset)
                    offset += length
                    parts[g][length] -= stretch
                    if not parts[g][length]:
                        del parts[g][length]
                sequences.add_run(capacity - offset, first, stretch)
                first, amount = first + stretch, amount - stretch
    rest = {length: n for length, n in counts.items() if length <= small * capacity}
    for part in parts:
        for length, n in part.items():
            rest[length] = rest.get(length, 0) + n
    for length in sorted(rest, reverse=True):
        sequences.best_fit(length, rest[length])
    return sequences


def pack_into_sequences(docs: DataFrame, tokenizer: bytes, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece with its place: ``sequence_id`` and ``offset``.

    Only documents of more than ``capacity`` tokens are cut.  Null texts count
    as empty (one end id); repeated rows are packed as often as they occur; an
    empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, keep_ids=False).drop("ids")
    pieces = stored(docs.sparkSession, pieces, "piece-lengths")
    return place_pieces(pieces, pack_by_groups(length_counts(pieces), capacity))


def grouped_packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return pack_into_sequences(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
