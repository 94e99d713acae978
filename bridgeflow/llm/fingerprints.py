"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing shrinks neighbouring symbols to small labels, and a
phrase starts at each local maximum.  A phrase's name is a hash of its symbols,
and the names are the symbols of the next level.  Whether a phrase starts
somewhere depends on a few neighbours only, so equal substrings get the same
phrases inside, wherever they stand.  The smallest names of the top level are
the fingerprint.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgeflow.llm.common import read_documents
from bridgeflow.operators.dimensions import checked_broadcast

ONE = np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15
#: Factors for the places in a phrase.
POWERS = np.array([pow(FACTOR, k + 1, 1 << 64) for k in range(64)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def coin_toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a label differs from the one before it, plus that bit."""
    before = np.roll(labels, 1)
    before[first] = labels[first] ^ labels.dtype.type(1)
    differ = labels ^ before
    place = np.bitwise_count((differ & (~differ + labels.dtype.type(1))) - labels.dtype.type(1))
    place = np.minimum(place, labels.dtype.itemsize * 8 - 1).astype(labels.dtype)
    return (2 * place + ((labels >> place) & labels.dtype.type(1))).astype(np.uint8)


def phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of all texts, and where each text's phrases start."""
    first = np.zeros(len(symbols), bool)
    first[starts] = True
    # a run of one symbol becomes one symbol
    change = first.copy()
    change[1:] |= symbols[1:] != symbols[:-1]
    runs = np.flatnonzero(change)
    lengths = np.diff(np.append(runs, len(symbols))).astype(np.uint64)
    symbols, first = mixed(symbols[runs] + (lengths - ONE) * np.uint64(FACTOR)), first[runs]
    labels = symbols
    for _ in range(4):
        labels = coin_toss(labels, first)
    peak = first.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    begin = np.flatnonzero(peak)
    place = np.arange(len(symbols)) - np.repeat(begin, np.diff(np.append(begin, len(symbols))))
    names = mixed(np.add.reduceat(symbols * POWERS[place & 63], begin))
    return names, np.flatnonzero(first[begin])


def fingerprints(texts: list[str], levels: int = 3, size: int = 64) -> list[np.ndarray]:
    """The ``size`` smallest phrase names of each text; none for an empty one."""
    filled = [i for i, t in enumerate(texts) if t]
    out = [np.empty(0, np.uint32)] * len(texts)
    if filled:
        symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        starts = np.cumsum([0, *(len(texts[i]) for i in filled[:-1])])
        for _ in range(levels):
            symbols, starts = phrases(symbols, starts)
        names = (symbols >> np.uint64(32)).astype(np.uint32)
        for i, own in zip(filled, np.split(names, starts[1:])):
            out[i] = np.unique(own)[:size]
    return out


def likeness(a: np.ndarray, b: np.ndarray, size: int = 64) -> float:
    """Estimated share of phrases that two texts have in common; 1 for two empty ones."""
    union = np.union1d(a, b)[:size]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean()) if len(union) else 1.0


def with_next(docs: DataFrame, width: int = 2_000) -> DataFrame:
    """Rows by falling id in ranges of ``width`` ids, each range followed by the row that comes next.

    That row is marked ``guest``.  After the smallest id comes the largest, and
    rows without an id count as the smallest.  Texts are shuffled once.
    """
    ranged = docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("order"), "doc_id",
                         F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "range", F.expr(f"order div {width} - int(order < 0)"))
    tops = ranged.groupBy("range").agg(F.max("order").alias("top"))
    every = Window.orderBy("range")  # one row for each range
    above = tops.select("top", F.coalesce(F.lead("range").over(every), F.min("range").over(every)).alias("above"))
    guests = ranged.join(checked_broadcast(above), F.col("order") == F.col("top")).select(
        "order", "doc_id", "text", F.col("above").alias("range"), F.lit(True).alias("guest"))
    return ranged.withColumn("guest", F.lit(False)).union(guests).repartition("range").sortWithinPartitions(
        "range", "guest", F.desc("order"), "text")


def edited_text(text: str, following: str) -> str:
    """The second half of the text gives way to the beginning of the next document."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of every row and of its edited text, with their likeness and that to the next document.

    Null texts are empty ones; equal texts have equal fingerprints; repeated ids
    follow each other in the order of their texts.
    """
    def compare(rows: list[dict]) -> pa.RecordBatch:
        """All but the last row, each with the one after it."""
        texts = [r["text"] for r in rows]
        edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
        found = fingerprints(texts + edited)
        own, changed = found[:len(texts)], found[len(texts):]
        out = [(r["doc_id"], len(t), hashlib.sha256(e.encode()).hexdigest(), a.astype(">u4").tobytes().hex(),
                c.astype(">u4").tobytes().hex(), likeness(a, c), likeness(a, b))
               for r, t, e, a, b, c in zip(rows, texts, edited, own, own[1:], changed) if not r["guest"]]
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        columns = zip(*out) if out else [[]] * len(types)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in SCHEMA.split(", ")])

    def run(batches):
        last: list[dict] = []
        for batch in batches:
            for a in range(0, len(batch), 300):
                rows = last + batch.slice(a, 300).to_pylist()
                yield compare(rows)
                last = rows[-1:]

    return with_next(docs).select("doc_id", "text", "guest").mapInArrow(run, SCHEMA)


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit."""
    return fingerprint_documents(read_documents(spark, data_dir))
