"""Language identification with a small bidirectional GRU over bytes.

The network reads UTF-8 bytes in windows, forwards and backwards, and gives
every position a probability for each language; a document's probabilities are
the mean over all its bytes.  It is trained in numpy by backpropagation through
time on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.common import read_documents

WINDOW = 64
HIDDEN = 16
BLANK = 32
#: Bounds the memory of a task, whatever the size of its Arrow batches.
DOCUMENTS_AT_ONCE = 256


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes as rows of ``WINDOW``, how many of each row are real, and each text's first row."""
    counts = [max(1, -(-len(t) // WINDOW)) for t in texts]
    firsts = np.cumsum([0, *counts])
    rows = np.full((firsts[-1], WINDOW), BLANK, np.uint8)
    flat, real = rows.ravel(), np.full(firsts[-1], WINDOW)
    for text, first, count in zip(texts, firsts.tolist(), counts):
        flat[first * WINDOW:first * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
        real[first + count - 1] = len(text) - (count - 1) * WINDOW
    return rows, real, firsts[:-1]


class ByteGru:
    """Weights by direction: ``x`` maps a byte to the gates' input, ``u`` the last state, ``o`` the state to languages."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.standard_normal(shape) * 0.25).astype(np.float32)
        self.languages = languages
        self.weights = {f"{name}{d}": make(*shape) for d in "fb" for name, shape in (
            ("x", (256, 3 * HIDDEN)), ("u", (HIDDEN, 3 * HIDDEN)), ("o", (HIDDEN, len(languages))))}

    def states(self, columns: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """State after each byte; ``columns`` holds the bytes by position, in reading order."""
        x, u = self.weights["x" + d], self.weights["u" + d]
        h = np.zeros((columns.shape[1], HIDDEN), np.float32)
        out = np.empty((len(columns), *h.shape), np.float32)
        for t, column in enumerate(columns):
            given = x[column]
            gates = given[:, :2 * HIDDEN] + h @ u[:, :2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + (reset * h) @ u[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((column, h, reset, update, new))
            h = h + update * (new - h)
            out[t] = h
        return out

    def probabilities(self, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """By position, row and language."""
        columns = rows.T
        forward = self.states(columns, "f", None if keep is None else keep.setdefault("f", []))
        backward = self.states(columns[::-1], "b", None if keep is None else keep.setdefault("b", []))[::-1]
        if keep is not None:
            keep["states"] = forward, backward
        scores = forward @ self.weights["of"] + backward @ self.weights["ob"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy of all positions."""
        keep: dict = {}
        error = self.probabilities(rows, keep)
        error[:, np.arange(len(rows)), labels] -= 1
        error /= error.shape[0] * error.shape[1]
        out = {}
        for d, states, errors in (("f", keep["states"][0], error), ("b", keep["states"][1][::-1], error[::-1])):
            u, o = self.weights["u" + d], self.weights["o" + d]
            out["o" + d] = np.einsum("tbh,tbc->hc", states, errors)
            gx, gu, later = np.zeros_like(self.weights["x" + d]), np.zeros_like(u), 0
            for (column, h, reset, update, new), e in zip(reversed(keep[d]), errors[::-1]):
                dh = e @ o.T + later
                dnew = dh * update * (1 - new * new)
                back = dnew @ u[:, 2 * HIDDEN:].T
                dgates = np.concatenate([back * h * reset * (1 - reset), dh * (new - h) * update * (1 - update)], axis=1)
                gu[:, 2 * HIDDEN:] += (reset * h).T @ dnew
                gu[:, :2 * HIDDEN] += h.T @ dgates
                np.add.at(gx, column, np.concatenate([dgates, dnew], axis=1))
                later = dh * (1 - update) + back * reset + dgates @ u[:, :2 * HIDDEN].T
            out["x" + d], out["u" + d] = gx, gu
        return out

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 192, rate: float = 0.02) -> None:
        """Adam on random batches, with as many rows of each language."""
        rng = np.random.default_rng(5)
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(own, -(-batch // len(by_label))) for own in by_label])
            for k, g in self.gradients(rows[chosen], labels[chosen]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def document_probabilities(self, texts: list[bytes], block: int = 2048) -> np.ndarray:
        rows, real, firsts = windows_of(texts)
        sums = np.empty((len(rows), len(self.languages)), np.float32)
        inside = np.arange(WINDOW)[:, None] < real
        for a in range(0, len(rows), block):
            found = self.probabilities(rows[a:a + block])
            sums[a:a + block] = np.einsum("tbc,tb->bc", found, inside[:, a:a + block].astype(np.float32))
        return np.add.reduceat(sums, firsts) / np.array([[max(1, len(t))] for t in texts])


def held_out() -> Column:
    """Documents that are never learned from: a third, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, sample_rows: int = 2_000) -> ByteGru | None:
    """A network trained on at most ``sample_rows`` labelled documents, or None without labels."""
    labelled = docs.where(~held_out()).where("lang is not null and length(text) > 0 and doc_id is not null")
    ids = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()
    sample = labelled.join(F.broadcast(ids), "doc_id").select("text", "lang").collect()  # sample_rows bounds it
    languages = sorted({r.lang for r in sample})
    if not languages:
        return None
    rows, _, firsts = windows_of([r.text.encode() for r in sample])
    labels = np.repeat([languages.index(r.lang) for r in sample], np.diff([*firsts, len(rows)]))
    network = ByteGru(languages)
    network.train(rows, labels)
    return network


def identify(docs: DataFrame, network: ByteGru | None) -> DataFrame:
    """``row, lang_pred, score`` of every row, from the whole text alone.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no
    letter, and everywhere if there was nothing to learn from.
    """
    def predict(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                yield answers(batch["row"].slice(start, DOCUMENTS_AT_ONCE))

    def answers(rows: pa.StructArray) -> pa.RecordBatch:
        texts = rows.field("text").to_pylist()
        known = [i for i, t in enumerate(texts) if network and t and any(map(str.isalpha, t))]
        languages, scores = ["und"] * len(texts), [0.0] * len(texts)
        if known:
            found = network.document_probabilities([texts[i].encode() for i in known])
            for i, best, score in zip(known, found.argmax(axis=1).tolist(), found.max(axis=1).tolist()):
                languages[i], scores[i] = network.languages[best], min(score, 1.0)
        return pa.record_batch([rows, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(predict, rows.select("row").schema.add("lang_pred", "string").add("score", "double"))


def least_score(found: DataFrame) -> float:
    """Lowest score of a right answer on all labelled documents that are never learned from.

    ``found`` is what ``identify`` returned.  0 without such documents.
    """
    asked = found.select("row.doc_id", "row.lang", "lang_pred", "score").where(held_out())
    return asked.where("lang_pred = lang").agg(F.min("score")).first()[0] or 0.0


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_documents(spark, data_dir)
    network = train_on(docs)
    return identify(docs.select("doc_id", "text"), network).select(
        "row.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
