"""Token counts of whole texts from a compiled finite-state tokenizer.

A small deterministic transducer splits normalised text into words: its
transitions say where a word starts.  The text is cut into chunks; every chunk
gives a map from entry state to exit state, a parallel prefix scan composes the
maps, and each chunk then runs from its true entry state.

A second transducer reads the bytes of a word.  It is compiled from the
vocabulary's merges, and each transition carries the number of tokens that its
byte adds.  A state holds what later tokens depend on: the end of the word that
a token may still continue, and the last token at each place in it.  States are
compiled when they are first reached.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.common import read_documents, tokenizer_file
from bridgeflow.llm.tokens import byte_characters

# kinds of characters
SPACE, LETTER, DIGIT, SIGN, APOSTROPHE, STMD, R, V, L, E = range(10)
LETTERS = (LETTER, STMD, R, V, L, E)
# states: between words, in a word of letters, after a digit, in a run of signs,
# after an apostrophe that starts a word, after 'r 'v 'l, after a full contraction
BETWEEN, WORD, NUMBER, SIGNS, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, ENDED = range(9)
#: What a transition emits: a word starts here, or it started one character ago.
HERE, BEFORE = 1, 2


def transition(state: int, kind: int) -> tuple[int, int]:
    """Next state and output; contractions ('s 't 're 've 'm 'll 'd) are words of their own."""
    if (state, kind) in ((QUOTE_R, E), (QUOTE_V, E), (QUOTE_L, L), (QUOTE, STMD)):
        return ENDED, 0
    if state == QUOTE and kind in (R, V, L):
        return {R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind], 0
    if state in (QUOTE_R, QUOTE_V, QUOTE_L):  # no contraction: the letter began a word
        after, out = transition(WORD, kind)
        return after, out | BEFORE
    if state == WORD and kind in LETTERS or state in (SIGNS, QUOTE) and kind in (SIGN, APOSTROPHE):
        return (WORD if state == WORD else SIGNS), 0
    if kind == SPACE:
        return BETWEEN, 0
    return {DIGIT: NUMBER, SIGN: SIGNS, APOSTROPHE: QUOTE}.get(kind, WORD), HERE


NEXT, OUTPUT = np.array([[transition(s, k) for k in range(10)] for s in range(9)], np.uint8).transpose(2, 0, 1)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, SIGN, np.uint8)
    characters = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (DIGIT, r"\p{N}")):
        kinds[[ord(c) for c in regex.findall(pattern, characters)]] = kind
    for kind, own in ((APOSTROPHE, "'"), (STMD, "stmd"), (R, "r"), (V, "v"), (L, "l"), (E, "e")):
        kinds[[ord(c) for c in own]] = kind
    return kinds


def word_starts(kinds: np.ndarray, chunk: int = 128) -> np.ndarray:
    """Places where words start; the text before the first character counts as blank."""
    columns = np.append(kinds, np.zeros(-len(kinds) % chunk, np.uint8)).reshape(-1, chunk).T
    # exit state of each chunk for every entry state
    maps = np.tile(np.arange(9, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        maps = NEXT[maps, column[:, None]]
    step = 1
    while step < len(maps):  # prefix scan: each map takes in those of twice as many chunks
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].copy(), axis=1)
        step *= 2
    states = np.append(np.uint8(BETWEEN), maps[:-1, BETWEEN])
    outputs = np.empty_like(columns)
    for t, column in enumerate(columns):
        outputs[t], states = OUTPUT[states, column], NEXT[states, column]
    outputs = outputs.T.ravel()
    return np.union1d(np.flatnonzero(outputs & HERE), np.flatnonzero(outputs & BEFORE) - 1)


#: Marks the last byte of a word, which has tokens of its own.
LAST = 0x10000


class State:
    """``open``: longest end of the word that begins a longer token.

    ``places``: for the start of ``open`` and after each of its bytes, the last
    token up to there and the number of tokens up to there, less those up to now.
    """

    __slots__ = ("open", "places", "next")

    def __init__(self, open_end: str, places: tuple[tuple[str, int], ...]):
        self.open, self.places = open_end, places
        self.next: dict[str, tuple[State, int]] = {}


class MergeTransducer:
    """Counts the tokens of a word, byte by byte, as merging in order of rank makes them.

    Tokens follow each other in a merged word exactly if merging each two
    neighbours alone gives the same two.  So one end of the word alone fits as its
    last token, and that depends on the last token before it only.
    """

    def __init__(self, vocabulary: list[str], merges: list[list[str]], end: str, limit: int):
        def marked(token: str) -> str:
            token, ends = token.removesuffix(end), token.endswith(end)
            return token[:-1] + chr(ord(token[-1]) + LAST) if ends else token

        self.tokens = {marked(t) for t in vocabulary if t != end}
        self.begins = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.ranks = {(marked(a), marked(b)): rank for rank, (a, b) in enumerate(merges)}
        self.known_edges: dict[str, tuple | None] = {}
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.start = State("", (("", 0),))
        self.states: dict[tuple, State] = {}
        self.fitting: dict[tuple[str, str], bool] = {}

    def edges(self, token: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]] | None:
        """Parts that start and that end the token while it is merged, each with the rank of the merge that ends it.

        None if merging its bytes gives other tokens.
        """
        if token in self.known_edges:
            return self.known_edges[token]
        parts, first, last = list(token), [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, LAST), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == LAST:
                break
            if at == 0:
                first.append((parts[0], rank))
            if at == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        found = None if len(parts) > 1 else ([*first, (token, LAST)], [*last, (token, LAST)])
        self.known_edges[token] = found
        return found

    def fits(self, before: str, token: str) -> bool:
        """Whether the two stay apart: no merge across their border comes before those that use up its parts."""
        known = self.fitting.get((before, token))
        if known is None:
            own, known = self.edges(token), True
            if own is None:
                known = False
            elif before:
                # of equal ranks, the merge further left comes first
                known = not any(self.ranks.get((a, b), LAST) < min(a_ends, b_ends + 1)
                                for a, a_ends in self.edges(before)[1] for b, b_ends in own[0])
            self.fitting[before, token] = known
        return known

    def compile(self, state: State, byte: str) -> tuple[State, int]:
        """The transition of ``state`` for ``byte``, with the number of tokens it adds (negative where some unite)."""
        text = state.open + byte
        token, added = next((text[k:], n + 1) for k, (before, n) in enumerate(state.places)
                            if text[k:] in self.tokens and self.fits(before, text[k:]))
        cut = next(k for k in range(len(text) + 1) if k == len(text) or text[k:] in self.begins)
        places = (*((t, n - added) for t, n in state.places), (token, 0))[cut:]
        after = self.states.setdefault((text[cut:], places), State(text[cut:], places))
        state.next[byte] = after, added
        return after, added

    def count(self, word: str) -> int:
        """Tokens of a word of byte characters."""
        state, total = self.start, 0
        for byte in word[:-1] + chr(ord(word[-1]) + LAST):
            state, added = state.next.get(byte) or self.compile(state, byte)
            total += added
        if len(self.states) + len(self.fitting) > self.limit:
            self.forget()
        return total


class TokenCounter:
    """The compiled tokenizer; ``limit`` bounds the words, and the states and pairs of tokens, that a task remembers."""

    def __init__(self, tokenizer: bytes, limit: int = 500_000):
        spec = json.loads(tokenizer)
        if [n["type"] for n in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the tokenizer normalises in another way than this transducer")
        model = spec["model"]
        self.merges = MergeTransducer(list(model["vocab"]), model["merges"], model["end_of_word_suffix"], limit)
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in spec["added_tokens"]) + ")")
        self.byte_character = {b: c for c, b in byte_characters().items()}
        self.tokens: dict[str, int] = {}
        self.limit = limit

    def annotate(self, word: str) -> int:
        if len(self.tokens) >= self.limit:
            self.tokens.clear()
        self.tokens[word] = n = self.merges.count("".join(map(self.byte_character.get, word.encode())))
        return n

    def counts(self, texts: list[str]) -> list[int]:
        parts, owners, out = [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            for k, part in enumerate(self.special.split(text)):
                if k % 2:
                    out[i] += 1
                else:  # letter by letter: a final sigma stays a plain one
                    parts.append(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
                    owners.append(i)
        joined = " ".join(parts) + " "
        kinds = character_kinds()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        starts = word_starts(kinds)
        blanks = np.flatnonzero(kinds == SPACE)
        ends = np.minimum(np.append(starts[1:], len(joined)), blanks[np.searchsorted(blanks, starts)])
        known, annotate = self.tokens.get, self.annotate
        tokens = [known(w) or annotate(w) for w in (joined[a:b] for a, b in zip(starts.tolist(), ends.tolist()))]
        totals = np.append(0, np.cumsum(tokens, dtype=np.int64))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)]))
        for i, n in zip(owners, np.diff(totals[bounds]).tolist()):
            out[i] += n
        return out


@lru_cache(maxsize=1)
def compiled(tokenizer: bytes) -> TokenCounter:
    """Tasks that follow each other in one Python worker go on with what the last one compiled."""
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``row, n_bytes, n_tokens`` of every row; a null text is an empty one without tokens."""
    def count(batches):
        counter = compiled(tokenizer)
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                texts = [t or "" for t in part["text"].to_pylist()]
                yield pa.record_batch([part["row"], pa.array([len(t.encode()) for t in texts], pa.int64()),
                                       pa.array(counter.counts(texts), pa.int64())], ["row", "n_bytes", "n_tokens"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(count, rows.select("row").schema.add("n_bytes", "long").add("n_tokens", "long"))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json")).select(
        "row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
