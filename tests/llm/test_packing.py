"""Packing: every piece has its own place, texts come back whole, few sequences are used."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from textdata import documents
from tokenizers import Tokenizer

from bridgeflow.llm.best_fit_packing import best_fit_decreasing, pack_documents
from bridgeflow.llm.common import tokenizer_file
from bridgeflow.llm.grouped_packing import pack_by_groups, pack_into_sequences
from bridgeflow.llm.sequences import CapacityTree
from bridgeflow.llm.tokens import byte_level_encoding, token_ids

VOCABULARY = "byte_bpe_50k.json"


def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def lengths_by_sequence(sequences):
    out = defaultdict(list)
    for length, _, pieces, each, first, offset in sequences.rows:
        for n in range(pieces):
            out[first + n // each].append((offset + n % each * length, length))
    return out


def item_best_fit(lengths, capacity):
    """Best-fit-decreasing one item at a time."""
    free = []
    for length in sorted(lengths, reverse=True):
        room = [f for f in free if f >= length]
        if room:
            free.remove(min(room))
        free.append((min(room) if room else capacity) - length)
    return sorted(free)


def random_lengths(seed):
    rng = random.Random(seed)
    return [min(100, max(1, int(rng.expovariate(1 / rng.choice([3, 30, 80]))))) for _ in range(rng.choice([1, 7, 300, 900]))]


@pytest.mark.parametrize("seed", range(12))
def test_histogram_packing_equals_item_by_item(seed):
    lengths = random_lengths(seed)
    bins = lengths_by_sequence(best_fit_decreasing(Counter(lengths), 100))
    assert sorted(100 - sum(n for _, n in b) for b in bins.values()) == item_best_fit(lengths, 100)


@pytest.mark.parametrize("pack", [best_fit_decreasing, pack_by_groups])
@pytest.mark.parametrize("seed", range(12))
def test_places_do_not_overlap_and_are_gapless(pack, seed):
    lengths = random_lengths(seed)
    sequences = pack(Counter(lengths), 100)
    bins = lengths_by_sequence(sequences)
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert Counter(n for b in bins.values() for _, n in b) == Counter(lengths)
    assert len(bins) == sequences.count


def test_grouping_comes_close_to_the_least_possible():
    rng = np.random.default_rng(3)
    lengths = np.minimum(1024, 1 + rng.lognormal(5.8, 1, 200_000).astype(int))
    used = pack_by_groups(Counter(lengths.tolist()), 1024).count
    assert used <= 1.002 * -(-lengths.sum() // 1024)


def test_capacity_tree_finds_the_smallest():
    rng, tree, present = random.Random(0), CapacityTree(37), set()
    for _ in range(500):
        free = rng.randint(1, 37)
        present ^= {free}
        tree.set(free, free in present)
        least = rng.randint(1, 37)
        assert tree.smallest_from(least) == min((f for f in present if f >= least), default=None)


def test_ids_equal_the_tokenizers_library():
    own, reference = byte_level_encoding(tokenizer_file(VOCABULARY)), reference_tokenizer()
    for start in range(0, 0x20000, 0x2000):
        texts = [f"a{c}b {c}{c} 1{c}  {c}\n'" for c in map(chr, range(start, start + 0x2000)) if not c.isprintable() or ord(c) % 7 == 0
                 if not 0xD800 <= ord(c) < 0xE000]
        for text, e in zip(texts, reference.encode_batch(texts, add_special_tokens=False)):
            assert own.encode(text, allowed_special="all") == e.ids
    text = "a <|endoftext|> b<|endoftext|>"
    assert own.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def expected_ids(texts, end_id):
    reference = reference_tokenizer()
    return [[*reference.encode(t or "", add_special_tokens=False).ids, end_id] for t in texts]


def test_very_long_runs_are_encoded_as_by_the_library():
    blanks = " " * 1_000_000
    for text in (blanks, f"one{blanks}two", "\n" * 5000 + "end", "ab" * 40_000, "7" * 3000 + " <|endoftext|> x"):
        expected = reference_tokenizer().encode(text, add_special_tokens=False).ids
        assert token_ids(text, tokenizer_file(VOCABULARY)).tolist() == expected


def test_grouped_pieces_of_odd_texts(spark, odd_texts):
    ids = expected_ids(odd_texts, 2)
    docs = documents(spark, odd_texts).withColumnRenamed("lang", "length").withColumnRenamed("source", "rank")
    rows = pack_into_sequences(docs, tokenizer_file(VOCABULARY)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
    for i, want in enumerate(ids):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(want) // 1024)))
        assert sum(p.length for p in pieces) == len(want) and all(p.length == 1024 for p in pieces[1:])
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024


def test_matrices_give_the_documents_back(spark, odd_texts):
    ids = expected_ids(odd_texts, 50256)
    found = defaultdict(dict)
    for r in pack_documents(documents(spark, odd_texts), tokenizer_file(VOCABULARY), capacity=512,
                            block_tokens=3000).collect():
        row = np.frombuffer(r.ids, "<u4")
        assert len(row) == 512 and (row[r.segment_ends[-1]:] == 50256).all()
        bounds = list(zip(r.segment_ends, r.segment_ends[1:]))
        assert np.frombuffer(r.positions, "<u4")[:r.segment_ends[-1]].tolist() == [i for a, b in bounds for i in range(b - a)]
        for (a, b), doc_id, piece in zip(bounds, r.doc_ids, r.pieces):
            found[doc_id][piece] = row[a:b].tolist()
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in found.items()} == dict(enumerate(ids))


def test_repeated_rows_and_empty_table(spark):
    tokenizer = tokenizer_file(VOCABULARY)
    rows = pack_into_sequences(documents(spark, ["same", "same"], ids=[1, 1]), tokenizer).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 2
    for pack in (pack_into_sequences, pack_documents):
        assert pack(documents(spark, []), tokenizer).count() == 0
