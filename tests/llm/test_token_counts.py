"""Token counts against the tokenizers library."""

from __future__ import annotations

import json
import os
import random

from textdata import documents
from tokenizers import Tokenizer

from bridgeflow.llm.common import tokenizer_file
from bridgeflow.llm.token_counts import TokenCounter, count_tokens

VOCABULARY = "word_bpe_49k.json"


def library_counts(texts):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return [len(e.ids) for e in reference.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_random_contractions_signs_and_special_strings():
    rng = random.Random(4)
    parts = ["'", "r", "e", "v", "l", "ll", "s", "t", "d", "m", "x", " ", "\n", "5", "!", "É", "Σ", "<|endoftext|>", "é", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(600)]
    assert TokenCounter(tokenizer_file(VOCABULARY), limit=50).counts(texts) == library_counts(texts)


def test_all_kinds_of_characters():
    texts = [f"a{c}b {c}{c} 1{c}'{c}" for c in map(chr, range(0x3000)) if not 0xD800 <= ord(c) < 0xE000]
    assert TokenCounter(tokenizer_file(VOCABULARY)).counts(texts) == library_counts(texts)


def test_words_put_together_from_tokens_runs_and_rare_letters():
    """Such words meet many states, and merges that reach across the border of two tokens."""
    rng = random.Random(5)
    content = tokenizer_file(VOCABULARY)
    tokens = [t.removesuffix("</w>") for t in json.loads(content)["model"]["vocab"]]
    tokens = [t for t in tokens if t.isascii() and t.isalpha()]
    words = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(4000)]
    words += ["".join(rng.choices("aehßü日本naoh", k=rng.randint(1, 25))) for _ in range(2000)]
    words += [letter * n for letter in "aehz" for n in range(1, 60)]
    expected = library_counts(words)
    assert TokenCounter(content).counts(words) == expected
    # forgetting compiled states changes nothing
    assert [TokenCounter(content, limit=300).counts(words[:800])] == [expected[:800]]


def test_table_with_odd_texts(spark, odd_texts):
    docs = documents(spark, odd_texts).withColumnRenamed("lang", "n_tokens")
    rows = {r.row.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file(VOCABULARY)).collect()}
    counts = library_counts(odd_texts)
    assert rows == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(odd_texts, counts))}
    assert count_tokens(docs.limit(0), tokenizer_file(VOCABULARY)).count() == 0
