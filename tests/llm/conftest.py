"""Small document tables with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, very long, repeated, and not plain ASCII."""
    rng = random.Random(1)
    words = ["stone", "river", "Ähre", "naïve", "12", "x", "the", "of", "lamp", "ÇA", "über", "light", "&&", "end."]
    prose = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 4, 5, 9, 30, 120, 400, 4000)]
    lined = ["\n".join(p[i:i + 40] for i in range(0, len(p), 40)) for p in prose[4:7]]
    shared = "This line is found in several of the documents"
    return [None, "", " ", "\n\n", "a", "é", prose[5], prose[5], prose[5].upper(), *prose, *lined,
            f"{shared}\nfirst own line", f"  {shared.upper()}\t\n{shared}\nsecond", f"x\n{shared}", f"{shared}\r",
            "one two three four five six seven one two three four five", "ab " * 50, "😀 tail\x0b\x0cword  two"]
