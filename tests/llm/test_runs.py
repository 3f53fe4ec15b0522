"""Periodic runs against a check of every stretch, on words made up for the test."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from scour.llm import runs


def plain_runs(words):
    """All runs, by extending every repetition of every period."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                shorter = (p for p in range(1, period) if all(words[i] == words[i - p] for i in range(start + p, end)))
                if next(shorter, None) is None:
                    found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


PIECES = st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=7), st.integers(1, 9)), max_size=5)


@settings(max_examples=500, deadline=None)
@given(PIECES)
def test_all_runs_are_found(pieces):
    words = [w for piece, times in pieces for w in piece * times]
    assert runs.runs_of(words) == plain_runs(words)
    assert sorted(runs._runs_inside([ord(w) for w in words]), key=lambda run: (run[0], run[2])) == plain_runs(words)


def test_runs_in_long_texts():
    random.seed(5)
    words = random.choices(range(50), k=4000)
    for period in (1, 2, 3, 40, 90):
        at = random.randrange(4000)
        words[at:at] = random.choices(range(50), k=period) * 6 + [-1]
    found = runs.runs_of(words)
    assert found == plain_runs(words) and {1, 2, 3, 40, 90} <= {period for _, _, period in found}


def test_documents_are_described_and_collapsed(spark):
    texts = ["x " + "a b " * 4 + "c", None, " \n", "a\tb", "one", "é" + " é" * 40_000, "go go go go go"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "b " * 6, 0)], "doc_id long, text string, runs int")
    collapsed = {r.doc_id: r.collapsed for r in runs.find_runs(docs).collect()}
    assert collapsed == {0: "x a b c", 1: "", 2: "", 3: "a b", 4: "one", 5: "é", 6: "go go go go go", None: "b"}
    rows = {r.doc_id: r for r in runs.longest_runs(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0])[1:] == (1, 1, 8, 2, 4000, digest("1,8,2\n"), digest("x a b c"))
    assert tuple(rows[1])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert rows[5].exponent_milli == 40_001_000
    assert runs.longest_runs(docs.where("false")).isEmpty()
