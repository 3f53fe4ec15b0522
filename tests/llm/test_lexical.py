"""Ranked search against a plain scoring of every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

from scour.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, items):
    counts = [(i, Counter(found_terms(t))) for i, t in docs]
    filled = [c for _, c in counts if c]
    n_docs, total = len(filled), sum(sum(c.values()) for c in filled)
    df = Counter(t for c in filled for t in c)
    for item, text in items:
        ranked = []
        for doc, found in counts:
            m = 25 + 75 * sum(found.values()) * n_docs // total
            score = 0
            for t in found_terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * found[t] // (1000 * found[t] + 8 * m))
            ranked += [(-score, doc)] if score else []
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:10], 1))


def test_results_match_a_scoring_of_every_document(spark, monkeypatch):
    random.seed(4)
    words = [f"w{i}" for i in range(300)] + ["the"] * 150 + ["É", "İx", "A-b", "x_y", "ẞ", "\x7f", "½"]
    text = lambda longest: random.choice([" ", "\n", ", "]).join(random.choices(words, k=random.randrange(longest)))
    docs = [(i, text(random.choice([8, 60, 400]))) for i in range(700)]
    docs += [(700 + i, docs[0][1]) for i in range(30)] + [(800, None), (801, ""), (802, " ."), (803, "w1 " * 50_000)]
    items = [(i, text(40)) for i in range(25)] + [(30, "the"), (31, None), (32, "unheard"), (33, docs[0][1])]
    given = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, m int, n int")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    expected = list(plain_search(docs, items))
    assert len(expected) > 250
    for postings, block in ((4_000_000, 4 << 20), (500, 1000)):
        monkeypatch.setattr(lexical, "POSTINGS", postings)
        monkeypatch.setattr(lexical, "BLOCK", block)
        assert sorted(map(tuple, lexical.search_documents(given, asked).collect())) == sorted(expected)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2**60 + 1, "c"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, "a"), (5, "a"), (None, "c"), (6, None)], "item_id long, text string")
    found = {(r.item_id, r.rank): r.doc_id for r in lexical.search_documents(docs, items).collect()}
    assert found == {(5, 1): 1, (5, 2): 1, (None, 1): 2**60 + 1}
    assert lexical.search_documents(docs.where("false"), items).isEmpty()
    assert lexical.search_documents(docs, items.where("false")).isEmpty()
