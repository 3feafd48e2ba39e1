"""Ranked search against scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cellcensus.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def scored(docs, queries, k):
    held = [(i, terms(t)) for i, t in docs]
    n, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for name, text in queries:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n // max(length, 1)
            parts = (q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, q in terms(text).items() if t in c)
            scores.append((-sum(parts), i is None, i))
        out += [(name, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return Counter(out)


def search(spark, docs, queries, k):
    docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    queries = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, score string")
    return Counter(tuple(r) for r in ranked_search.best_documents(docs, queries, k).collect())


@pytest.mark.parametrize("segment,first", [(1_500_000, 64), (300, 1)])
def test_same_as_scoring_every_document(spark, monkeypatch, segment, first):
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first)
    rng = random.Random(4)
    words = ["The", "of", "É1", "x-y", "naïve", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 40)))) for i in range(150)]
    docs += [(i, "the w1 w2 of copies") for i in range(200, 260)] + [(300, None), (301, ""), (302, " - "), (303, "w3 " * 30_000), (None, "the w1 w2 of copies")]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(15)] + [(1, "w1 W1 w2"), (None, "the"), (50, None), (51, ""), (52, "unknown"), (53, "w1 w2 of copies")]
    assert search(spark, docs, queries, 10) == scored(docs, queries, 10)


def test_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20)
    docs, queries = [(i, f"a{i % 4} b{i % 3}") for i in range(20)], [(i, f"a{i} b1 b1") for i in range(6)]
    assert search(spark, docs, queries, 4) == scored(docs, queries, 4)


def test_empty_tables(spark):
    assert not search(spark, [], [(1, "a")], 3)
    assert not search(spark, [(1, "a")], [], 3)


def test_lists_are_read_until_bounds_meet():
    lists = [(np.array([4, 1, 2]), np.array([9, 5, 5])), (np.array([2, 1, 0]), np.array([4, 4, 1]))]
    best, sums = ranked_search.read_lists(lists, np.array([0, 2, 1, 3, 4]), 3)
    assert best.tolist() == [2, 1, 4] and sums.tolist() == [9, 9, 9]
