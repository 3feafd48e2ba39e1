"""Benchmark passages against a search over all windows of all items."""

from __future__ import annotations

import random
import re

import pytest

from cellcensus.llm.contamination import benchmark_matches, without_benchmarks

ITEMS = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, window):
    runs = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            runs.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    out = {}
    for d, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n in {len(r) for r in runs}:
            for i in range(len(w) - n + 1):
                if names := runs.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out[d] = (len(w), sorted(hit), sorted(found))
    return out


@pytest.mark.parametrize("window,alphabet", [(3, "ab"), (4, "abc"), (10, "ab")])
@pytest.mark.parametrize("block_words", [5, 1000])
def test_same_as_brute_force(spark, documents, window, alphabet, block_words):
    rng = random.Random(window)

    def text(longest):
        return rng.choice([" ", ", ", "-"]).join(rng.choice(alphabet + alphabet.upper()) for _ in range(rng.randint(0, longest)))

    items = [(i, text(3 * window)) for i in range(12)] + [(20, None), (21, "..."), (22, "É1"), (22, "É1")]
    texts = [None, "", "é1 É1", *(text(8 * window) for _ in range(60))]
    found = benchmark_matches(documents(texts), spark.createDataFrame(items, ITEMS), window, block_words=block_words)
    got = {r.doc_id: (r.n_words, [i for s in r.matches for i in range(s.start, s.stop)], r["items"]) for r in found.collect()}
    assert got == brute_force(texts, items, window)


def test_passages_are_cut_and_mostly_benchmark_texts_dropped(spark, documents):
    items = spark.createDataFrame([(1, "one two three four")], ITEMS)
    texts = ["a b c d e: One, two THREE four! f", "one two three four five", "clean  text\n", None, ""]
    got = {r.doc_id: r.text for r in without_benchmarks(documents(texts), items, window=4).collect()}
    assert got == {0: "a b c d e: f", 2: "clean  text\n", 3: None, 4: ""}


def test_without_items_or_documents(spark, documents):
    none = spark.createDataFrame([], ITEMS)
    assert [r.n_words for r in benchmark_matches(documents(["a b"]), none).collect()] == [2]
    assert benchmark_matches(documents(["a"]).limit(0), none).count() == 0
