"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random

import pytest

from cellcensus.llm.repeats import COVERS, without_repeats


def brute_force(texts, window, split):
    """Kept words and number of removed ones by document, from every window of every text."""
    words = [split(t) for t in texts]
    first = {}
    for d, w in enumerate(words):
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i : i + window]), d)
    out = {}
    for d, w in enumerate(words):
        removed = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < d:
                removed.update(range(i, i + window))
        out[d] = ([x for i, x in enumerate(w) if i not in removed], len(removed))
    return out


def corpus(rng, window):
    """Made-up texts that share passages at all alignments, whole copies, loops and odd rows."""
    passage = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(window + k)] for k in (0, 1, 7)]
    texts = [None, "", " \n\t ", "x"]
    for _ in range(120):
        words = [rng.choice("stuvwxyz") * rng.randint(1, 4) for _ in range(rng.randint(0, 3 * window))]
        if rng.random() < 0.6:
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passage)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[10:20]
    texts += [" ".join("ab"[i % 2] for i in range(5 * window))] * 3
    return texts


@pytest.mark.parametrize("window", [2, 5, 12, 50])
def test_same_as_brute_force(documents, split_words, window):
    texts = corpus(random.Random(window), window)
    got = {r.doc_id: (split_words(r.text), r.n_removed) for r in without_repeats(documents(texts), window).collect()}
    assert got == brute_force(texts, window, split_words)


def test_text_without_repeats_is_unchanged(documents):
    texts = [None, "", " a  b\n", "a b c d e"]
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeats(documents(texts), 3).collect()}
    assert got == {0: (None, 0, 0), 1: ("", 0, 0), 2: (" a  b\n", 2, 0), 3: ("a b c d e", 5, 0)}


def test_empty_table_clashing_columns_and_null_ids(spark):
    schema = "doc_id long, text string, _spans string, key int, n_words string"
    assert without_repeats(spark.createDataFrame([], schema), 3).count() == 0
    rows = [(1, "a b c", "x", 1, "y"), (2, "a b c d", None, None, None), (None, "a b c", "z", 2, None)]
    got = {r.doc_id: (r.text, r["_spans"], r.n_removed) for r in without_repeats(spark.createDataFrame(rows, schema), 3).collect()}
    assert got == {1: ("a b c", "x", 0), 2: ("d", None, 3), None: ("a b c", "z", 0)}


def test_covers_join_any_two_positions():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
