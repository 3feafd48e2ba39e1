"""SimHash groups against all pairs of brute-force fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cellcensus.llm import simhash
from cellcensus.llm.components import components


def fingerprint(words):
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(n, links):
    low = list(range(n))
    while True:
        before = list(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_same_as_all_pairs(documents, split_words, max_bits):
    rng = random.Random(max_bits)
    base = [rng.choice(["The", "an", "of", "Éa", "tion"]) + str(rng.randint(0, 99)) for _ in range(400)]
    texts = [None, "", " ", "a", "A b", "a  b\n"]
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 9)}"
        texts.append(" ".join(words))
    texts += texts[6:30]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(texts), max_bits).collect()}
    prints = [fingerprint(split_words(t, lower=True)) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    assert len(links) > 100
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, smallest_reachable(len(texts), links), strict=True))}


@pytest.mark.parametrize("n", [10, 10**5, 10**10])
def test_linked_fingerprints_share_a_probe(n):
    rng = np.random.default_rng(0)
    bits = (rng.random((4000, 64)) < rng.uniform(0.05, 0.95, 64)).astype(float)
    masks = simhash.probe_masks(n, bits.T @ bits / len(bits) * n, 2)
    assert all(any(not (m >> a & 1 or m >> b & 1) for m in masks) for a, b in combinations(range(64), 2))


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(7, 7)]
    rng.shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), **dict.fromkeys(range(200, 209), 200)}


def test_empty_table(documents):
    assert simhash.near_duplicates(documents(["a"]).limit(0)).count() == 0
