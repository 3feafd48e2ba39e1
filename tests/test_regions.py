"""Mobility regions of made-up flows: planted groups, and the best of all groupings of a few units."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from cellcensus.operators.regions import mobility_regions

FLOWS = "from_lau_id string, to_lau_id string, user_count long"


def score(links, region):
    total, inside, size = sum(links.values()), Counter(), Counter()
    for (a, b), w in links.items():
        size[region[a]] += w
        size[region[b]] += w
        inside[region[a]] += w * (region[a] == region[b])
    return sum(inside[r] / total - (size[r] / (2 * total)) ** 2 for r in size)


def groupings(names):
    """Every way to group the names."""
    if not names:
        yield {}
        return
    for rest in groupings(names[1:]):
        for group in {*rest.values(), names[0]}:
            yield {names[0]: group, **rest}


def regions(spark, flows, names):
    units = spark.createDataFrame([(n,) for n in names], "lau_id string")
    return {r.lau_id: r.region_id for r in mobility_regions(spark.createDataFrame(flows, FLOWS), units).collect()}


def test_planted_groups_are_found_and_named_by_their_smallest_unit(spark):
    rng = random.Random(9)
    names = [f"{i:02}" for i in range(24)]
    flows = [(a, b, 20 if int(a) % 4 == int(b) % 4 else 1) for a in names for b in names if a != b and rng.random() < 0.7]
    want = {n: f"{int(n) % 4:02}" for n in names} | {"alone": "alone"}
    assert regions(spark, flows, [*names, "alone"]) == want
    rng.shuffle(flows)
    assert regions(spark, flows, [*names, "alone"]) == want


def test_regions_are_near_the_best_of_all_groupings(spark):
    rng, names = random.Random(10), list("abcdefgh")
    links = {pair: rng.randint(1, 9) for pair in combinations(names, 2) if rng.random() < 0.6}
    got = regions(spark, [(*(pair if rng.random() < 0.5 else pair[::-1]), w) for pair, w in links.items()], names)
    assert all(region == min(n for n in names if got[n] == region) for region in got.values())
    assert score(links, got) >= 0.8 * max(score(links, g) for g in groupings(names))


def test_without_moves_each_unit_is_a_region(spark):
    assert regions(spark, [], ["1", "2"]) == {"1": "1", "2": "2"}
