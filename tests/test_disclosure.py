"""Published flows: nothing hidden can be worked out, and nothing is hidden without need.

The counts are made up for the test; every way to fill in the hidden ones is tried.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

import pytest

from cellcensus.operators.disclosure import publishable_flows

FLOWS = "date date, from_lau_id string, to_lau_id string, user_count long"


def certain(values, hidden):
    """Hidden values that are the same in every filling one step away from the true one."""
    free = [k for k in hidden if None not in k]
    fixed = set(hidden)
    for steps in product((-1, 0, 1), repeat=len(free)):
        change = dict(zip(free, steps, strict=True))
        if any(values[k] + s < 1 for k, s in change.items()):
            continue
        for (a, b), s in list(change.items()):
            change[a, None] = change.get((a, None), 0) + s
            change[None, b] = change.get((None, b), 0) + s
        if all(s == 0 or k in hidden for k, s in change.items()):
            fixed -= {k for k, s in change.items() if s}
    return fixed


def test_hidden_flows_stay_uncertain_and_no_more_than_needed_are_hidden(spark):
    rng, first = random.Random(4), dt.date(2024, 1, 1)
    rows, truth = [], {}
    for day in range(60):
        date, values = first + dt.timedelta(days=day), {}
        most = rng.choice([3, 6, 12])
        for a, b in product("123", "456"):
            if rng.random() < 0.75:
                values[a, b] = rng.choice([1, 2, rng.randint(1, most)])
        rows += [(date, a, b, n) for (a, b), n in values.items()]
        for (a, b), n in list(values.items()):
            values[a, None] = values.get((a, None), 0) + n
            values[None, b] = values.get((None, b), 0) + n
        truth[date] = values
    got = {}
    for r in publishable_flows(spark.createDataFrame(rows, FLOWS).repartition(3), 5).collect():
        assert got.setdefault(r.date, {}).setdefault((r.from_lau_id, r.to_lau_id), r.user_count) == r.user_count
    assert got.keys() == {d for d, v in truth.items() if v}
    kept_back = 0
    for date, published in got.items():
        values = truth[date]
        assert published.keys() == values.keys()
        hidden = {k for k, n in published.items() if n is None}
        assert all(published[k] == values[k] for k in published.keys() - hidden)
        assert hidden >= {k for k, n in values.items() if n < 5}
        assert not certain(values, hidden)
        for k in hidden:
            if values[k] >= 5:
                kept_back += 1
                assert certain(values, hidden - {k})
    assert kept_back


@pytest.mark.parametrize("rows", [[], [("1", "2", 7), ("2", "1", 9)]])
def test_flows_without_small_counts_are_shown_whole(spark, rows):
    date = dt.date(2024, 1, 1)
    got = publishable_flows(spark.createDataFrame([(date, *r) for r in rows], FLOWS)).collect()
    assert len(got) == 3 * len(rows) and all(r.user_count for r in got)
