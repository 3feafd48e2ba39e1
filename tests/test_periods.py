"""Users of any period, from summaries added load by load, against exact counts."""

from __future__ import annotations

import datetime as dt
import random

from cellcensus.operators.periods import unit_day_summaries, unit_users_any_period
from cellcensus.sinks.store import Store

DATES = [dt.date(2024, 1, 1) + dt.timedelta(days=2 * i) for i in range(5)]


def test_every_period_is_close_to_the_exact_count(spark, workdir):
    rng = random.Random(9)
    rows = [(f"u{rng.randint(0, 3000)}", rng.choice("ab"), rng.choice(DATES[:4])) for _ in range(12_000)]
    rows += [("u1", "c", DATES[2]), ("u1", "c", DATES[2]), ("u2", "unknown", DATES[4])]
    lookup = spark.createDataFrame([("a", "1", "One"), ("b", "2", "Two"), ("b", "1", "One"), ("c", "3", "Three")], "cell_id string, lau_id string, lau_name string")
    store = Store(f"{workdir}/store")
    # Two loads; the second brings late events of the same dates and repeats some of the first.
    for run, part in (("first", rows[:8000]), ("second", rows[7000:])):
        events = spark.createDataFrame(part, "user_id string, cell_id string, date date")
        store.add_unit_days(unit_day_summaries(events, lookup), run)

    units = {"1": "ab", "2": "b", "3": "c"}
    want = {}
    for unit, cells in units.items():
        for i, first in enumerate(DATES):
            for last in DATES[i:]:
                if users := {u for u, c, d in rows if c in cells and first <= d <= last}:
                    want[unit, first, last] = len(users)
    got = {(r.lau_id, r.first_date, r.last_date): r.user_count for r in unit_users_any_period(store.unit_days(spark), DATES).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    assert unit_users_any_period(store.unit_days(spark).limit(0), []).isEmpty()
