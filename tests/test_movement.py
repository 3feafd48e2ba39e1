"""Stays, moves, positions by date and revised counts on small made-up tables, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from cellcensus.operators import movement as M

START = dt.datetime(2024, 1, 10, 22, 0)
EVENTS = "user_id string, timestamp timestamp_ntz, cell_id string, date date"


@pytest.fixture(scope="module")
def sightings(spark):
    """Two users, one of them busy over several hours and midnight; cells a to d, of which d is in no unit."""
    rng = random.Random(6)
    rows = []
    for user, n in (("busy", 600), ("calm", 9)):
        for _ in range(n):
            at = START + dt.timedelta(minutes=rng.randint(0, 300))
            rows.append((user, at, rng.choice("aabcd"), at.date()))
    return rows, spark.createDataFrame(rows + rows[:50], EVENTS).repartition(5)


UNITS = {"a": ["1"], "b": ["1", "2"], "c": ["2"]}


def test_stays_are_unbroken_runs_of_times(spark, sightings):
    rows, events = sightings
    lookup = spark.createDataFrame([(c, u) for c, units in UNITS.items() for u in units], "cell_id string, lau_id string")
    want = []
    for user in ("busy", "calm"):
        at = {}
        for u, t, c, _ in rows:
            if u == user and c in UNITS:
                at.setdefault(t, set()).update(UNITS[c])
        for unit in ("1", "2"):
            for inside, run in groupby(sorted(at), lambda t, at=at, unit=unit: unit in at[t]):
                times = list(run)
                if inside:
                    want.append((user, unit, times[0], times[-1], len(times)))
    got = M.stay_episodes(events, lookup).select("user_id", "lau_id", "start_time", "end_time", "sighting_count").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_a_misplaced_cell_has_the_impossible_moves(spark):
    # Cells stand a kilometre apart, but the plan has cell 3 on another continent.
    cells = [(f"{i}", 59.0 + i / 100, 25.0) for i in range(8)]
    cells[3] = ("3", -30.0, 140.0)
    cells.append(("lost", float("nan"), 25.0))
    rng = random.Random(7)
    rows = [(f"u{u}", START + dt.timedelta(minutes=7 * k), rng.choice([*"01234567", "lost"]), START.date()) for u in range(20) for k in range(40)]
    got = M.cell_handover_anomalies(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(cells, "cell_id string, latitude double, longitude double"))
    found = {r.cell_id: r.impossible_count / r.move_count for r in got.collect()}
    assert found.keys() == set("01234567")
    assert found["3"] == 1.0 and max(v for c, v in found.items() if c != "3") < 0.4


def test_events_stand_where_their_cell_stood_that_day(spark):
    day = dt.date(2024, 1, 10)
    later = [day + dt.timedelta(days=i) for i in range(6)]
    history = [("a", None, later[1], 1.0), ("a", later[2], later[3], 2.0), ("a", later[4], None, 3.0), ("b", later[2], None, 9.0)]
    history = spark.createDataFrame([(c, f, t, x, x) for c, f, t, x in history], "cell_id string, valid_from date, valid_to date, latitude double, longitude double")
    events = spark.createDataFrame([("u", START, c, d) for c in "abz" for d in later], EVENTS)
    got = sorted((r.cell_id, r.date, r.latitude) for r in M.events_at_daily_positions(events, history).collect())
    assert got == [("a", d, x) for d, x in zip(later, [1.0, 1, 2, 2, 3, 3], strict=True)] + [("b", d, 9.0) for d in later[2:]]


def test_each_revision_continues_from_the_last_count(spark):
    rng, first = random.Random(8), dt.date(2024, 1, 1)
    loads = [None, *(first + dt.timedelta(days=i) for i in range(4))]
    events = [(f"u{rng.randint(0, 30)}", rng.choice("abc"), first, rng.choice(loads)) for _ in range(200)]
    cells = [("a", "1", "One", None), ("b", "1", "One", loads[3]), ("c", "2", "Two", loads[2])]
    got = M.unit_user_revisions(
        spark.createDataFrame(events, "user_id string, cell_id string, date date, load_day date"),
        spark.createDataFrame(cells, "cell_id string, lau_id string, lau_name string, load_day date"),
    ).collect()

    def users(unit, until):
        def loaded(day):
            return day is None or (until is not None and day <= until)

        return len({u for u, c, _, d in events for cell, lau, _, since in cells if cell == c and lau == unit and loaded(d) and loaded(since)})

    want = {(d, unit): (users(unit, before), users(unit, d)) for before, d in zip(loads, loads[1:], strict=False) for unit in "12"}
    assert {(r.delivery_day, r.lau_id): (r.old_count, r.new_count) for r in got} == {k: v for k, v in want.items() if v[0] != v[1]}
