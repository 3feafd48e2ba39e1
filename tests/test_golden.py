"""A ten-event example with known answers for every aggregate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import feature, features_df, rect, stored_cells_df, stored_events_df
from cellcensus.operators import analytics as A
from cellcensus.operators import spatial as S
from cellcensus.operators.checks import accepted_units

EVENTS = [
    ("a", "c1", "2024-10-01 08:00:00"),
    ("a", "c1", "2024-10-01 08:00:00"),
    ("a", "c2", "2024-10-01 08:59:59"),
    ("b", "c1", "2024-10-01 08:30:00"),
    ("a", "c3", "2024-10-01 09:00:00"),
    ("b", "c9", "2024-10-01 09:15:00"),
    ("c", "c4", "2024-10-01 11:00:00"),
    ("c", "c5", "2024-10-01 23:59:59"),
    ("a", "c3", "2024-10-02 00:00:00"),
    ("a", "c1", "2024-10-02 00:30:00"),
]
CELLS = [
    ("c1", 59.44, 24.75),
    ("c2", 59.42, 24.80),
    ("c3", 58.38, 26.72),
    ("c4", 58.39, 24.50),
    ("c5", 58.00, 20.00),
]
UNITS = [
    feature("0001", "EE", "North", "Polygon", [rect(5140000, 4110000, 5170000, 4140000)]),
    feature("0002", "EE", "Lõuna", "MultiPolygon", [[rect(5280000, 4020000, 5300000, 4050000)]]),
    feature("0003", "EE", "Quiet", "Polygon", [rect(5200000, 4060000, 5210000, 4070000)]),
    feature("0004", "EE", "Shapeless"),
    feature("0005", "LV", "Abroad", "Polygon", [rect(5150000, 4000000, 5170000, 4020000)]),
]


def d(day):
    return dt.date(2024, 10, day)


def h(day, hour):
    return dt.datetime(2024, 10, day, hour)


@pytest.fixture(scope="module")
def tables(spark):
    events = stored_events_df(spark, EVENTS)
    cells = stored_cells_df(spark, CELLS)
    units = accepted_units(features_df(spark, UNITS))
    return events, cells, units


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_events_per_hour(tables):
    events, _, _ = tables
    got = rows(A.events_per_hour(events), "hour", "event_count")
    assert got == [(h(1, 8), 4), (h(1, 9), 2), (h(1, 11), 1), (h(1, 23), 1), (h(2, 0), 2)]


def test_users_per_hour(tables):
    events, _, _ = tables
    got = rows(A.users_per_hour(events), "hour", "user_count")
    assert got == [(h(1, 8), 2), (h(1, 9), 2), (h(1, 11), 1), (h(1, 23), 1), (h(2, 0), 1)]


def test_locations_per_user_and_histogram(tables):
    events, _, _ = tables
    loc = A.locations_per_user(events)
    got = rows(loc, "date", "user_id", "location_count")
    assert got == [(d(1), b"a", 3), (d(1), b"b", 2), (d(1), b"c", 2), (d(2), b"a", 2)]
    assert rows(A.location_count_histogram(loc), "location_count", "user_count") == [(2, 3), (3, 1)]


def test_unique_users_per_unit(tables):
    events, cells, units = tables
    lookup = S.cells_in_units(cells, units)
    counts = A.unit_user_counts(events, lookup)
    got = rows(counts, "lau_id", "date", "unique_user_count")
    assert got == [("0001", d(1), 2), ("0001", d(2), 1), ("0002", d(1), 1), ("0002", d(2), 1)]
    assert rows(counts.where(F.col("lau_id") == "0001"), "lau_name") == [("North",), ("North",)]


def test_unit_map_for_one_day(tables):
    events, cells, units = tables
    lookup = S.cells_in_units(cells, units)
    counts = A.unit_user_counts(events.where(F.col("date") == d(1)), lookup)
    got = rows(A.unit_map(units, counts), "lau_id", "unique_user_count")
    assert got == [("0001", 2), ("0002", 1), ("0003", 0), ("0004", 0)]


def test_projection_of_golden_cells(tables):
    _, cells, _ = tables
    got = {r["cell_id"]: (round(r["x"], 2), round(r["y"], 2)) for r in S.project_cells(cells).collect()}
    assert got == {
        "c1": (5152741.53, 4124482.93),
        "c2": (5155996.77, 4122892.29),
        "c3": (5290337.84, 4034274.87),
        "c4": (5163656.83, 4007075.72),
        "c5": (4910943.63, 3919000.10),
    }
