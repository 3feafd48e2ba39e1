"""Shared borders of units with different vertices, holes, corners and crossings, in known lengths."""

from __future__ import annotations

import math

import pytest
from builders import feature, features_df, rect

from cellcensus.operators.borders import unit_neighbours
from cellcensus.operators.checks import accepted_units

A = rect(0, 0, 1000, 1000)
SHAPES = {
    "a": [A],
    "b": [rect(1000, 400, 3000, 1700)],  # 600 m of a's right side
    "c": [rect(-500, 1000, 1000, 1500)],  # a's whole top, and 500 m of b's left side
    "d": [rect(-900, -900, 0, 0)],  # touches a in one corner
    "e": [rect(5000, 5000, 9000, 9000), rect(6000, 6000, 7000, 7000)],
    "f": [rect(6000, 6000, 7000, 7000)],  # fills the hole of e
    "g": [rect(8500, 8500, 9500, 9500)],  # crosses e
    # A slanted side, 5 km long, of which the second triangle shares the middle fifth.
    "h": [[[20000, 0], [23000, 4000], [20000, 4000], [20000, 0]]],
    "i": [[[21200, 1600], [21800, 2400], [22500, 1600], [21200, 1600]]],
}
WANT = {("a", "b"): 600, ("a", "c"): 1000, ("b", "c"): 500, ("e", "f"): 4000, ("h", "i"): 1000}


@pytest.mark.parametrize("piece", [90.0, 250.0, 20_000.0])
def test_borders_have_their_length_from_both_sides(spark, piece):
    rows = [feature(k, "EE", f"Unit {k}", "Polygon", rings) for k, rings in SHAPES.items()]
    units = accepted_units(features_df(spark, [*rows, feature("z", "EE", "No shape")]), "EE")
    got = unit_neighbours(units, piece).collect()
    assert {(r.lau_id, r.neighbour_id) for r in got} == WANT.keys() | {(b, a) for a, b in WANT} and len(got) == 2 * len(WANT)
    for r in got:
        assert math.isclose(r.border_m, WANT[min(r.lau_id, r.neighbour_id), max(r.lau_id, r.neighbour_id)], abs_tol=0.01)
        assert (r.lau_name, r.neighbour_name) == (f"Unit {r.lau_id}", f"Unit {r.neighbour_id}")
