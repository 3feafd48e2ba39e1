"""Projection control points and strict point-in-polygon containment."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from builders import feature, features_df, rect
from cellcensus.functions.projection import laea_3035, project_point
from cellcensus.operators import spatial as S
from cellcensus.operators.checks import accepted_units

# Planar shapes: P has a hole, Q has two parts, R is concave, S overlaps P and Q.
SHAPES = [
    feature("P", "EE", "P", "Polygon", [rect(0, 0, 10, 10), rect(4, 4, 6, 6)[::-1]]),
    feature("Q", "EE", "Q", "MultiPolygon", [[rect(10, 0, 20, 10)], [rect(30, 0, 34, 4)]]),
    feature("R", "EE", "R", "Polygon", [[[0, 20], [10, 20], [10, 30], [5, 25], [0, 30], [0, 20]]]),
    feature("S", "EE", "S", "Polygon", [rect(8, 8, 12, 12)]),
]
CASES = [
    (2, 2, {"P"}),
    (5, 5, set()),
    (4, 5, set()),
    (0, 0, set()),
    (10, 5, set()),
    (2, 4, {"P"}),
    (-1, 10, set()),
    (32, 2, {"Q"}),
    (25, 2, set()),
    (5, 28, set()),
    (2, 25, {"R"}),
    (7.5, 27.5, set()),
    (9, 9, {"P", "S"}),
]


def points_df(spark, pts):
    return spark.createDataFrame(
        [(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(pts)], "cell_id string, x double, y double"
    )


def containing(spark, units, pts, tile=3.0, edges_per_band=16):
    got = S.points_in_units(points_df(spark, pts), units, tile=tile, edges_per_band=edges_per_band).collect()
    out = {f"p{i}": set() for i in range(len(pts))}
    for r in got:
        out[r["cell_id"]].add(r["lau_id"])
    return [out[f"p{i}"] for i in range(len(pts))]


@pytest.fixture(scope="module")
def shapes(spark):
    return accepted_units(features_df(spark, SHAPES))


def test_containment_cases(spark, shapes):
    got = containing(spark, shapes, [(x, y) for x, y, _ in CASES])
    assert got == [want for _, _, want in CASES]


def test_ring_direction_does_not_matter(spark):
    reversed_shapes = [
        feature(f[2][0], "EE", f[2][2], f[3][0], [[ring[::-1] for ring in poly] for poly in _coords(f)])
        if f[3][0] == "MultiPolygon"
        else feature(f[2][0], "EE", f[2][2], f[3][0], [ring[::-1] for ring in _coords(f)])
        for f in SHAPES
    ]
    units = accepted_units(features_df(spark, reversed_shapes))
    got = containing(spark, units, [(x, y) for x, y, _ in CASES])
    assert got == [want for _, _, want in CASES]


def _coords(f):
    import json

    return json.loads(f[3][1])


def _brute_force(x, y, parts):
    """Plain even-odd rule with an on-edge test, over every edge of every ring."""
    for part in parts:
        inside, on_edge = False, False
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    on_edge = True
                if (y1 > y) != (y2 > y) and (c > 0) == (y2 > y1):
                    inside = not inside
        if inside and not on_edge:
            return True
    return False


@pytest.mark.parametrize("tile,edges_per_band", [(1.0, 1), (3.0, 4), (50.0, 100)])
def test_join_equals_brute_force_at_any_tile_size(spark, shapes, tile, edges_per_band):
    rng = random.Random(7)
    pts = [(rng.uniform(-2, 36), rng.uniform(-2, 32)) for _ in range(400)]
    pts += [(float(rng.randint(0, 34)), float(rng.randint(0, 30))) for _ in range(200)]
    got = containing(spark, shapes, pts, tile, edges_per_band)
    polys = {}
    for f in SHAPES:
        c = _coords(f)
        polys[f[2][0]] = c if f[3][0] == "MultiPolygon" else [c]
    want = [{k for k, parts in polys.items() if _brute_force(x, y, parts)} for x, y in pts]
    assert got == want


def test_projection_control_points(spark):
    df = spark.createDataFrame(
        [(52.0, 10.0), (50.0, 5.0), (None, 5.0), (float("nan"), 5.0), (91.0, 5.0), (50.0, 181.0)],
        "lat double, lon double",
    )
    x, y = laea_3035(F.col("lat"), F.col("lon"))
    got = [(None if r.x is None else round(r.x, 2), None if r.y is None else round(r.y, 2)) for r in df.select(x.alias("x"), y.alias("y")).collect()]
    assert got[0] == (4321000.0, 3210000.0)
    assert got[1] == (3962799.45, 2999718.85)
    assert got[2:] == [(None, None)] * 4


def test_python_and_spark_projection_agree(spark):
    rng = random.Random(3)
    pts = [(rng.uniform(35, 71), rng.uniform(-25, 45)) for _ in range(200)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    x, y = laea_3035(F.col("lat"), F.col("lon"))
    for (lat, lon), r in zip(pts, df.select(x.alias("x"), y.alias("y")).collect()):
        px, py = project_point(lat, lon)
        assert math.isclose(px, r.x, abs_tol=1e-6) and math.isclose(py, r.y, abs_tol=1e-6)


def test_invalid_units_are_rejected(spark):
    from cellcensus.operators.checks import validate_units

    rows = [
        feature("A1", "EE", "ok", "Polygon", [rect(0, 0, 1, 1)]),
        feature("A2", "EE", None, "Polygon", [rect(0, 0, 1, 1)]),
        feature("A3", "EE", "x" * 256, "Polygon", [rect(0, 0, 1, 1)]),
        feature("A4", "EE", "x" * 255, None),
        feature("A5", "EE", "line", "LineString", [[0, 0], [1, 1]]),
        feature("A6", "EE", "open", "Polygon", [[[0, 0], [1, 0], [1, 1], [0, 1]]]),
        feature("A7", "EE", "twice", "Polygon", [rect(0, 0, 1, 1)]),
        feature("A7", "EE", "twice", "Polygon", [rect(0, 0, 1, 1)], fid="again"),
        feature("A8", "ee", "lower case", "Polygon", [rect(0, 0, 1, 1)]),
        feature("A9", "EE", "wrong depth", "MultiPolygon", [rect(0, 0, 1, 1)]),
        feature(None, "EE", "no id", "Polygon", [rect(0, 0, 1, 1)]),
    ]
    got = {(r.lau_id, r.lau_name[:5] if r.lau_name else None): r.reasons
           for r in validate_units(features_df(spark, rows)).collect()}
    assert got == {
        ("A1", "ok"): [],
        ("A2", None): ["lau_name null"],
        ("A3", "xxxxx"): ["lau_name too long"],
        ("A4", "xxxxx"): [],
        ("A5", "line"): ["geometry not areal"],
        ("A6", "open"): ["ring not closed"],
        ("A7", "twice"): ["lau_id repeated"],
        ("A9", "wrong"): ["geometry not areal"],
        (None, "no id"): ["lau_id null"],
    }


def test_shuffled_join_sides_give_the_same_pairs(spark, shapes):
    rng = random.Random(11)
    pts = points_df(spark, [(rng.uniform(-2, 36), rng.uniform(-2, 32)) for _ in range(300)])
    broadcast = S.points_in_units(pts, shapes, tile=3.0)
    shuffled = S.points_in_units(pts, shapes, tile=3.0, max_broadcast_bytes=0)
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
