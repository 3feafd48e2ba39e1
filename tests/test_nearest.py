"""The nearest unit of points near and very far, against a search over all edges."""

from __future__ import annotations

import math
import random

from builders import feature, features_df, rect

from cellcensus.operators import nearest as N
from cellcensus.operators.checks import accepted_units

POINTS = "cell_id string, x double, y double"


def distance(x, y, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((x - a[0]) * dx + (y - a[1]) * dy) / (dx * dx + dy * dy)))
    return math.hypot(a[0] + t * dx - x, a[1] + t * dy - y)


def test_nearest_units_equal_a_search_over_all_edges(spark):
    rng = random.Random(3)
    rings = {}
    for i in range(40):
        x, y, side = rng.uniform(4e6, 4.4e6), rng.uniform(3e6, 3.3e6), rng.choice([300, 4_000, 90_000])
        rings[f"{i:02}"] = rect(x, y, x + side, y + rng.choice([200, side]))
    rows = [feature(k, "EE", f"Unit {k}", "Polygon", [r]) for k, r in rings.items()]
    units = accepted_units(features_df(spark, [*rows, feature("98", "EE", "No shape")]), "EE")
    points = [(f"p{i}", rng.uniform(3.9e6, 4.5e6), rng.uniform(2.9e6, 3.4e6)) for i in range(150)]
    points += [("far", -9e6, 1e7), ("on", *map(float, rings["07"][0])), ("nowhere", None, 3e6)]
    for limit in (0, 1 << 26):
        got = {r.cell_id: r for r in N.nearest_units(spark.createDataFrame(points, POINTS), units, max_broadcast_bytes=limit).collect()}
        assert len(got) == len(points) - 1
        for name, x, y in points[:-1]:
            near = {k: min(distance(x, y, a, b) for a, b in zip(r, r[1:])) for k, r in rings.items()}
            best = min(near.values())
            assert math.isclose(got[name].distance_m, best, abs_tol=1e-6)
            assert got[name].lau_id == min(k for k, d in near.items() if d <= best + N.SAME_METRES)
            assert got[name].lau_name == f"Unit {got[name].lau_id}"


def test_equally_near_units_and_no_units(spark):
    features = [feature(k, "EE", k, "Polygon", [rect(x, 0, x + 100, 100)]) for k, x in (("2", 0), ("10", 300))]
    points = spark.createDataFrame([("middle", 200.0, 50.0), ("left", 199.0, 50.0)], POINTS)
    units = accepted_units(features_df(spark, features), "EE")
    got = N.nearest_units(points, units).orderBy("cell_id").collect()
    assert [(r.lau_id, r.distance_m) for r in got] == [("2", 99.0), ("10", 100.0)]
    assert N.nearest_units(points, units.limit(0)).count() == 0
