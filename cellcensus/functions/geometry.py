"""Boundary geometry as nested arrays, built and inspected with built-in expressions.

A unit geometry is ``struct<srid:int, parts:array<array<array<struct<x,y>>>>>``:
parts, then rings (ring 0 is the shell, the rest are holes), then vertices.
GeoJSON coordinates arrive as JSON text; Polygon coordinates nest three deep and
MultiPolygon coordinates four, so the text is parsed with the schema that the
geometry type calls for. A Polygon becomes a one-part geometry, a third ordinate
is dropped, and rings keep their file order and direction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcensus.functions.projection import laea_3035, laea_3035_inverse
from cellcensus.schemas import UNIT_SRID

POLYGON_COORDS = "array<array<array<double>>>"
MULTIPOLYGON_COORDS = "array<array<array<array<double>>>>"
AREAL_TYPES = ("Polygon", "MultiPolygon")


def _ring_to_vertices(ring: Column) -> Column:
    return F.transform(ring, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y")))


def _polygon_to_rings(polygon: Column) -> Column:
    return F.transform(polygon, _ring_to_vertices)


def parse_parts(geometry_type: Column, coordinates: Column) -> Column:
    """Parts of a Polygon or MultiPolygon from its GeoJSON coordinate text; null otherwise.

    Null also when the text does not parse at the depth the type calls for, or
    when a vertex has fewer than two ordinates.
    """
    polygon = F.from_json(coordinates, POLYGON_COORDS)
    multi = F.from_json(coordinates, MULTIPOLYGON_COORDS)
    parts = (
        F.when(geometry_type == "Polygon", F.array(_polygon_to_rings(polygon)))
        .when(geometry_type == "MultiPolygon", F.transform(multi, _polygon_to_rings))
    )
    complete = F.forall(
        parts,
        lambda part: F.forall(
            part, lambda ring: F.forall(ring, lambda v: v["x"].isNotNull() & v["y"].isNotNull())
        ),
    )
    return F.when(parts.isNotNull() & complete & polygon_parse_ok(geometry_type, polygon, multi), parts)


def polygon_parse_ok(geometry_type: Column, polygon: Column, multi: Column) -> Column:
    """The coordinate text parsed at the depth of its declared type."""
    return F.when(geometry_type == "Polygon", polygon.isNotNull()).when(
        geometry_type == "MultiPolygon", multi.isNotNull()
    ).otherwise(F.lit(False))


def make_geometry(parts: Column, srid: int = UNIT_SRID) -> Column:
    """Geometry struct for parts, null when the parts are null."""
    return F.when(parts.isNotNull(), F.struct(F.lit(srid).alias("srid"), parts.alias("parts")))


def rings_closed(parts: Column) -> Column:
    """True when every ring ends on its first vertex."""
    return F.forall(
        parts,
        lambda part: F.forall(
            part,
            lambda ring: (F.size(ring) > 0)
            & (F.get(ring, 0)["x"] == F.element_at(ring, -1)["x"])
            & (F.get(ring, 0)["y"] == F.element_at(ring, -1)["y"]),
        ),
    )


def part_count(parts: Column) -> Column:
    return F.array_size(parts)


def ring_count(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda acc, part: acc + F.size(part))


def vertex_count(parts: Column) -> Column:
    return F.aggregate(
        parts,
        F.lit(0),
        lambda acc, part: acc + F.aggregate(part, F.lit(0), lambda a2, ring: a2 + F.size(ring)),
    )


def map_vertices(parts: Column, fn) -> Column:
    """Apply ``fn(x, y) -> (x2, y2)`` to every vertex; parts with any null result become null."""
    mapped = F.transform(
        parts,
        lambda part: F.transform(
            part,
            lambda ring: F.transform(
                ring, lambda v: F.struct(*[c.alias(n) for c, n in zip(fn(v["x"], v["y"]), ("x", "y"))])
            ),
        ),
    )
    complete = F.forall(
        mapped,
        lambda part: F.forall(part, lambda ring: F.forall(ring, lambda v: v["x"].isNotNull() & v["y"].isNotNull())),
    )
    return F.when(complete, mapped)


def project_parts_to_3035(parts: Column) -> Column:
    """Project parts whose vertices are WGS84 longitude (x) and latitude (y) to EPSG:3035."""
    return map_vertices(parts, lambda lon, lat: laea_3035(lat, lon))


def unproject_parts_to_wgs84(parts: Column) -> Column:
    """EPSG:3035 parts as WGS84 longitude (x) and latitude (y)."""
    def to_lon_lat(x, y):
        lat, lon = laea_3035_inverse(x, y)
        return lon, lat

    return map_vertices(parts, to_lon_lat)
