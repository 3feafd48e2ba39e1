"""Cells in administrative units: projection and a distributed point-in-polygon join.

A cell is in a unit when its position, projected to EPSG:3035, lies strictly
inside one of the unit's parts: points on an edge or vertex, and points in a
hole, are outside; overlapping units both contain a point in the overlap.

The join never compares every cell with every unit:

1. Each part's bounding box is cut into square grid tiles; each cell falls in
   exactly one tile. An equi-join on the tile, then a strict box test, gives
   candidate (cell, part) pairs.
2. Each part's edges are cut into horizontal bands. A candidate meets only the
   edges of its part in the band of its own y, which are the only edges a
   horizontal ray from the point can cross or the point can lie on. Band
   height is set per part from its extent and edge count, so a band holds
   about ``edges_per_band`` edges however detailed the boundary: the edge
   table grows linearly with the vertices, and a dense cluster of cells meets
   a few dozen edges each, never a whole coastline.
3. Per candidate, the even-odd rule (Hormann and Agathos, 2001) counts ray
   crossings without division, and an on-edge test excludes the boundary.

Everything is built-in expressions over joins and aggregates, so no geometry
runs in Python and detailed boundaries never have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.functions.projection import make_point, to_3035
from cellcensus.session import DEFAULT_BROADCAST_BYTES

DEFAULT_TILE_METRES = 10_000.0
DEFAULT_EDGES_PER_BAND = 16
MIN_BAND_METRES = 1.0


def project_cells(cells: DataFrame) -> DataFrame:
    """``cell_id, x, y``: each cell's position in EPSG:3035 metres; null when invalid."""
    projected = to_3035(make_point(F.col("longitude"), F.col("latitude")))
    return cells.select("cell_id", projected["x"].alias("x"), projected["y"].alias("y"))


def unit_parts(units: DataFrame, edges_per_band: int = DEFAULT_EDGES_PER_BAND) -> DataFrame:
    """One row per unit part with its rings, bounding box and band height.

    Returns ``lau_id, lau_name, part_idx, rings, xmin, ymin, xmax, ymax, band_h``.
    """
    parts = units.where(F.col("geometry").isNotNull()).select(
        "lau_id", "lau_name", F.posexplode("geometry.parts").alias("part_idx", "rings")
    )
    xs = F.flatten(F.transform("rings", lambda r: F.transform(r, lambda v: v["x"])))
    ys = F.flatten(F.transform("rings", lambda r: F.transform(r, lambda v: v["y"])))
    n_edges = F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.greatest(F.size(r) - 1, F.lit(0)))
    boxed = parts.select(
        "lau_id",
        "lau_name",
        "part_idx",
        "rings",
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
        n_edges.alias("_edges"),
    ).where(F.col("xmin").isNotNull())
    band_h = F.greatest(
        F.lit(MIN_BAND_METRES),
        (F.col("ymax") - F.col("ymin")) * F.lit(float(edges_per_band)) / F.greatest(F.col("_edges"), F.lit(1)),
    )
    return boxed.withColumn("band_h", band_h).drop("_edges")


def part_tiles(parts: DataFrame, tile: float = DEFAULT_TILE_METRES) -> DataFrame:
    """Grid tiles covered by each part's bounding box, with the box."""
    t = F.lit(float(tile))
    return parts.select(
        "lau_id",
        "lau_name",
        "part_idx",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        "band_h",
        F.explode(F.sequence(F.floor(F.col("xmin") / t), F.floor(F.col("xmax") / t))).alias("tile_x"),
        F.sequence(F.floor(F.col("ymin") / t), F.floor(F.col("ymax") / t)).alias("_ty"),
    ).select("*", F.explode("_ty").alias("tile_y")).drop("_ty")


def part_edges(parts: DataFrame) -> DataFrame:
    """Every ring edge of every part, once per horizontal band of its part it spans.

    Returns ``lau_id, part_idx, band, x1, y1, x2, y2``.
    """
    rings = parts.select("lau_id", "part_idx", "band_h", F.explode("rings").alias("ring"))
    n = F.size("ring")
    edges = rings.where(n >= 2).select(
        "lau_id",
        "part_idx",
        "band_h",
        F.explode(
            F.arrays_zip(
                F.slice("ring", 1, n - 1).alias("a"),
                F.slice("ring", 2, n - 1).alias("b"),
            )
        ).alias("e"),
    ).select(
        "lau_id",
        "part_idx",
        "band_h",
        F.col("e.a.x").alias("x1"),
        F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"),
        F.col("e.b.y").alias("y2"),
    )
    h = F.col("band_h")
    return edges.select(
        "lau_id",
        "part_idx",
        "x1",
        "y1",
        "x2",
        "y2",
        F.explode(
            F.sequence(F.floor(F.least("y1", "y2") / h), F.floor(F.greatest("y1", "y2") / h))
        ).alias("band"),
    )


def _side_sizes(parts: DataFrame, tile: float) -> tuple[int, int]:
    """Exact row counts of the tile and edge tables, from the parts, without exploding them.

    Returned as byte bounds (rows times a fixed row width plus the name
    length), so each table is broadcast only when its size is known.
    """
    t = F.lit(float(tile))
    tiles = (F.floor(F.col("xmax") / t) - F.floor(F.col("xmin") / t) + 1) * (
        F.floor(F.col("ymax") / t) - F.floor(F.col("ymin") / t) + 1
    )
    h = F.col("band_h")

    def ring_bands(r):
        pairs = F.arrays_zip(F.slice(r, 1, F.size(r) - 1).alias("a"), F.slice(r, 2, F.size(r) - 1).alias("b"))
        return F.aggregate(
            pairs,
            F.lit(0).cast("long"),
            lambda acc, e: acc
            + F.floor(F.greatest(e["a"]["y"], e["b"]["y"]) / h)
            - F.floor(F.least(e["a"]["y"], e["b"]["y"]) / h)
            + 1,
        )

    bands = F.aggregate("rings", F.lit(0).cast("long"), lambda acc, r: acc + F.when(F.size(r) >= 2, ring_bands(r)).otherwise(0))
    row = parts.agg(
        F.coalesce(F.sum(tiles * (F.lit(96) + F.octet_length("lau_name"))), F.lit(0)).alias("tiles"),
        F.coalesce(F.sum(bands * F.lit(72)), F.lit(0)).alias("edges"),
    ).first()
    return int(row["tiles"]), int(row["edges"])


def _join_side(df: DataFrame, size: int, max_bytes: int) -> DataFrame:
    """Broadcast within the bound; beyond it, a sort-merge join that adaptive execution can split."""
    return F.broadcast(df) if size <= max_bytes else df.hint("merge")


def _crosses(px: Column, py: Column) -> Column:
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return ((y1 > py) != (y2 > py)) & ((c > 0) == (y2 > y1))


def _on_edge(px: Column, py: Column) -> Column:
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return (
        (c == 0)
        & (px >= F.least(x1, x2))
        & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2))
        & (py <= F.greatest(y1, y2))
    )


def points_in_units(
    points: DataFrame,
    units: DataFrame,
    tile: float = DEFAULT_TILE_METRES,
    edges_per_band: int = DEFAULT_EDGES_PER_BAND,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Pairs of points (``cell_id, x, y``) and units that strictly contain them.

    Returns distinct ``cell_id, lau_id, lau_name``. ``units`` needs
    ``lau_id, lau_name, geometry`` with a unique ``lau_id``. The tile and edge
    tables come from the boundaries; their exact sizes are computed from the
    parts first, and each is broadcast only within ``max_broadcast_bytes``.
    """
    parts = unit_parts(units, edges_per_band)
    tiles_bytes, edges_bytes = _side_sizes(parts, tile)
    tiles = _join_side(part_tiles(parts, tile), tiles_bytes, max_broadcast_bytes)
    edges = _join_side(part_edges(parts), edges_bytes, max_broadcast_bytes)
    t = F.lit(float(tile))
    located = points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "cell_id",
        "x",
        "y",
        F.floor(F.col("x") / t).alias("tile_x"),
        F.floor(F.col("y") / t).alias("tile_y"),
    )
    candidates = (
        located.join(tiles, ["tile_x", "tile_y"])
        .where(
            (F.col("x") > F.col("xmin"))
            & (F.col("x") < F.col("xmax"))
            & (F.col("y") > F.col("ymin"))
            & (F.col("y") < F.col("ymax"))
        )
        .select(
            "cell_id", "x", "y", "lau_id", "lau_name", "part_idx", F.floor(F.col("y") / F.col("band_h")).alias("band")
        )
    )
    px, py = F.col("x"), F.col("y")
    tested = (
        candidates.join(edges, ["lau_id", "part_idx", "band"])
        .groupBy("cell_id", "lau_id", "lau_name", "part_idx")
        .agg(
            F.count_if(_crosses(px, py)).alias("crossings"),
            F.max(_on_edge(px, py)).alias("on_edge"),
        )
    )
    inside = tested.where((F.col("crossings") % 2 == 1) & ~F.col("on_edge"))
    return inside.select("cell_id", "lau_id", "lau_name").distinct()


def cells_in_units(
    cells: DataFrame,
    units: DataFrame,
    tile: float = DEFAULT_TILE_METRES,
    edges_per_band: int = DEFAULT_EDGES_PER_BAND,
) -> DataFrame:
    """Each cell (``cell_id, latitude, longitude``) paired with every unit that strictly contains it."""
    return points_in_units(project_cells(cells), units, tile, edges_per_band)


def cells_outside_units(cells: DataFrame, units: DataFrame, **kw) -> DataFrame:
    """Cells contained by no unit, with their projected position (null when invalid)."""
    inside = cells_in_units(cells, units, **kw).select("cell_id").distinct()
    return project_cells(cells).join(inside, "cell_id", "left_anti")


def cells_in_several_units(cells: DataFrame, units: DataFrame, **kw) -> DataFrame:
    """Cells contained by two or more units: ``cell_id, unit_count, lau_ids`` (ids ascending).

    The id list per cell is bounded by how many units overlap at one point.
    """
    pairs = cells_in_units(cells, units, **kw)
    return (
        pairs.groupBy("cell_id")
        .agg(F.count(F.lit(1)).cast("int").alias("unit_count"), F.sort_array(F.collect_list("lau_id")).alias("lau_ids"))
        .where(F.col("unit_count") >= 2)
    )
