"""The administrative unit nearest to a point, by a search down a pyramid of grid tiles.

Every boundary edge belongs to the tile of its midpoint, and a tile knows the box around its
edges. Tiles of one level are joined to larger ones above them, up to a few that cover
everything. Each point starts there and goes down level by level. It keeps only tiles whose
box may hold an edge as near as the farthest corner of the best box, so it meets a few tiles
of each level and, in the end, the edges of a few small tiles, however far away it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.operators.spatial import unit_parts
from cellcensus.session import DEFAULT_BROADCAST_BYTES, estimated_bytes, materialize

#: Side of the smallest tiles in metres, and how many of them side by side make one of the next level.
TILE_METRES, FAN = 2_000.0, 4
#: Units are equally near within this distance in metres.
SAME_METRES = 0.001


def boundary_edges(units: DataFrame, tile: float = TILE_METRES) -> DataFrame:
    """``lau_id, lau_name, x1, y1, x2, y2`` of every ring edge, and the tile of its midpoint."""
    rings = unit_parts(units).select("lau_id", "lau_name", F.explode("rings").alias("ring"))
    ends = F.transform(F.sequence(F.lit(1), F.size("ring") - 1), lambda i: F.struct(F.get("ring", i - 1).alias("a"), F.get("ring", i).alias("b")))
    edges = rings.where(F.size("ring") >= 2).select("lau_id", "lau_name", F.explode(ends).alias("edge"))
    edges = edges.select("lau_id", "lau_name", *(F.col(f"edge.{end}.{axis}").alias(f"{axis}{i}") for i, end in ((1, "a"), (2, "b")) for axis in "xy"))
    return edges.withColumns({f"tile_{axis}": F.floor((F.col(f"{axis}1") + F.col(f"{axis}2")) / (2 * tile)) for axis in "xy"})


def _tiles(edges: DataFrame, level: int) -> DataFrame:
    """The tiles of one level with the box around their edges, and the tile above each."""
    place = {f"tile_{axis}": F.floor(F.col(f"tile_{axis}") / FAN**level) for axis in "xy"}
    boxes = edges.withColumns(place).groupBy("tile_x", "tile_y").agg(
        *(F.min(F.least(f"{axis}1", f"{axis}2")).alias(f"{axis}min") for axis in "xy"),
        *(F.max(F.greatest(f"{axis}1", f"{axis}2")).alias(f"{axis}max") for axis in "xy"),
    )
    return boxes.withColumns({f"above_{axis}": F.floor(F.col(f"tile_{axis}") / FAN) for axis in "xy"})


def _length(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def _edge_distance() -> Column:
    """From the point (x, y) to the nearest point of the edge; an edge may be a single point."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    along = ((F.col("x") - F.col("x1")) * dx + (F.col("y") - F.col("y1")) * dy) / F.nullif(dx * dx + dy * dy, F.lit(0.0))
    along = F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), along)), F.lit(0.0))
    return _length(F.col("x1") + along * dx - F.col("x"), F.col("y1") + along * dy - F.col("y"))


def nearest_units(points: DataFrame, units: DataFrame, tile: float = TILE_METRES, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``cell_id, lau_id, lau_name, distance_m``: the unit whose boundary is nearest to each point.

    ``points`` has ``cell_id, x, y`` in the units' metres; points without a position have no row.
    Among units within a millimetre of the smallest distance, the smallest ``lau_id`` wins.
    Without any boundary the result is empty.
    """
    edges = materialize(boundary_edges(units, tile))
    # Tiles are fewer than edges, so one measure holds for all tables.
    small = estimated_bytes(edges, F.octet_length("lau_id") + F.octet_length("lau_name") + F.lit(96)) <= max_broadcast_bytes

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    span = edges.agg(*(F.coalesce(F.max(c) - F.min(c), F.lit(0)) for c in ("tile_x", "tile_y"))).first()
    levels = 0
    while FAN**levels <= max(span):
        levels += 1

    point = ["cell_id", "x", "y"]
    # At the top at most two tiles stand side by side, so all of them fit in a row.
    top = [(r.tile_x, r.tile_y) for r in _tiles(edges, levels).select("tile_x", "tile_y").collect()]
    start = F.array(*(F.struct(F.lit(x).alias("tile_x"), F.lit(y).alias("tile_y")) for x, y in top or [(0, 0)]))
    found = points.where("x is not null and y is not null").select(*point, F.explode(start).alias("tile")).select(*point, "tile.*")
    for level in reversed(range(levels)):
        above = found.withColumnsRenamed({"tile_x": "above_x", "tile_y": "above_y"})
        boxes = above.join(side(_tiles(edges, level)), ["above_x", "above_y"])
        low = _length(*(F.greatest(F.col(f"{a}min") - F.col(a), F.col(a) - F.col(f"{a}max"), F.lit(0.0)) for a in "xy"))
        high = _length(*(F.greatest(F.col(f"{a}max") - F.col(a), F.col(a) - F.col(f"{a}min")) for a in "xy"))
        near = boxes.groupBy(*point).agg(F.min(high).alias("best"), F.collect_list(F.struct(low.alias("low"), "tile_x", "tile_y")).alias("tiles"))
        near = near.select(*point, F.explode(F.filter("tiles", lambda t: t.low <= F.col("best") + 2 * SAME_METRES)).alias("tile"))
        found = near.select(*point, "tile.tile_x", "tile.tile_y")

    distances = found.join(side(edges), ["tile_x", "tile_y"]).groupBy(*point, "lau_id", "lau_name").agg(F.min(_edge_distance()).alias("distance"))
    nearest = distances.groupBy(*point).agg(F.min("distance").alias("distance_m"), F.collect_list(F.struct("lau_id", "lau_name", "distance")).alias("units"))
    unit = F.array_min(F.filter("units", lambda u: u.distance <= F.col("distance_m") + SAME_METRES))
    return nearest.withColumn("unit", unit).select("cell_id", "unit.lau_id", "unit.lau_name", "distance_m")
