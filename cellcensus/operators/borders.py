"""Units that share a border, and how long it is.

Boundaries are cut into short pieces, and a piece only meets those of other units in the same
small tiles. So a long straight border costs as much as its length, and no unit is compared with
all others. Units need not have the same vertices along a border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.operators.nearest import SAME_METRES, boundary_edges

#: Longest piece of a boundary, and so half the side of a tile, in metres.
PIECE_METRES = 250.0


def boundary_pieces(units: DataFrame, piece: float = PIECE_METRES) -> DataFrame:
    """``lau_id, lau_name, x1, y1, x2, y2`` of every boundary edge, cut into equal pieces of at most ``piece``."""
    ends = ["x1", "y1", "x2", "y2"]
    edges = boundary_edges(units).select("lau_id", "lau_name", *ends, F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")).alias("length"))
    edges = edges.where("length > 0").withColumn("n", F.ceil(F.col("length") / piece))
    cut = edges.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("i"))

    def at(axis: str, step: Column) -> Column:
        return F.col(f"{axis}1") + (F.col(f"{axis}2") - F.col(f"{axis}1")) * (step / F.col("n"))

    steps = {"1": F.col("i") - 1, "2": F.col("i")}
    return cut.select("lau_id", "lau_name", *(at(end[0], steps[end[1]]).alias(end) for end in ends))


def unit_neighbours(units: DataFrame, piece: float = PIECE_METRES) -> DataFrame:
    """``lau_id, lau_name, neighbour_id, neighbour_name, border_m``: each unit with each one it borders on.

    Boundaries within a millimetre of each other are shared. Units that only touch in points, or
    whose boundaries only cross, are no neighbours.
    """
    pieces, side = boundary_pieces(units, piece), 2 * piece
    low = {f"low_{a}": F.least(f"{a}1", f"{a}2") - SAME_METRES for a in "xy"}
    high = {f"high_{a}": F.greatest(f"{a}1", f"{a}2") + SAME_METRES for a in "xy"}
    pieces = pieces.withColumns(low | high)
    for a in "xy":
        pieces = pieces.withColumn(f"tile_{a}", F.explode(F.sequence(F.floor(F.col(f"low_{a}") / side), F.floor(F.col(f"high_{a}") / side))))
    tile = ["tile_x", "tile_y"]
    other = pieces.select(*tile, *(F.col(c).alias(f"other_{c}") for c in pieces.columns if c not in tile))
    pairs = pieces.join(other, tile).where("lau_id < other_lau_id")
    for a in "xy":
        # Two pieces may meet in several tiles; the one where their boxes begin to overlap counts.
        start = F.greatest(f"low_{a}", f"other_low_{a}")
        pairs = pairs.where((start <= F.least(f"high_{a}", f"other_high_{a}")) & (F.floor(start / side) == F.col(f"tile_{a}")))

    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    length = F.hypot(dx, dy)
    for i in "12":
        # The other piece's ends, seen from this one: how far along, and how far aside.
        x, y = F.col(f"other_x{i}") - F.col("x1"), F.col(f"other_y{i}") - F.col("y1")
        pairs = pairs.withColumns({f"along{i}": (x * dx + y * dy) / length, f"aside{i}": (x * dy - y * dx) / length})
    pairs = pairs.withColumns({"from": F.greatest(F.lit(0.0), F.least("along1", "along2")), "to": F.least(length, F.greatest("along1", "along2"))})
    slope = (F.col("aside2") - F.col("aside1")) / F.nullif(F.col("along2") - F.col("along1"), F.lit(0.0))
    near = [F.abs(F.col("aside1") + (F.col(end) - F.col("along1")) * slope) <= SAME_METRES for end in ("from", "to")]
    shared = pairs.where((F.col("to") - F.col("from") > SAME_METRES) & near[0] & near[1])
    names = ["lau_id", "lau_name", "other_lau_id", "other_lau_name"]
    borders = shared.groupBy(*names).agg(F.sum(F.col("to") - F.col("from")).alias("border_m"))
    columns = ["lau_id", "lau_name", "neighbour_id", "neighbour_name", "border_m"]
    return borders.select(*names, "border_m").toDF(*columns).unionByName(borders.select(*names[2:], *names[:2], "border_m").toDF(*columns))
