"""Aggregates over event tables: hourly counts, mobility and users per unit.

Every count is a grouped aggregate, so Spark combines partial results on the
map side before shuffling. Exact distinct counts use Spark's two-level plan,
which first deduplicates on (group, value) and then counts per group, so a
subscriber who holds a large share of all rows adds at most one row per group
and task to the shuffle. Distinct counts cannot be summed across hours, days
or units, so none is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.functions.timeparse import hour_of
from cellcensus.session import DEFAULT_BROADCAST_BYTES, broadcast_if_small, estimated_bytes, materialize

# Registers of a distinct-count sketch, as a power of two: about 1% error for
# large groups, and next to none for small ones, at up to 16 KB a group and task.
SKETCH_BITS = 14


def approx_distinct(value: str) -> Column:
    """Estimated distinct values of a group from one mergeable sketch, combined map-side."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))


def events_per_hour(events: DataFrame) -> DataFrame:
    """``hour, event_count``: events per calendar hour; repeated sightings count."""
    return events.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def users_per_hour(events: DataFrame) -> DataFrame:
    """``hour, user_count``: exact distinct users per calendar hour (ids compared as bytes)."""
    return events.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count_distinct("user_id").alias("user_count")
    )


def approx_users_per_hour(events: DataFrame) -> DataFrame:
    """``hour, user_count`` estimated within 5%, from one sketch per hour."""
    return events.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(approx_distinct("user_id").alias("user_count"))


def locations_per_user(events: DataFrame) -> DataFrame:
    """``date, user_id, location_count``: distinct cells per user and event date.

    Cells missing from the plan count too.
    """
    return events.groupBy("date", "user_id").agg(F.count_distinct("cell_id").alias("location_count"))


def location_count_histogram(locations: DataFrame) -> DataFrame:
    """``location_count, user_count``: user-days per number of distinct cells that day.

    The count is of (date, user) rows, not of distinct users.
    """
    return locations.groupBy("location_count").agg(F.count(F.lit(1)).alias("user_count"))


def events_with_cells(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Every event whose cell is in the plan, with the cell's position; plan dates ignored."""
    positions = broadcast_if_small(cells.select("cell_id", "latitude", "longitude"), F.octet_length("cell_id") + F.lit(32))
    return events.join(positions, "cell_id", "inner").select(
        "id", "user_id", "cell_id", "timestamp", "date", "latitude", "longitude"
    )


def events_at_unknown_cells(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Per event date: all events, events at cells missing from the plan, and distinct such cells."""
    known = cells.select("cell_id").distinct().withColumn("_known", F.lit(True))
    known = broadcast_if_small(known, F.octet_length("cell_id") + F.lit(16))
    flagged = events.select("date", "cell_id").join(known, "cell_id", "left")
    unknown = F.col("_known").isNull()
    return flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(unknown).alias("unknown_count"),
        F.count_distinct(F.when(unknown, F.col("cell_id"))).alias("unknown_cell_count"),
    )


def _lookup_width():
    return (
        F.octet_length("cell_id")
        + F.coalesce(F.octet_length("lau_id"), F.lit(0))
        + F.coalesce(F.octet_length("lau_name"), F.lit(0))
        + F.lit(32)
    )


def _lookup_sides(cell_units: DataFrame, max_broadcast_bytes: int) -> tuple[DataFrame, DataFrame, bool]:
    """The materialized cell-to-unit lookup and unit names, marked for broadcast when small.

    One measurement covers both: the names are a projection of the lookup, so
    they are never larger.
    """
    lookup = materialize(cell_units.select("cell_id", "lau_id", "lau_name"))
    small = estimated_bytes(lookup, _lookup_width()) <= max_broadcast_bytes
    cells = lookup.select("cell_id", "lau_id")
    names = lookup.select("lau_id", "lau_name").distinct()
    if small:
        return F.broadcast(cells), F.broadcast(names), True
    return cells, names, False


GRAINS = ("date", "hour")


def _located(events: DataFrame, cells: DataFrame, small: bool, grain: str = "date") -> DataFrame:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    when = F.col("date") if grain == "date" else hour_of(F.col("timestamp")).alias("hour")
    slim = events.select("cell_id", when, "user_id")
    if not small:
        slim = slim.distinct()
    return slim.join(cells, "cell_id").select("lau_id", grain, "user_id")


def unit_user_counts(
    events: DataFrame,
    cell_units: DataFrame,
    approx: bool = False,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    grain: str = "date",
) -> DataFrame:
    """``lau_id, lau_name, date, unique_user_count``: distinct users per unit and event date.

    A user counts once in each unit visited. Shuffles carry only the unit id;
    names are attached to the small result from the lookup's distinct units.
    The cell-to-unit lookup is materialized once and measured: within the
    bound it is broadcast and the events are not shuffled for the join. Beyond
    it, events are first reduced to distinct (cell, date, user) rows, which
    bounds what a busy cell contributes to the shuffled join.
    With ``approx`` the counts are estimated within 5% from sketches.
    With ``grain="hour"`` the time column is the calendar ``hour`` instead.
    """
    cells, names, small = _lookup_sides(cell_units, max_broadcast_bytes)
    located = _located(events, cells, small, grain)
    users = approx_distinct("user_id") if approx else F.count_distinct("user_id")
    counts = located.groupBy("lau_id", grain).agg(users.alias("unique_user_count"))
    return counts.join(names, "lau_id").select("lau_id", "lau_name", grain, "unique_user_count")


def unit_daily_flows(events: DataFrame, cell_units: DataFrame) -> DataFrame:
    """``date, from_lau_id, to_lau_id, user_count``: distinct users who moved between units each day.

    A user moves from A to B when they are in A but not B at one time, and in B but not A at
    their next time of that date; times outside all units are skipped. Times are put in order
    within each hour, and hours within the day, so a subscriber with very many events is spread
    over many tasks.
    """
    cells, _, _ = _lookup_sides(cell_units, DEFAULT_BROADCAST_BYTES)
    seen = events.select("date", "user_id", "timestamp", "cell_id").join(cells, "cell_id")
    seen = seen.groupBy("date", "user_id", hour_of(F.col("timestamp")).alias("hour"), "timestamp").agg(F.collect_set("lau_id").alias("units"))
    in_hour = Window.partitionBy("date", "user_id", "hour").orderBy("timestamp")
    in_day = Window.partitionBy("date", "user_id").orderBy("hour")
    ends = seen.groupBy("date", "user_id", "hour").agg(
        F.min_by("units", "timestamp").alias("first"), F.max_by("units", "timestamp").alias("last")
    )
    steps = seen.select("date", "user_id", "units", F.lead("units").over(in_hour).alias("next")).unionByName(
        ends.select("date", "user_id", F.col("last").alias("units"), F.lead("first").over(in_day).alias("next"))
    )
    moves = steps.select("date", "user_id", F.explode(F.array_except("units", "next")).alias("from_lau_id"), "units", "next").select(
        "date", "user_id", "from_lau_id", F.explode(F.array_except("next", "units")).alias("to_lau_id")
    )
    return moves.groupBy("date", "from_lau_id", "to_lau_id").agg(F.count_distinct("user_id").alias("user_count"))


def home_units(events: DataFrame, cell_units: DataFrame) -> DataFrame:
    """``user_id, lau_id``: the unit where each user is seen most.

    A user's home is the unit with most distinct event dates, then most distinct calendar
    hours, then the smallest id. Users seen in no unit have no row.
    """
    cells, _, _ = _lookup_sides(cell_units, DEFAULT_BROADCAST_BYTES)
    seen = events.select("user_id", "date", hour_of(F.col("timestamp")).alias("hour"), "cell_id").join(cells, "cell_id")
    stays = seen.groupBy("user_id", "lau_id").agg(F.count_distinct("date").alias("days"), F.count_distinct("hour").alias("hours"))
    homes = stays.groupBy("user_id").agg(F.min(F.struct(-F.col("days"), -F.col("hours"), "lau_id")).alias("home"))
    return homes.select("user_id", "home.lau_id")


def users_by_home_unit(events: DataFrame, cell_units: DataFrame) -> DataFrame:
    """``lau_id, home_user_count``: users by their home unit. Units that are nobody's home have no row."""
    return home_units(events, cell_units).groupBy("lau_id").agg(F.count(F.lit(1)).alias("home_user_count"))


def cells_per_unit(units: DataFrame, cell_units: DataFrame) -> DataFrame:
    """``lau_id, lau_name, cell_count``: cells strictly inside each unit, zero for none."""
    counts = cell_units.groupBy("lau_id").agg(F.count(F.lit(1)).alias("cell_count"))
    return units.select("lau_id", "lau_name").join(counts, "lau_id", "left").select(
        "lau_id", "lau_name", F.coalesce(F.col("cell_count"), F.lit(0)).cast("long").alias("cell_count")
    )


def unit_map(units: DataFrame, counts_on_date: DataFrame) -> DataFrame:
    """Every unit with its geometry and count, zero where nobody was seen.

    ``lau_name`` comes from the unit table; the count is a ``long``.
    """
    c = counts_on_date.select("lau_id", "unique_user_count")
    return units.select("lau_id", "lau_name", "geometry").join(c, "lau_id", "left").select(
        "lau_id",
        "lau_name",
        "geometry",
        F.coalesce(F.col("unique_user_count"), F.lit(0)).cast("long").alias("unique_user_count"),
    )


def unit_map_all_days(units: DataFrame, counts: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Every unit on every given date with its distinct-user count, zero where nobody was seen.

    ``dates`` is the list of event dates (one entry per calendar day, so it is
    small at any data size); it is expanded on the unit table, whose row count
    times the number of dates is the size of the result.
    """
    days = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    grid = units.select("lau_id", "lau_name", F.explode(days).alias("date"))
    c = counts.select("lau_id", "date", "unique_user_count")
    return grid.join(c, ["lau_id", "date"], "left").select(
        "lau_id",
        "lau_name",
        "date",
        F.coalesce(F.col("unique_user_count"), F.lit(0)).cast("long").alias("unique_user_count"),
    )


def event_dates(events: DataFrame) -> list[dt.date]:
    """Distinct event dates, oldest first (one value per calendar day)."""
    return [r["date"] for r in events.select("date").distinct().orderBy("date").collect() if r["date"] is not None]
