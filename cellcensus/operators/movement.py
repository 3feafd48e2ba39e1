"""Stays, origins and travel of users, from the order of their sightings.

A user's sightings are put in order within each hour first, and hours among each other
after that. So a subscriber with very many events, such as a test probe, is spread over
many tasks, and only one row for each of the user's hours comes together in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.functions.timeparse import hour_of
from cellcensus.session import broadcast_if_small

EARTH_RADIUS_KM = 6371.0088
#: A move over more than the reach of two antennas and this speed is impossible.
REACH_KM, SPEED_KMH = 70.0, 1000.0


def with_next(seen: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each row of one key's times with ``next_<value>`` and ``next_time``, those of its next time.

    ``seen`` has ``hour``, ``timestamp`` and ``value``, one row for each key and time. Last
    times have no row.
    """
    here, later = F.struct("timestamp", value), [*keys, "hour"]
    ends = seen.groupBy(*later).agg(F.min_by(here, "timestamp").alias("first"), F.max_by(here, "timestamp").alias("last"))
    inside = seen.select(*keys, here.alias("here"), F.lead(here).over(Window.partitionBy(*later).orderBy("timestamp")).alias("next"))
    across = ends.select(*keys, F.col("last").alias("here"), F.lead("first").over(Window.partitionBy(*keys).orderBy("hour")).alias("next"))
    steps = inside.unionByName(across).where(F.col("next").isNotNull())
    return steps.select(*keys, "here.*", F.col("next.timestamp").alias("next_time"), F.col(f"next.{value}").alias(f"next_{value}"))


def numbered(seen: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number each key's rows from 1 in the order of ``timestamp``, which is unique for a key."""
    part = [*keys, "hour"]
    before = seen.groupBy(*part).count().withColumn("before", F.sum("count").over(Window.partitionBy(*keys).orderBy("hour")) - F.col("count"))
    placed = seen.withColumn("place", F.row_number().over(Window.partitionBy(*part).orderBy("timestamp")))
    return placed.join(before.drop("count"), part).withColumn(name, F.col("before") + F.col("place")).drop("before", "place")


def stay_episodes(events: DataFrame, cell_units: DataFrame) -> DataFrame:
    """``user_id, lau_id, start_time, end_time, sighting_count``: unbroken runs of a user's times in one unit.

    Only a time at which the user is elsewhere ends a stay. Events outside all units are skipped.
    """
    lookup = broadcast_if_small(cell_units.select("cell_id", "lau_id"), F.octet_length("cell_id") + F.lit(48))
    seen = events.join(lookup, "cell_id").groupBy("user_id", hour_of(F.col("timestamp")).alias("hour"), "timestamp").agg(F.collect_set("lau_id").alias("units"))
    # Inside a stay, the user's times and the times in the unit count up together.
    times = numbered(seen, ["user_id"], "time_number").select("user_id", "hour", "timestamp", "time_number", F.explode("units").alias("lau_id"))
    times = numbered(times, ["user_id", "lau_id"], "unit_number").withColumn("stay", F.col("time_number") - F.col("unit_number"))
    stays = times.groupBy("user_id", "lau_id", "stay").agg(F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"), F.count("*").alias("sighting_count"))
    return stays.drop("stay")


def cell_handover_anomalies(events: DataFrame, cells: DataFrame, reach_km: float = REACH_KM, speed_kmh: float = SPEED_KMH) -> DataFrame:
    """``cell_id, move_count, impossible_count``: moves from or to each cell, and those too fast for any traveller.

    Each cell at one time of a user and each other cell at the next make a move. Cells without a
    valid position are skipped, and so are events at unknown cells.
    """
    placed = cells.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select("cell_id", "latitude", "longitude")
    placed = broadcast_if_small(placed, F.octet_length("cell_id") + F.lit(48))
    seen = events.select("user_id", "timestamp", "cell_id").join(placed, "cell_id")
    seen = seen.groupBy("user_id", hour_of(F.col("timestamp")).alias("hour"), "timestamp").agg(F.collect_set(F.struct("cell_id", "latitude", "longitude")).alias("cells"))
    steps = with_next(seen, ["user_id"], "cells")
    moves = steps.select("timestamp", "next_time", "next_cells", F.explode("cells").alias("a")).select("timestamp", "next_time", "a", F.explode("next_cells").alias("b"))
    lat1, lat2 = F.radians("a.latitude"), F.radians("b.latitude")
    half = F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin((F.radians("b.longitude") - F.radians("a.longitude")) / 2) ** 2
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    hours = F.expr("timestampdiff(MICROSECOND, timestamp, next_time)") / 3.6e9
    moves = moves.where("a.cell_id != b.cell_id").withColumn("impossible", distance > reach_km + speed_kmh * hours)
    ends = moves.select("impossible", F.explode(F.array("a.cell_id", "b.cell_id")).alias("cell_id"))
    return ends.groupBy("cell_id").agg(F.count("*").alias("move_count"), F.count_if("impossible").alias("impossible_count"))


def unit_visitor_origins(events: DataFrame, cell_units: DataFrame, homes: DataFrame) -> DataFrame:
    """``date, lau_id, home_lau_id, user_count``: users in each unit and day by the unit they live in.

    ``homes`` has one ``lau_id`` for each ``user_id``. Residents are the rows with two equal ids.
    """
    lookup = broadcast_if_small(cell_units.select("cell_id", "lau_id"), F.octet_length("cell_id") + F.lit(48))
    seen = events.select("date", "user_id", "cell_id").join(lookup, "cell_id").select("date", "lau_id", "user_id").distinct()
    found = seen.join(homes.select("user_id", F.col("lau_id").alias("home_lau_id")), "user_id")
    return found.groupBy("date", "lau_id", "home_lau_id").agg(F.count("*").alias("user_count"))


def events_at_daily_positions(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each event with the position that its cell had on the event's date.

    ``history`` has the periods of each position, both ends included and null for no limit. A
    cell's periods travel as one row, so an event is never multiplied by them. Events dated
    before the cell's first position, or at cells without any, have no row.
    """
    period = F.struct("valid_from", "valid_to", "latitude", "longitude")
    periods = history.groupBy("cell_id").agg(F.collect_list(period).alias("periods"))
    periods = broadcast_if_small(periods, F.octet_length("cell_id") + F.size("periods") * 48 + F.lit(32))

    def holds(p):
        return F.coalesce(p.valid_from <= F.col("date"), F.lit(True)) & F.coalesce(p.valid_to >= F.col("date"), F.lit(True))

    placed = events.join(periods, "cell_id").withColumn("at", F.get(F.filter("periods", holds), F.lit(0)))
    return placed.where(F.col("at").isNotNull()).select("user_id", "cell_id", "timestamp", "date", "at.latitude", "at.longitude")


def unit_user_revisions(events: DataFrame, cell_units: DataFrame) -> DataFrame:
    """``delivery_day, lau_id, lau_name, date, old_count, new_count``: unit-day user counts that each load changed.

    Both inputs name the ``load_day`` of each row, null for rows from before all loads. A user
    counts in a unit and date from the first day on which both an event there and its cell were
    loaded. So one pass finds what every load added, and a running sum gives the counts.
    """
    lookup = broadcast_if_small(cell_units.select("cell_id", "lau_id", F.col("load_day").alias("cell_day")), F.octet_length("cell_id") + F.lit(64))
    names = cell_units.select("lau_id", "lau_name").distinct()
    seen = events.select("cell_id", "user_id", "date", "load_day").join(lookup, "cell_id")
    since = F.coalesce(F.greatest("load_day", "cell_day"), F.lit("0001-01-01").cast("date"))
    first = seen.groupBy("lau_id", "date", "user_id").agg(F.min(since).alias("delivery_day"))
    added = first.groupBy("lau_id", "date", "delivery_day").agg(F.count("*").alias("added"))
    so_far = F.sum("added").over(Window.partitionBy("lau_id", "date").orderBy("delivery_day"))
    counts = added.withColumn("new_count", so_far).where(F.col("delivery_day") > F.lit("0001-01-01").cast("date"))
    return counts.join(names, "lau_id").select("delivery_day", "lau_id", "lau_name", "date", (F.col("new_count") - F.col("added")).alias("old_count"), "new_count")


def within_hours(newest: str | None, hours: int) -> Column:
    """Whether ``last_time`` is less than ``hours`` before ``newest``."""
    return F.col("last_time") > F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(hours)} HOURS")


def unit_moves(seen: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``user_id, lau_id, last_time, change``: 1 for each unit that a user came into, -1 for each they left.

    ``seen`` has new times of users in units and ``before`` the earlier arrivals of these users.
    A user is in the unit of their latest time, or in all units with that time. So older times
    move nobody, and the sum of all changes of a unit is the number of users in it.
    """
    times = seen.select("user_id", "lau_id", "last_time", F.lit(None).cast("timestamp_ntz").alias("old"))
    if before is not None:
        times = times.unionByName(before.select("user_id", "lau_id", "last_time", F.col("last_time").alias("old")))
    user = Window.partitionBy("user_id")
    times = times.groupBy("user_id", "lau_id").agg(F.max("last_time").alias("last_time"), F.max("old").alias("old"))
    times = times.select("*", F.max("last_time").over(user).alias("latest"), F.max("old").over(user).alias("latest_old"))
    came = F.when(F.col("last_time") == F.col("latest"), F.struct("last_time", F.lit(1).alias("change")))
    left = F.when(F.col("old") == F.col("latest_old"), F.struct(F.col("old").alias("last_time"), F.lit(-1).alias("change")))
    moved = times.where(F.col("old").isNull() | (F.col("old") != F.col("latest")))
    return moved.select("user_id", "lau_id", F.inline(F.array_compact(F.array(came, left))))


def unit_occupancy(last_seen: DataFrame, units: DataFrame, hours: int = 24, newest: str | None = None) -> DataFrame:
    """``lau_id, lau_name, user_count``: users now in each unit, zero for none.

    ``last_seen`` has each user's latest ``last_time`` in each ``lau_id``, null for outside all
    units, or the rows of ``unit_moves``, which need no shuffle of users. A user is in the unit
    they were last seen in, or in all of them if several units have that same time. Users last
    seen ``hours`` or more before the newest time of all, or before ``newest``, are nowhere.
    """
    if newest is None:
        newest = last_seen.agg(F.max("last_time").cast("string")).first()[0]
    # Older times can't be a user's place now, so they go before the shuffle.
    recent = last_seen.where(F.col("lau_id").isNotNull() & within_hours(newest, hours))
    moves = recent if "change" in recent.columns else unit_moves(recent)
    counts = moves.groupBy("lau_id").agg(F.sum("change").alias("user_count"))
    return units.select("lau_id", "lau_name").join(counts, "lau_id", "left").select("lau_id", "lau_name", F.coalesce("user_count", F.lit(0)).cast("long").alias("user_count"))
