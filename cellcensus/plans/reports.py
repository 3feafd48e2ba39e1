"""Reports over a warehouse folder, each a function of ``(spark, base_dir)``.

Each report reads the tables it needs from the warehouse folder (see
``cellcensus.catalog``), builds one lazy plan and returns a DataFrame. Reports
on stored tables also take a ``Store`` in place of the folder, and then read what its
loads wrote. Reports with a parameter take it as a keyword; by default a delivery-day report uses
the earliest delivery day (the next day to load after the stored tables), and
a date report uses the latest stored event date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.catalog import Warehouse
from cellcensus.functions.timeparse import date_param
from cellcensus.operators import analytics as A
from cellcensus.operators import borders
from cellcensus.operators import checks as C
from cellcensus.operators import delivery_quality as Q
from cellcensus.operators import disclosure
from cellcensus.operators import movement as M
from cellcensus.operators import nearest as N
from cellcensus.operators import regions
from cellcensus.operators import spatial as S
from cellcensus.operators.prepare import (
    country_features,
    default_cell_date,
    default_event_timestamp,
    normalize_cells,
    normalize_events,
)
from cellcensus.functions import geometry as G
from cellcensus.schemas import DEFAULT_COUNTRY, RAW_CELLS, RAW_EVENTS
from cellcensus.session import materialize
from cellcensus.sinks.store import Store
from cellcensus.sources.deliveries import delivery_day_column, delivery_days, on_day, scan_day

# ---------------------------------------------------------------- parameters


def first_delivery_day(spark: SparkSession, base_dir: str) -> dt.date:
    """The earliest delivery day of the raw events."""
    days = delivery_days(Warehouse(base_dir).raw_events(spark).select("year", "month", "day"))
    if not days:
        raise ValueError("no delivery days in the raw events")
    return days[0]


def latest_event_date(spark: SparkSession, base_dir: str) -> dt.date:
    """The latest event date of the stored events."""
    row = Warehouse(base_dir).stored_events(spark).agg(F.max("date").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no stored events")
    return row["d"]


# ---------------------------------------------------------------- shared inputs


def stored_units(spark: SparkSession, base_dir: str, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """The accepted units of the boundary features, checked once and materialized.

    The unit table feeds both sides of the spatial join and the unit maps, so
    its parsing and key checks run once per report instead of once per use.
    """
    tables = Warehouse(base_dir)
    if tables.store:
        return tables.store.units(spark).where(F.col("country_code") == country_code)
    return materialize(C.accepted_units(tables.lau_features(spark), country_code))


def stored_cell_units(
    spark: SparkSession, base_dir: str, units: DataFrame | None = None
) -> DataFrame:
    """The cell-to-unit lookup for the stored plan and the accepted units.

    A store keeps it, so only cells that no load has looked up yet are placed here.
    """
    w = Warehouse(base_dir)
    if w.store:
        known, missing = located_cells(spark, w.store)
        if missing.isEmpty():
            return known
        return known.unionByName(S.cells_in_units(missing, w.store.units(spark) if units is None else units))
    return S.cells_in_units(w.stored_cells(spark), units if units is not None else stored_units(spark, base_dir))


def located_cells(spark: SparkSession, store: Store) -> tuple[DataFrame, DataFrame]:
    """The units around a store's cells as its loads found them, and the cells not looked up yet.

    A cell counts as looked up at its present position only, so a reloaded plan day is placed anew.
    """
    cells = store.cells(spark).select("cell_id", "latitude", "longitude")
    located = store.located_cells(spark).distinct().withColumnsRenamed({c: f"_{c}" for c in cells.columns})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cells.columns))
    known = cells.join(located, same).where(F.col("lau_id").isNotNull()).select("cell_id", "lau_id", "lau_name")
    return known, cells.join(located, same, "left_anti")


def accepted_raw_events(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every accepted raw event of the delivery window."""
    return C.accepted_events(Warehouse(base_dir).raw_events(spark), keep)


# ---------------------------------------------------------------- stored-event reports


def events_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored events per calendar hour, in time order."""
    return A.events_per_hour(Warehouse(base_dir).stored_events(spark)).orderBy("hour")


def users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per calendar hour of the stored events, in time order."""
    return A.users_per_hour(Warehouse(base_dir).stored_events(spark)).orderBy("hour")


def approx_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per hour (within 5%) for dashboards over large event tables."""
    return A.approx_users_per_hour(Warehouse(base_dir).stored_events(spark)).orderBy("hour")


def locations_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cells per user and day, most mobile first within each day."""
    return A.locations_per_user(Warehouse(base_dir).stored_events(spark)).orderBy(
        "date", F.desc("location_count"), "user_id"
    )


def location_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-days per number of distinct cells visited that day."""
    locations = A.locations_per_user(Warehouse(base_dir).stored_events(spark))
    return A.location_count_histogram(locations).orderBy("location_count")


def unique_users_per_admin_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per unit and event date, by unit then date."""
    events = Warehouse(base_dir).stored_events(spark)
    return A.unit_user_counts(events, stored_cell_units(spark, base_dir)).orderBy("lau_id", "date")


def approx_unique_users_per_admin_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per unit and event date (within 5%)."""
    events = Warehouse(base_dir).stored_events(spark)
    return A.unit_user_counts(events, stored_cell_units(spark, base_dir), approx=True).orderBy("lau_id", "date")


def events_with_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored events at cells in the stored plan, with the cell position."""
    w = Warehouse(base_dir)
    return A.events_with_cells(w.stored_events(spark), w.stored_cells(spark))


def events_at_unknown_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event date, the stored events whose cell the stored plan lacks."""
    w = Warehouse(base_dir)
    return A.events_at_unknown_cells(w.stored_events(spark), w.stored_cells(spark)).orderBy("date")


def stored_table_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the stored tables' keys and limits."""
    w = Warehouse(base_dir)
    return C.stored_table_checks(w.stored_events(spark), w.stored_cells(spark))


# ---------------------------------------------------------------- published views


def publish_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the four result views for further SQL and return their names."""
    w = Warehouse(base_dir)
    events = w.stored_events(spark)
    views = {
        "events_per_hour": A.events_per_hour(events),
        "users_per_hour": A.users_per_hour(events),
        "locations_per_user": A.locations_per_user(events),
        "unique_users_per_admin_unit": A.unit_user_counts(events, stored_cell_units(spark, base_dir)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


UNIT_USERS_ON_DATE_SQL = (
    "SELECT lau_id, lau_name, unique_user_count FROM unique_users_per_admin_unit "
    "WHERE date = :day ORDER BY lau_id"
)


def unit_users_on_date(spark: SparkSession, base_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """One date's distinct users per unit, asked through the published view.

    The date is bound as a parameter (a ``date`` or ISO text; other text raises
    ``ValueError``), and the filter on the view's grouping key reaches the
    event scan, so only that date's events are read.
    """
    d = latest_event_date(spark, base_dir) if day is None else date_param(day)
    publish_views(spark, base_dir)
    return spark.sql(UNIT_USERS_ON_DATE_SQL, args={"day": d})


def unit_map_dataset(spark: SparkSession, base_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Every unit with its boundary and one date's distinct users, zero where nobody was seen."""
    d = latest_event_date(spark, base_dir) if day is None else date_param(day)
    w = Warehouse(base_dir)
    units = stored_units(spark, base_dir)
    events = w.stored_events(spark).where(F.col("date") == F.lit(d))
    counts = A.unit_user_counts(events, stored_cell_units(spark, base_dir, units))
    return A.unit_map(units, counts)


def unit_map_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled distinct users for every unit and every date with stored events."""
    events = Warehouse(base_dir).stored_events(spark)
    units = stored_units(spark, base_dir)
    counts = A.unit_user_counts(events, stored_cell_units(spark, base_dir, units))
    return A.unit_map_all_days(units, counts, A.event_dates(events))


# ---------------------------------------------------------------- cells and units


def project_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cell positions in EPSG:3035 metres."""
    return S.project_cells(Warehouse(base_dir).stored_cells(spark))


def cells_in_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored cell with every accepted unit that strictly contains it."""
    return stored_cell_units(spark, base_dir)


def cells_outside_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cells that lie in no accepted unit, with their projected position."""
    return S.cells_outside_units(Warehouse(base_dir).stored_cells(spark), stored_units(spark, base_dir))


def nearest_unit_of_outside_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest unit of each stored cell that lies in none, such as one just off the coast."""
    units = stored_units(spark, base_dir)
    outside = S.cells_outside_units(Warehouse(base_dir).stored_cells(spark), units)
    return N.nearest_units(outside, units)


def cells_in_several_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cells that two or more accepted units contain."""
    return S.cells_in_several_units(Warehouse(base_dir).stored_cells(spark), stored_units(spark, base_dir))


def scan_boundary_features(spark: SparkSession, base_dir: str, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row per feature of the country with identifiers and a geometry summary."""
    flat = country_features(Warehouse(base_dir).lau_features(spark), country_code)
    parts = G.parse_parts(F.col("geometry_type"), F.col("coordinates"))
    return flat.select(
        F.col("LAU_ID").alias("lau_id"),
        F.col("CNTR_CODE").alias("country_code"),
        F.col("LAU_NAME").alias("lau_name"),
        "geometry_type",
        parts.alias("_parts"),
    ).select(
        "lau_id",
        "country_code",
        "lau_name",
        "geometry_type",
        G.part_count(F.col("_parts")).cast("int").alias("part_count"),
        G.ring_count(F.col("_parts")).cast("int").alias("ring_count"),
        G.vertex_count(F.col("_parts")).cast("int").alias("vertex_count"),
    )


def validate_units(spark: SparkSession, base_dir: str, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """The country's features with rejection reasons."""
    return C.validate_units(Warehouse(base_dir).lau_features(spark), country_code).select(
        "lau_id", "lau_name", "geometry_type", "reasons"
    )


# ---------------------------------------------------------------- raw deliveries


def scan_day_partition(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """The raw events delivered on one day, all columns unchanged."""
    d = first_delivery_day(spark, base_dir) if day is None else day
    return scan_day(spark, Warehouse(base_dir).path("raw_events"), d, RAW_EVENTS)


def normalize_events_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw event row with its time parsed and its UTC date."""
    return normalize_events(Warehouse(base_dir).raw_events(spark))


def normalize_cells_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw plan row with its plan date parsed."""
    return normalize_cells(Warehouse(base_dir).raw_cells(spark))


DEFAULT_AS_OF = dt.datetime(2024, 11, 4, 0, 0, 0)


def default_event_timestamp_report(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw events delivered without a time column, given the fixed ``as_of`` time."""
    events = Warehouse(base_dir).raw_events(spark).drop("timestamp")
    return normalize_events(default_event_timestamp(events, as_of))


def default_cell_date_report(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Raw plan rows delivered without a date column, given the fixed ``as_of`` date."""
    cells = Warehouse(base_dir).raw_cells(spark).drop("date")
    return normalize_cells(default_cell_date(cells, as_of))


def validate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw event row, normalized, with rejection reasons."""
    return C.validate_events(Warehouse(base_dir).raw_events(spark))


def validate_cells(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """One delivery day's plan rows with reasons against the batch and the stored plan."""
    d = first_delivery_day(spark, base_dir) if day is None else day
    w = Warehouse(base_dir)
    return C.validate_cells(w.raw_cells(spark).where(on_day(d)), w.stored_cells(spark))


def raw_events_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted raw events per calendar hour over the delivery window."""
    return A.events_per_hour(accepted_raw_events(spark, base_dir)).orderBy("hour")


def raw_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per calendar hour over the accepted raw events."""
    return A.users_per_hour(accepted_raw_events(spark, base_dir)).orderBy("hour")


def raw_locations_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cells per user and day over the accepted raw events."""
    return A.locations_per_user(accepted_raw_events(spark, base_dir)).orderBy(
        "date", F.desc("location_count"), "user_id"
    )


def raw_location_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mobility histogram of user-days over the accepted raw events."""
    locations = A.locations_per_user(accepted_raw_events(spark, base_dir))
    return A.location_count_histogram(locations).orderBy("location_count")


def late_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted raw events per delivery day by days of lateness."""
    return Q.late_event_summary(Warehouse(base_dir).raw_events(spark))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw event rows delivered more than once within a delivery day."""
    return Q.duplicate_delivery_report(Warehouse(base_dir).raw_events(spark)).orderBy("delivery_day")


def rejection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw rows per delivery day, table and reason over the window."""
    w = Warehouse(base_dir)
    return Q.rejection_summary(w.raw_events(spark), w.raw_cells(spark), w.lau_features(spark), w.stored_cells(spark))


def cell_position_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan rows that would move a stored cell."""
    w = Warehouse(base_dir)
    return Q.cell_position_changes(w.raw_cells(spark), w.stored_cells(spark))


def daily_unit_users_from_raw_day(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Distinct users per unit and event date for the events delivered on one day."""
    d = first_delivery_day(spark, base_dir) if day is None else day
    raw = Warehouse(base_dir).raw_events(spark).where(on_day(d))
    counts = A.unit_user_counts(C.accepted_events(raw), stored_cell_units(spark, base_dir))
    return counts.orderBy("lau_id", "date")


def window_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored events and cells as they stand after every delivery day is loaded.

    Events: stored events plus every accepted raw event. Cells: the stored plan
    plus the cells accepted day by day, oldest first, a stored position winning.
    """
    w = Warehouse(base_dir)
    events = w.stored_events(spark).select("user_id", "cell_id", "date").unionByName(
        accepted_raw_events(spark, base_dir).select("user_id", "cell_id", "date")
    )
    stored_cells = w.stored_cells(spark)
    new_cells = C.accepted_plan_cells(w.raw_cells(spark), stored_cells)
    cells = stored_cells.select("cell_id", "latitude", "longitude", "date").unionByName(new_cells)
    return events, cells


def raw_unique_users_per_admin_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per unit and day after loading every delivery day onto the stored tables."""
    events, cells = window_tables(spark, base_dir)
    lookup = S.cells_in_units(cells, stored_units(spark, base_dir))
    return A.unit_user_counts(events, lookup).orderBy("lau_id", "date")


def prepare_daily_tables(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Row and null-time counts of one delivery day's prepared events, cells and units."""
    d = first_delivery_day(spark, base_dir) if day is None else day
    w = Warehouse(base_dir)
    events = normalize_events(w.raw_events(spark).where(on_day(d)))
    cells = normalize_cells(w.raw_cells(spark).where(on_day(d)))
    units = country_features(w.lau_features(spark))
    ev = events.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("timestamp").isNull()).alias("null_time_count"))
    ce = cells.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("date").isNull()).alias("null_time_count"))
    un = units.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("long").alias("null_time_count"))
    return (
        ev.select(F.lit("events").alias("table_name"), "*")
        .unionByName(ce.select(F.lit("cells").alias("table_name"), "*"))
        .unionByName(un.select(F.lit("units").alias("table_name"), "*"))
    )


def object_store_day_scan(
    spark: SparkSession,
    base_dir: str,
    day: dt.date | None = None,
    store_options: dict[str, str] | None = None,
) -> DataFrame:
    """Rows per dataset for one delivery day read through the object-store reader path.

    ``base_dir`` may be an ``s3a://bucket/prefix`` URI; ``store_options`` (see
    ``object_store_options``) carry the endpoint, region, keys and path-style
    access to the reader of this scan only.
    """
    d = first_delivery_day(spark, base_dir) if day is None else day
    w = Warehouse(base_dir)
    events = scan_day(spark, w.path("raw_events"), d, RAW_EVENTS, store_options)
    cells = scan_day(spark, w.path("raw_cells"), d, RAW_CELLS, store_options)
    return (
        events.select(F.lit("raw_events").alias("dataset"), delivery_day_column().alias("delivery_day"))
        .unionByName(cells.select(F.lit("raw_cells").alias("dataset"), delivery_day_column().alias("delivery_day")))
        .groupBy("dataset", "delivery_day")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def cells_per_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cells strictly inside each accepted unit, zero for none, to show coverage."""
    units = stored_units(spark, base_dir)
    return A.cells_per_unit(units, stored_cell_units(spark, base_dir, units)).orderBy("lau_id")


def unit_hourly_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per unit and calendar hour of the stored events."""
    events = Warehouse(base_dir).stored_events(spark)
    counts = A.unit_user_counts(events, stored_cell_units(spark, base_dir), grain="hour")
    return counts.orderBy("lau_id", "hour")


def cell_position_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position each cell has had across the stored plan and the daily plans."""
    w = Warehouse(base_dir)
    return Q.cell_position_history(w.raw_cells(spark), w.stored_cells(spark)).orderBy("cell_id", "version")


def unit_daily_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users who moved from one unit to another each day, for origin-destination maps."""
    flows = A.unit_daily_flows(Warehouse(base_dir).stored_events(spark), stored_cell_units(spark, base_dir))
    return flows.orderBy("date", "from_lau_id", "to_lau_id")


def publishable_flows(spark: SparkSession, base_dir: str, smallest: int = disclosure.SMALLEST_SHOWN) -> DataFrame:
    """The daily flows between units and their totals, with small counts and all that would reveal them hidden."""
    flows = A.unit_daily_flows(Warehouse(base_dir).stored_events(spark), stored_cell_units(spark, base_dir))
    return disclosure.publishable_flows(flows, smallest).orderBy("date", "from_lau_id", "to_lau_id")


def mobility_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The region of each accepted unit, so that people mostly move within regions, for planning across unit borders."""
    units = stored_units(spark, base_dir)
    flows = A.unit_daily_flows(Warehouse(base_dir).stored_events(spark), stored_cell_units(spark, base_dir, units))
    return regions.mobility_regions(flows, units).orderBy("lau_id")


def unit_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accepted units that each one borders on, with the length of the border, to smooth counts over neighbours."""
    return borders.unit_neighbours(stored_units(spark, base_dir)).orderBy("lau_id", "neighbour_id")


def users_by_home_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users at home in each accepted unit, zero for none, beside its census population."""
    w = Warehouse(base_dir)
    units = stored_units(spark, base_dir)
    homes = A.users_by_home_unit(w.stored_events(spark), stored_cell_units(spark, base_dir, units))
    features = w.lau_features(spark).select("properties.*").where(F.col("CNTR_CODE") == DEFAULT_COUNTRY)
    census = features.select(F.col("LAU_ID").alias("lau_id"), F.col("POP_2023").alias("population"))
    return (
        units.select("lau_id", "lau_name")
        .join(census, "lau_id")
        .join(homes, "lau_id", "left")
        .select("lau_id", "lau_name", "population", F.coalesce("home_user_count", F.lit(0)).cast("long").alias("home_user_count"))
        .orderBy("lau_id")
    )


def stay_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each user remained in each unit, stay by stay."""
    return M.stay_episodes(Warehouse(base_dir).stored_events(spark), stored_cell_units(spark, base_dir))


def unit_visitor_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users in each unit and day by home unit, to tell residents from visitors."""
    events, lookup = Warehouse(base_dir).stored_events(spark), materialize(stored_cell_units(spark, base_dir))
    return M.unit_visitor_origins(events, lookup, A.home_units(events, lookup)).orderBy("date", "lau_id", "home_lau_id")


def cell_handover_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves from and to each stored cell, and how many of them no traveller could make, to find misplaced antennas."""
    w = Warehouse(base_dir)
    return M.cell_handover_anomalies(w.stored_events(spark), w.stored_cells(spark)).orderBy("cell_id")


def events_at_daily_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted raw event at the position that its cell's antenna had on that date."""
    w = Warehouse(base_dir)
    history = Q.cell_position_history(w.raw_cells(spark), w.stored_cells(spark))
    return M.events_at_daily_positions(accepted_raw_events(spark, base_dir), history)
