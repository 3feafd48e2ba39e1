"""Load-time checks: split rows into accepted and rejected with reasons.

Parquet enforces none of the stored tables' constraints, and the analytics
assume them, so every load checks first. A row's ``reasons`` array lists every
reason that applies, in a fixed order; an empty array means the row is
accepted. Key checks count keys with a grouped aggregate and join the counts
back, so a key that repeats very often is pre-aggregated map-side instead of
landing in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.functions.geometry import (
    AREAL_TYPES,
    make_geometry,
    parse_parts,
    project_parts_to_3035,
    rings_closed,
)
from cellcensus.operators.prepare import normalize_cells, normalize_events, prepare_units
from cellcensus.schemas import (
    CELL_ID_MAX,
    COUNTRY_CODE_MAX,
    CELLS_TABLE,
    DEFAULT_COUNTRY,
    EVENTS_TABLE,
    LAU_ID_MAX,
    LAU_NAME_MAX,
    POINT_SRID,
    UNIT_SRID,
)
from cellcensus.sources.deliveries import delivery_day_column


def reasons_array(*pairs: tuple[Column, str]) -> Column:
    """Array of the reason texts whose conditions hold, in the order given."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(text)) for cond, text in pairs]),
        lambda r: r.isNotNull(),
    )


def too_long(c: Column, limit: int) -> Column:
    return c.isNotNull() & (F.char_length(c) > limit)


# ---------------------------------------------------------------- events


def event_reasons(events: DataFrame) -> DataFrame:
    """Add ``reasons`` to normalized events."""
    return events.withColumn(
        "reasons",
        reasons_array(
            (F.col("user_id").isNull(), "user_id null"),
            (F.col("cell_id").isNull(), "cell_id null"),
            (F.col("timestamp").isNull(), "timestamp null"),
            (too_long(F.col("cell_id"), CELL_ID_MAX), "cell_id too long"),
        ),
    )


def validate_events(raw_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalized events with their rejection reasons; ``keep`` carries extra raw columns."""
    return event_reasons(normalize_events(raw_events, keep=keep))


def accepted_events(raw_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events that pass every check, with ``user_id, cell_id, timestamp, date`` and ``keep``."""
    return (
        validate_events(raw_events, keep)
        .where(F.size("reasons") == 0)
        .drop("reasons")
    )


# ---------------------------------------------------------------- cells


def _basic_cell_reasons() -> list[tuple[Column, str]]:
    return [
        (F.col("cell_id").isNull(), "cell_id null"),
        (F.col("latitude").isNull(), "latitude null"),
        (F.col("longitude").isNull(), "longitude null"),
        (F.col("date").isNull(), "date null"),
        (too_long(F.col("cell_id"), CELL_ID_MAX), "cell_id too long"),
    ]


def _basic_cell_ok() -> Column:
    return (
        F.col("cell_id").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("date").isNotNull()
        & (F.char_length("cell_id") <= CELL_ID_MAX)
    )


def _stored_ids(stored_cells: DataFrame) -> DataFrame:
    return stored_cells.select("cell_id").where(F.col("cell_id").isNotNull()).distinct()


def plan_cell_checks(raw_cells: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """Check every delivered plan row of every delivery day against its batch and the stored plan.

    Days are taken oldest first: a cell id is stored on the first day where it
    is listed exactly once with every field present and within limits, unless
    it was stored already; later rows of that id are rejected as already stored.
    This is one relational plan (counts per id and day, the first accepting day
    per id, two joins), with no loop over days.

    Returns normalized cells with ``delivery_day``, ``reasons`` and ``accepted``.
    """
    days = raw_cells.withColumn("delivery_day", delivery_day_column())
    cells = normalize_cells(days, keep=("delivery_day",))
    batch = (
        cells.where(F.col("cell_id").isNotNull())
        .groupBy("cell_id", "delivery_day")
        .agg(F.count(F.lit(1)).alias("rows_in_batch"))
    )
    stored = _stored_ids(stored_cells).withColumn("is_stored", F.lit(True))
    first_accept = (
        cells.join(batch, ["cell_id", "delivery_day"])
        .where((F.col("rows_in_batch") == 1) & _basic_cell_ok())
        .join(stored, "cell_id", "left_anti")
        .groupBy("cell_id")
        .agg(F.min("delivery_day").alias("accepted_day"))
    )
    checked = (
        cells.join(batch, ["cell_id", "delivery_day"], "left")
        .join(stored, "cell_id", "left")
        .join(first_accept, "cell_id", "left")
    )
    already = F.coalesce(F.col("is_stored"), F.lit(False)) | (
        F.col("accepted_day").isNotNull() & (F.col("accepted_day") < F.col("delivery_day"))
    )
    reasons = reasons_array(
        *_basic_cell_reasons(),
        (F.coalesce(F.col("rows_in_batch"), F.lit(0)) >= 2, "cell_id repeated in batch"),
        (already, "cell_id already stored"),
    )
    return checked.select(
        "delivery_day", "cell_id", "latitude", "longitude", "date", reasons.alias("reasons")
    ).withColumn("accepted", F.size("reasons") == 0)


def accepted_plan_cells(raw_cells: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """The cells the delivery window adds to the stored plan, day by day, oldest first.

    Equal to the accepted rows of ``plan_cell_checks``, computed leaner for
    reports that need only the result: rows that pass the field checks and
    are alone in their day's batch, minus stored ids, then the earliest such
    day per id (``min_by`` aggregates map-side, so an id listed on many days
    costs one row per task). Returns ``cell_id, latitude, longitude, date``.
    """
    days = raw_cells.withColumn("delivery_day", delivery_day_column())
    cells = normalize_cells(days, keep=("delivery_day",)).where(F.col("cell_id").isNotNull())
    alone = (
        cells.groupBy("cell_id", "delivery_day")
        .agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("latitude", "longitude", "date")).alias("row"))
        .where(F.col("n") == 1)
        .select("cell_id", "delivery_day", "row.*")
        .where(_basic_cell_ok())
    )
    fresh = alone.join(_stored_ids(stored_cells), "cell_id", "left_anti")
    first = fresh.groupBy("cell_id").agg(
        F.min_by(F.struct("latitude", "longitude", "date"), F.col("delivery_day")).alias("row")
    )
    return first.select("cell_id", "row.latitude", "row.longitude", "row.date")


def validate_cells(day_cells: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """One delivery day's plan rows, normalized, with reasons against the batch and the stored plan."""
    cells = normalize_cells(day_cells)
    batch = (
        cells.where(F.col("cell_id").isNotNull())
        .groupBy("cell_id")
        .agg(F.count(F.lit(1)).alias("rows_in_batch"))
    )
    stored = _stored_ids(stored_cells).withColumn("is_stored", F.lit(True))
    checked = cells.join(batch, "cell_id", "left").join(stored, "cell_id", "left")
    reasons = reasons_array(
        *_basic_cell_reasons(),
        (F.coalesce(F.col("rows_in_batch"), F.lit(0)) >= 2, "cell_id repeated in batch"),
        (F.coalesce(F.col("is_stored"), F.lit(False)), "cell_id already stored"),
    )
    return checked.select("cell_id", "latitude", "longitude", "date", reasons.alias("reasons"))


# ---------------------------------------------------------------- units


def validate_units(
    features: DataFrame, country_code: str = DEFAULT_COUNTRY, source_srid: int = UNIT_SRID
) -> DataFrame:
    """Features of one country with reasons and the parsed geometry.

    Returns ``lau_id, country_code, lau_name, geometry_type, geometry, reasons``.
    A null geometry is accepted; a geometry that is not a Polygon or
    MultiPolygon, or whose coordinates do not parse at that depth, is not.
    Boundaries declared in WGS84 (``source_srid=4326``, longitude first) have
    every vertex projected to EPSG:3035 before the checks; a vertex outside the
    valid range makes the geometry not areal.
    """
    if source_srid not in (UNIT_SRID, POINT_SRID):
        raise ValueError(f"boundaries must be in EPSG:{UNIT_SRID} or EPSG:{POINT_SRID}")
    units = prepare_units(features, country_code)
    parts = parse_parts(F.col("geometry_type"), F.col("coordinates"))
    if source_srid == POINT_SRID:
        parts = project_parts_to_3035(parts)
    parsed = units.withColumn("_parts", parts)
    ids = (
        parsed.where(F.col("lau_id").isNotNull())
        .groupBy("lau_id")
        .agg(F.count(F.lit(1)).alias("_id_rows"))
    )
    checked = parsed.join(ids, "lau_id", "left")
    has_geometry = F.col("geometry_type").isNotNull() | F.col("coordinates").isNotNull()
    not_areal = has_geometry & (~F.col("geometry_type").isin(*AREAL_TYPES) | F.col("_parts").isNull())
    not_areal = F.coalesce(not_areal, F.lit(True)) & has_geometry
    open_ring = F.col("_parts").isNotNull() & ~rings_closed(F.col("_parts"))
    reasons = reasons_array(
        (F.col("lau_id").isNull(), "lau_id null"),
        (F.col("lau_name").isNull(), "lau_name null"),
        (too_long(F.col("lau_id"), LAU_ID_MAX), "lau_id too long"),
        (too_long(F.col("lau_name"), LAU_NAME_MAX), "lau_name too long"),
        (too_long(F.col("country_code"), COUNTRY_CODE_MAX), "country_code too long"),
        (F.coalesce(F.col("_id_rows"), F.lit(0)) >= 2, "lau_id repeated"),
        (not_areal, "geometry not areal"),
        (open_ring, "ring not closed"),
    )
    return checked.select(
        "lau_id",
        "country_code",
        "lau_name",
        "geometry_type",
        make_geometry(F.col("_parts")).alias("geometry"),
        reasons.alias("reasons"),
    )


def accepted_units(
    features: DataFrame, country_code: str = DEFAULT_COUNTRY, source_srid: int = UNIT_SRID
) -> DataFrame:
    """The unit table: ``lau_id, country_code, lau_name, geometry`` for accepted features."""
    return (
        validate_units(features, country_code, source_srid)
        .where(F.size("reasons") == 0)
        .select("lau_id", "country_code", "lau_name", "geometry")
    )


# ---------------------------------------------------------------- stored tables


def stored_table_checks(stored_events: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """Violations of the stored tables' keys and limits, one row per table and check.

    Every check is reported, with zero when no row fails it. Key repeats are
    counted per key with a grouped aggregate, then summed over repeated keys.
    """
    ev_cols = ["id", "user_id", "cell_id", "timestamp", "date"]
    ev_null = F.greatest(*[F.col(c).isNull() for c in ev_cols])
    ev = stored_events.agg(
        F.count_if(ev_null).alias("null"),
        F.count_if(too_long(F.col("cell_id"), CELL_ID_MAX)).alias("cell_id too long"),
    )
    ev_keys = (
        stored_events.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("key repeated"))
    )
    cell_cols = ["cell_id", "latitude", "longitude", "date"]
    cell_null = F.greatest(*[F.col(c).isNull() for c in cell_cols])
    lat, lon = F.col("latitude"), F.col("longitude")
    out_of_range = F.coalesce(F.isnan(lat) | (F.abs(lat) > 90), F.lit(False)) | F.coalesce(
        F.isnan(lon) | (F.abs(lon) > 180), F.lit(False)
    )
    ce = stored_cells.agg(
        F.count_if(cell_null).alias("null"),
        F.count_if(too_long(F.col("cell_id"), CELL_ID_MAX)).alias("cell_id too long"),
        F.count_if(out_of_range).alias("position out of range"),
    )
    ce_keys = (
        stored_cells.where(F.col("cell_id").isNotNull())
        .groupBy("cell_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("key repeated"))
    )

    def unpivot(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check"),
                                 F.col(f"`{c}`").cast("long").alias("violation_count"))
                        for c in checks
                    ]
                )
            ).alias("r")
        ).select("r.*")

    return (
        unpivot(ev, EVENTS_TABLE, ["null", "cell_id too long"])
        .unionByName(unpivot(ev_keys, EVENTS_TABLE, ["key repeated"]))
        .unionByName(unpivot(ce, CELLS_TABLE, ["null", "cell_id too long", "position out of range"]))
        .unionByName(unpivot(ce_keys, CELLS_TABLE, ["key repeated"]))
    )
