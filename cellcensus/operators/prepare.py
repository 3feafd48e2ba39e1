"""Normalization of delivered events, cell plans and boundary features.

No rows are dropped or merged here; checks come later. Each function is one
projection, so the whole preparation fuses into the scan's generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.functions.timeparse import (
    instant_to_utc_ntz,
    to_plan_date_column,
    to_utc_timestamp_column,
)
from cellcensus.schemas import DEFAULT_COUNTRY
from cellcensus.sources.boundaries import flatten_features


def _type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def default_event_timestamp(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add a ``timestamp`` column when the delivery has none.

    The column is filled with ``as_of`` (a zone-less UTC time), or with the
    current time when no ``as_of`` is given. Null values of an existing column
    stay null.
    """
    if "timestamp" in events.columns:
        return events
    fill = (
        F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
        if as_of is not None
        else instant_to_utc_ntz(F.current_timestamp())
    )
    return events.withColumn("timestamp", fill)


def default_cell_date(cells: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Add a plan ``date`` column from ``as_of`` (or today) when the plan has none."""
    if "date" in cells.columns:
        return cells
    fill = F.lit(as_of.isoformat()).cast("date") if as_of is not None else F.current_date()
    return cells.withColumn("date", fill)


def normalize_events(
    events: DataFrame, as_of: dt.datetime | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``user_id, cell_id, timestamp, date`` for every delivered event row.

    The time text is parsed as ISO-8601 into zone-less UTC; the date is the UTC
    date of that time, replacing any delivered ``date`` column. Columns named in
    ``keep`` are carried along unchanged.
    """
    events = default_event_timestamp(events, as_of)
    ts = to_utc_timestamp_column(F.col("timestamp"), _type_name(events, "timestamp"))
    return events.select(
        F.col("user_id"),
        F.col("cell_id"),
        ts.alias("timestamp"),
        F.to_date(ts).alias("date"),
        *[F.col(c) for c in keep],
    )


def normalize_cells(
    cells: DataFrame, as_of: dt.date | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``cell_id, latitude, longitude, date`` for every plan row; coordinates unchanged.

    The plan date is parsed as an ISO date (a trailing time part ignored);
    other text gives null. Columns named in ``keep`` are carried along.
    """
    cells = default_cell_date(cells, as_of)
    return cells.select(
        F.col("cell_id"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        to_plan_date_column(F.col("date"), _type_name(cells, "date")).alias("date"),
        *[F.col(c) for c in keep],
    )


def country_features(features: DataFrame, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Flat features of one country, matched exactly on ``CNTR_CODE`` (case and blanks count)."""
    flat = flatten_features(features)
    return flat.where(F.col("CNTR_CODE") == F.lit(country_code))


def prepare_units(features: DataFrame, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Features of one country renamed to the unit table's columns, before checks."""
    return country_features(features, country_code).select(
        F.col("LAU_ID").alias("lau_id"),
        F.col("CNTR_CODE").alias("country_code"),
        F.col("LAU_NAME").alias("lau_name"),
        F.col("geometry_type"),
        F.col("coordinates"),
    )
