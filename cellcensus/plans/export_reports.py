"""Exports as reports of ``(spark, base_dir)``.

Each export writes its files under a fresh folder in the shared checkpoint
folder and returns the records read back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcensus.catalog import Warehouse
from cellcensus.functions.timeparse import date_param
from cellcensus.functions.wkb import from_wkb
from cellcensus.operators import analytics as A
from cellcensus.plans import reports as R
from cellcensus.session import scratch_path
from cellcensus.sinks import exports as X


def _read_back(spark: SparkSession, path: str, schema: T.StructType, order: list) -> DataFrame:
    return spark.read.schema(schema).json(path).orderBy(*order)


def export_events_per_hour_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per hour as JSON lines: ``hour`` text and ``event_count``."""
    records = X.events_per_hour_records(A.events_per_hour(Warehouse(base_dir).stored_events(spark)))
    path = X.write_json_lines(records, scratch_path(spark, "events-per-hour-json"), ["hour"])
    return _read_back(spark, path, T.StructType([T.StructField("hour", T.StringType()), T.StructField("event_count", T.LongType())]), ["hour"])


def export_users_per_hour_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per hour as JSON lines: ``hour`` text and ``user_count``."""
    records = X.users_per_hour_records(A.users_per_hour(Warehouse(base_dir).stored_events(spark)))
    path = X.write_json_lines(records, scratch_path(spark, "users-per-hour-json"), ["hour"])
    return _read_back(spark, path, T.StructType([T.StructField("hour", T.StringType()), T.StructField("user_count", T.LongType())]), ["hour"])


def export_locations_per_user_json(spark: SparkSession, base_dir: str, id_format: str = "utf8") -> DataFrame:
    """Distinct cells per user and day as JSON lines, user ids as text.

    ``id_format="utf8"`` fails on ids that are not valid UTF-8 instead of
    garbling them; ``"hex"`` takes any bytes.
    """
    locations = A.locations_per_user(Warehouse(base_dir).stored_events(spark))
    records = X.locations_per_user_records(locations, id_format)
    path = X.write_json_lines(records, scratch_path(spark, "locations-per-user-json"), ["date", F.desc("location_count"), "user_id"])
    schema = T.StructType(
        [T.StructField("date", T.StringType()), T.StructField("user_id", T.StringType()), T.StructField("location_count", T.LongType())]
    )
    return _read_back(spark, path, schema, ["date", F.desc("location_count"), "user_id"])


def export_locations_per_user_hex_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same export with user ids in hexadecimal, for tables whose ids are raw bytes."""
    return export_locations_per_user_json(spark, base_dir, id_format="hex")


def export_unit_users_json(spark: SparkSession, base_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """One date's distinct users per unit as JSON lines, by ``lau_id``."""
    d = R.latest_event_date(spark, base_dir) if day is None else date_param(day)
    events = Warehouse(base_dir).stored_events(spark).where(F.col("date") == F.lit(d))
    counts = A.unit_user_counts(events, R.stored_cell_units(spark, base_dir))
    path = X.write_json_lines(X.unit_users_records(counts), scratch_path(spark, "unit-users-json"), ["lau_id"])
    schema = T.StructType(
        [
            T.StructField("lau_id", T.StringType()),
            T.StructField("lau_name", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("unique_user_count", T.LongType()),
        ]
    )
    return _read_back(spark, path, schema, ["lau_id"])


def export_units_wkb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted units with geometry as little-endian 2D WKB MultiPolygons."""
    return X.units_wkb(R.stored_units(spark, base_dir))


def import_units_wkb(encoded: DataFrame, column: str = "geometry_wkb") -> DataFrame:
    """``lau_id, geometry`` from units whose geometry is WKB, EWKB or hex text; null stays null."""
    return encoded.select("lau_id", from_wkb(F.col(column)).alias("geometry"))


def export_map_geojson(spark: SparkSession, base_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Write one date's unit map as a GeoJSON FeatureCollection; returns its features read back."""
    unit_map = R.unit_map_dataset(spark, base_dir, day)
    path = X.write_feature_collection(unit_map, scratch_path(spark, "unit-map-geojson"))
    doc = spark.read.option("multiLine", "true").json(path)
    return doc.select(F.explode("features").alias("f")).select(
        F.col("f.properties.lau_id").alias("lau_id"),
        F.col("f.properties.lau_name").alias("lau_name"),
        F.col("f.properties.unique_user_count").alias("unique_user_count"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.size("f.geometry.coordinates").alias("part_count"),
    )
