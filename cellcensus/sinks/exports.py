"""Exports: JSON records shaped like the service responses, WKB and GeoJSON.

Result shapes give times and dates as text and binary user ids as text. JSON
exports write one object per line from every task in parallel; the GeoJSON
FeatureCollection, a single document by definition, is written by one task
that streams the features of a unit table (its size is the number of units).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcensus.functions.geometry import unproject_parts_to_wgs84
from cellcensus.functions.wkb import geometry_coords, to_wkb

ID_FORMATS = ("utf8", "hex")


class UndecodableIdError(ValueError):
    """A binary user id is not valid UTF-8 and the export asked for UTF-8 text."""


def hour_text(c: Column) -> Column:
    """A zone-less hour as ``YYYY-MM-DD HH:MM:SS``; the session time zone plays no part."""
    return c.cast("string")


def date_text(c: Column) -> Column:
    return c.cast("string")


def user_id_text(user_id: Column, id_format: str) -> Column:
    """A binary user id as UTF-8 text or lower-case hex, chosen for the whole export."""
    if id_format == "hex":
        return F.lower(F.hex(user_id))
    if id_format == "utf8":
        return user_id.cast("string")
    raise ValueError(f"id_format must be one of {ID_FORMATS}")


def check_utf8_ids(df: DataFrame, user_id: str = "user_id") -> None:
    """Raise ``UndecodableIdError`` if any id is not valid UTF-8 (one aggregate pass)."""
    bad = df.agg(F.count_if(~F.is_valid_utf8(F.col(user_id).cast("string"))).alias("n")).first()["n"]
    if bad:
        raise UndecodableIdError(f"{bad} user ids are not valid UTF-8; export them as hex")


def events_per_hour_records(counts: DataFrame) -> DataFrame:
    return counts.select(hour_text(F.col("hour")).alias("hour"), "event_count")


def users_per_hour_records(counts: DataFrame) -> DataFrame:
    return counts.select(hour_text(F.col("hour")).alias("hour"), "user_count")


def locations_per_user_records(locations: DataFrame, id_format: str = "utf8") -> DataFrame:
    if id_format == "utf8":
        check_utf8_ids(locations)
    return locations.select(
        date_text(F.col("date")).alias("date"),
        user_id_text(F.col("user_id"), id_format).alias("user_id"),
        "location_count",
    )


def unit_users_records(counts: DataFrame) -> DataFrame:
    return counts.select("lau_id", "lau_name", date_text(F.col("date")).alias("date"), "unique_user_count")


def write_json_lines(records: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write one JSON object per line; with ``order_by`` the files follow that order."""
    out = records.orderBy(*order_by) if order_by else records
    out.write.mode("overwrite").json(path)
    return path


def units_wkb(units: DataFrame, big_endian: bool = False, srid: int | None = None) -> DataFrame:
    """``lau_id, lau_name, geometry_wkb``: little-endian 2D WKB MultiPolygons by default."""
    return units.select("lau_id", "lau_name", to_wkb(F.col("geometry"), big_endian, srid).alias("geometry_wkb"))


def feature_json(unit_map: DataFrame, wgs84: bool = True) -> DataFrame:
    """One GeoJSON Feature per unit, as JSON text in column ``feature``.

    With ``wgs84`` (the GeoJSON standard, RFC 7946) vertices are longitude and
    latitude; otherwise they stay EPSG:3035 metres.
    """
    g = F.col("geometry")
    if wgs84:
        g = F.struct(g["srid"].alias("srid"), unproject_parts_to_wgs84(g["parts"]).alias("parts"))
    geometry = F.when(
        F.col("geometry").isNotNull(),
        F.struct(F.lit("MultiPolygon").alias("type"), geometry_coords(g).alias("coordinates")),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("lau_id").alias("id"),
        F.struct("lau_id", "lau_name", "unique_user_count").alias("properties"),
        geometry.alias("geometry"),
    )
    return unit_map.select("lau_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_feature_collection(unit_map: DataFrame, path: str, wgs84: bool = True) -> str:
    """Write a unit map dataset as one GeoJSON FeatureCollection file, features in ``lau_id`` order.

    By default coordinates are WGS84 longitude and latitude, as RFC 7946
    requires; with ``wgs84=False`` they stay EPSG:3035 metres and the
    collection names that CRS.

    Features are serialized in parallel; the single output file is then
    written by one task that streams them between the collection's header and
    footer, with a comma before every feature but the first.
    """
    spark = unit_map.sparkSession
    feats = feature_json(unit_map, wgs84)
    first = feats.agg(F.min("lau_id").alias("m")).first()["m"]
    crs = "" if wgs84 else '"crs":{"type":"name","properties":{"name":"urn:ogc:def:crs:EPSG::3035"}},'
    head = '{"type":"FeatureCollection",%s"features":[' % crs
    body = feats.select(
        F.lit(1).alias("k"),
        "lau_id",
        F.concat(F.when(F.col("lau_id") == F.lit(first), F.lit("")).otherwise(F.lit(",")), "feature").alias("value"),
    )
    lines = (
        spark.createDataFrame([(0, "", head), (2, "", "]}")], "k int, lau_id string, value string")
        .unionByName(body)
        .repartition(1)
        .sortWithinPartitions("k", "lau_id")
        .select("value")
    )
    lines.write.mode("overwrite").text(path)
    return path
