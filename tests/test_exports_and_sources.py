"""Exports (JSON, WKB, GeoJSON) and boundary sources."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from builders import feature, features_df, rect
from cellcensus.operators.checks import accepted_units, validate_units
from cellcensus.sinks import exports as X
from cellcensus.sources.boundaries import MissingColumnsError, flatten_features, read_geojson

SHAPES = [
    feature("0001", "EE", "Holed", "Polygon", [rect(0, 0, 10, 10), rect(4, 4, 6, 6)[::-1]]),
    feature("0002", "EE", "Two parts", "MultiPolygon", [[rect(10, 0, 20, 10)], [rect(30.5, 0.25, 34, 4)]]),
    feature("0003", "EE", "Nothing"),
]


def test_utf8_export_fails_on_undecodable_ids_and_hex_never_does(spark):
    # Made-up ids for the test; the second is deliberately not valid UTF-8.
    df = spark.createDataFrame([(b"abc",), (bytes([0xFF, 0x00]),)], "user_id binary").select(
        F.lit("2024-10-01").cast("date").alias("date"), "user_id", F.lit(1).cast("long").alias("location_count")
    )
    with pytest.raises(X.UndecodableIdError):
        X.locations_per_user_records(df, "utf8")
    got = sorted(r.user_id for r in X.locations_per_user_records(df, "hex").collect())
    assert got == ["616263", "ff00"]
    ok = df.where(F.col("user_id") == b"abc")
    assert [r.user_id for r in X.locations_per_user_records(ok, "utf8").collect()] == ["abc"]


def test_feature_collection_export_parses(spark, workdir):
    units = accepted_units(features_df(spark, SHAPES))
    unit_map = units.select("lau_id", "lau_name", "geometry", F.lit(3).cast("long").alias("unique_user_count"))
    path = X.write_feature_collection(unit_map, f"{workdir}/map")
    import glob

    text = "".join(open(p).read() for p in sorted(glob.glob(f"{path}/part-*")))
    doc = json.loads(text)
    assert doc["type"] == "FeatureCollection"
    assert [f["properties"]["lau_id"] for f in doc["features"]] == ["0001", "0002", "0003"]
    assert doc["features"][2]["geometry"] is None
    assert len(doc["features"][1]["geometry"]["coordinates"]) == 2


def test_geojson_file_source_and_required_columns(spark, workdir):
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "id": "a", "properties": {"LAU_ID": "0001", "CNTR_CODE": "EE", "LAU_NAME": "A"},
             "geometry": {"type": "Polygon", "coordinates": [rect(0, 0, 1, 1)]}},
            {"type": "Feature", "id": "b", "properties": {"LAU_ID": "0002", "CNTR_CODE": "EE", "LAU_NAME": "B"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[rect(0, 0, 1, 1)], [rect(2, 2, 3, 3)]]}},
            {"type": "Feature", "id": "c", "properties": {"LAU_ID": "0003", "CNTR_CODE": "EE", "LAU_NAME": "C"},
             "geometry": None},
            {"type": "Feature", "id": "d", "properties": {"LAU_ID": "0004", "CNTR_CODE": "EE", "LAU_NAME": "D"},
             "geometry": {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}},
        ],
    }
    path = f"{workdir}/units.geojson"
    with open(path, "w") as fh:
        json.dump(collection, fh, indent=2)
    features = read_geojson(spark, path)
    got = {r.lau_id: (r.reasons, None if r.geometry is None else len(r.geometry.parts))
           for r in validate_units(features).collect()}
    assert got == {"0001": ([], 1), "0002": ([], 2), "0003": ([], None), "0004": (["geometry not areal"], None)}

    no_name = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"LAU_ID": "1", "CNTR_CODE": "EE"}, "geometry": None}]}
    path2 = f"{workdir}/no_name.geojson"
    with open(path2, "w") as fh:
        json.dump(no_name, fh)
    with pytest.raises(MissingColumnsError, match="LAU_NAME"):
        flatten_features(read_geojson(spark, path2))
