"""Administrative-unit boundaries from GeoJSON.

Boundaries arrive as a GeoJSON FeatureCollection (one multi-line document),
as newline-delimited features, or as a table with one row per feature holding
``properties`` and ``geometry`` structs whose ``coordinates`` keep the raw
coordinate JSON as text. Every form becomes one flat row per feature:
``feature_id, LAU_ID, CNTR_CODE, LAU_NAME, geometry_type, coordinates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_FIELDS = ("LAU_ID", "CNTR_CODE", "LAU_NAME", "geometry")

_GEOMETRY_TEXT = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
)


class MissingColumnsError(ValueError):
    """A boundary source lacks columns the unit table needs."""


def _feature_schema(properties: T.StructType | None) -> T.StructType:
    fields = [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("geometry", _GEOMETRY_TEXT),
    ]
    if properties is not None:
        fields.insert(2, T.StructField("properties", properties))
    return T.StructType(fields)


def read_geojson(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a GeoJSON FeatureCollection (or newline-delimited features) into one row per feature.

    Coordinates are kept as JSON text, since Polygon and MultiPolygon nest to
    different depths; properties are inferred. A multi-line document is read by
    one task, so large boundary sets are better split into several files or one
    feature per line (``multi_line=False``).
    """
    probe = spark.read.option("multiLine", str(multi_line).lower()).json(path)
    if "features" in probe.columns:
        feature = probe.schema["features"].dataType.elementType
        props = feature["properties"].dataType if "properties" in feature.fieldNames() else None
        schema = T.StructType([T.StructField("features", T.ArrayType(_feature_schema(props)))])
        doc = spark.read.option("multiLine", str(multi_line).lower()).schema(schema).json(path)
        rows = doc.select(F.explode("features").alias("f")).select("f.*")
    else:
        props = probe.schema["properties"].dataType if "properties" in probe.columns else None
        rows = spark.read.option("multiLine", str(multi_line).lower()).schema(_feature_schema(props)).json(path)
    renamed = rows.withColumnRenamed("id", "feature_id").withColumnRenamed("type", "feature_type")
    return renamed


def flatten_features(features: DataFrame) -> DataFrame:
    """One flat row per feature; raises ``MissingColumnsError`` naming absent fields.

    Accepts the feature table shape (``properties`` and ``geometry`` structs)
    and checks names case-sensitively, as the boundary file defines them.
    """
    props = (
        features.schema["properties"].dataType.fieldNames()
        if "properties" in features.columns
        and isinstance(features.schema["properties"].dataType, T.StructType)
        else []
    )
    present = set(props) | ({"geometry"} if "geometry" in features.columns else set())
    missing = [name for name in REQUIRED_FIELDS if name not in present]
    if missing:
        raise MissingColumnsError("boundary features lack required columns: " + ", ".join(missing))
    feature_id = F.col("feature_id") if "feature_id" in features.columns else F.lit(None).cast("string")
    return features.select(
        feature_id.alias("feature_id"),
        F.col("properties.LAU_ID").cast("string").alias("LAU_ID"),
        F.col("properties.CNTR_CODE").cast("string").alias("CNTR_CODE"),
        F.col("properties.LAU_NAME").cast("string").alias("LAU_NAME"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").cast("string").alias("coordinates"),
    )
