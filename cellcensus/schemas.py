"""Table names, schemas and check messages shared by every job.

The stored table and column names are the interface of the location
analytics warehouse, so they are kept as published: ``mobile_network_events``,
``mobile_network_cells`` and ``local_admin_units``.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENTS_TABLE = "mobile_network_events"
CELLS_TABLE = "mobile_network_cells"
UNITS_TABLE = "local_admin_units"

# Column length limits of the stored tables (characters).
CELL_ID_MAX = 255
LAU_ID_MAX = 50
LAU_NAME_MAX = 255
COUNTRY_CODE_MAX = 2

DEFAULT_COUNTRY = "EE"
UNIT_SRID = 3035
POINT_SRID = 4326

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType(
    [
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
    ]
)

RAW_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.BinaryType()),
        T.StructField("cell_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

RAW_CELLS = T.StructType(
    [
        T.StructField("cell_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("date", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("azimuth", T.IntegerType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

STORED_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.BinaryType()),
        T.StructField("cell_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
    ]
)

STORED_CELLS = T.StructType(
    [
        T.StructField("cell_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

STORED_UNITS = T.StructType(
    [
        T.StructField("lau_id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("lau_name", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

LOAD_COUNTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("read_count", T.LongType()),
        T.StructField("loaded_count", T.LongType()),
        T.StructField("rejected_count", T.LongType()),
    ]
)
