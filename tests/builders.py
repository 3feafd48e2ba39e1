"""Small tables built by the tests: boundary features, events and cells."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

FEATURES = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("feature_type", T.StringType()),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("LAU_ID", T.StringType()),
                    T.StructField("CNTR_CODE", T.StringType()),
                    T.StructField("LAU_NAME", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]),
        ),
    ]
)

STORED_EVENTS = "id long, user_id binary, cell_id string, timestamp timestamp_ntz, date date"
STORED_CELLS = "cell_id string, latitude double, longitude double, date date"


def rect(xmin, ymin, xmax, ymax):
    """A closed counter-clockwise ring."""
    return [[xmin, ymin], [xmax, ymin], [xmax, ymax], [xmin, ymax], [xmin, ymin]]


def feature(lau_id, country, name, gtype=None, coords=None, fid=None):
    geometry = None if gtype is None else (gtype, None if coords is None else json.dumps(coords))
    return (fid or f"F{lau_id}", "Feature", (lau_id, country, name), geometry)


def features_df(spark, rows):
    return spark.createDataFrame(rows, FEATURES)


def stored_events_df(spark, rows):
    """Rows of (user letter, cell_id, 'YYYY-MM-DD HH:MM:SS')."""
    out = []
    for i, (u, c, ts) in enumerate(rows, start=1):
        t = dt.datetime.fromisoformat(ts)
        out.append((i, u.encode(), c, t, t.date()))
    return spark.createDataFrame(out, STORED_EVENTS)


def stored_cells_df(spark, rows, day=dt.date(2024, 10, 1)):
    return spark.createDataFrame([(c, lat, lon, day) for c, lat, lon in rows], STORED_CELLS)
