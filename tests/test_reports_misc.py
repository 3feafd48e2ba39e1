"""Report ordering, default time columns, and object-store settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellcensus.operators.prepare import normalize_cells, normalize_events
from cellcensus.plans import reports
from cellcensus.sources.deliveries import object_store_options, s3a_options


def test_reports_come_in_their_order(spark, sf001):
    hours = [r.hour for r in reports.events_per_hour(spark, sf001).collect()]
    assert hours == sorted(hours)
    loc = [(r.date, -r.location_count) for r in reports.locations_per_user(spark, sf001).collect()]
    assert loc == sorted(loc)
    units = [(r.lau_id, r.date) for r in reports.unique_users_per_admin_unit(spark, sf001).collect()]
    assert units == sorted(units)
    hist = [r.location_count for r in reports.location_count_histogram(spark, sf001).collect()]
    assert hist == sorted(hist)


def test_only_an_absent_time_column_is_filled(spark):
    as_of = dt.datetime(2024, 11, 4, 6, 30)
    without = spark.createDataFrame([(b"a", "c1")], "user_id binary, cell_id string")
    row = normalize_events(without, as_of=as_of).first()
    assert (row.timestamp, row.date) == (as_of, as_of.date())
    with_nulls = spark.createDataFrame([(b"a", "c1", None)], "user_id binary, cell_id string, timestamp string")
    row = normalize_events(with_nulls, as_of=as_of).first()
    assert row.timestamp is None and row.date is None
    cells = spark.createDataFrame([("c1", 1.0, 2.0)], "cell_id string, latitude double, longitude double")
    assert normalize_cells(cells, as_of=dt.date(2024, 11, 4)).first().date == dt.date(2024, 11, 4)
    cells_null = cells.withColumn("date", F.lit(None).cast("string"))
    assert normalize_cells(cells_null, as_of=dt.date(2024, 11, 4)).first().date is None


def test_timestamps_delivered_as_timestamps_pass_through(spark):
    df = spark.createDataFrame([(b"a", "c1", dt.datetime(2024, 10, 1, 5, 0))], "user_id binary, cell_id string, timestamp timestamp_ntz")
    row = normalize_events(df).first()
    assert (row.timestamp, row.date) == (dt.datetime(2024, 10, 1, 5, 0), dt.date(2024, 10, 1))


def test_object_store_settings():
    # Made-up endpoint and keys for the test.
    opts = s3a_options("https://store.example:9000", "AKIA-TEST", "secret-test", region="eu-north-1")
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "https://store.example:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert opts["spark.hadoop.fs.s3a.endpoint.region"] == "eu-north-1"
    per_read = object_store_options("https://store.example:9000", "AKIA-TEST", "secret-test")
    assert per_read["fs.s3a.access.key"] == "AKIA-TEST" and not any(k.startswith("spark.") for k in per_read)


def test_object_store_reader_path_on_local_files(spark, sf001):
    # Made-up endpoint and keys for the test; the local files ignore them.
    opts = object_store_options("https://store.example:9000", "AKIA-TEST", "secret-test")
    got = {r.dataset: r.row_count for r in reports.object_store_day_scan(spark, sf001, store_options=opts).collect()}
    assert got["raw_events"] > 0 and got["raw_cells"] > 0
