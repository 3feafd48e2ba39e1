"""ISO-8601 parsing into zone-less UTC, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellcensus.functions.timeparse import date_param, hour_of, parse_iso_timestamp, parse_plan_date

CASES = [
    ("2024-10-21 12:12:30", dt.datetime(2024, 10, 21, 12, 12, 30)),
    ("2024-10-22T01:30:00+03:00", dt.datetime(2024, 10, 21, 22, 30)),
    ("2024-10-28T12:02:52+02:00", dt.datetime(2024, 10, 28, 10, 2, 52)),
    ("2024-11-02T12:06:46.130910Z", dt.datetime(2024, 11, 2, 12, 6, 46, 130910)),
    ("2024-11-01 18:28:19.665", dt.datetime(2024, 11, 1, 18, 28, 19, 665000)),
    ("2024-10-24", dt.datetime(2024, 10, 24)),
    ("2024-10-24T15:39", dt.datetime(2024, 10, 24, 15, 39)),
    ("2024-10-24T15:39+03:00", dt.datetime(2024, 10, 24, 12, 39)),
    ("2024-10-24 15:39Z", dt.datetime(2024, 10, 24, 15, 39)),
    ("N/A", None),
    ("1729700000", None),
    ("21.10.2024 10:00", None),
    ("null", None),
    ("", None),
    ("0000-00-00 00:00:00", None),
    ("2024-13-45 25:61:00", None),
    (" 2024-10-24 10:00:00", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Tallinn", "America/New_York"])
def test_parse_is_zone_independent(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
        got = [r.t for r in df.select(parse_iso_timestamp(F.col("s")).alias("t")).collect()]
        assert got == [want for _, want in CASES]
        gap = spark.createDataFrame([(dt.datetime(2024, 3, 31, 3, 30),)], "t timestamp_ntz")
        assert gap.select(hour_of(F.col("t")).alias("h")).first().h == dt.datetime(2024, 3, 31, 3, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_plan_dates(spark):
    vals = ["2024-10-21", "2024-10-27T00:00:00", "unknown", None, "2024-02-30"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.d for r in df.select(parse_plan_date(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2024, 10, 21), dt.date(2024, 10, 27), None, None, None]


def test_date_parameter():
    assert date_param("2024-10-20") == dt.date(2024, 10, 20)
    assert date_param(dt.date(2024, 10, 20)) == dt.date(2024, 10, 20)
    assert date_param("2024-10-20T05:00:00") == dt.date(2024, 10, 20)
    with pytest.raises(ValueError):
        date_param("20.10.2024")
    with pytest.raises(ValueError):
        date_param("2024-10-20; DROP TABLE x")
