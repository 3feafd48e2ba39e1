"""Text forms and checks at their edges: zones with daylight saving, line breaks, single bad coordinates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellcensus.functions.geometry import part_count
from cellcensus.functions.timeparse import parse_iso_timestamp, parse_plan_date
from cellcensus.operators.checks import stored_table_checks
from cellcensus.sinks.exports import date_text, hour_text


@pytest.fixture()
def setting(spark):
    changed = []

    def change(key, value):
        changed.append((key, spark.conf.get(key)))
        spark.conf.set(key, value)

    yield change
    for key, value in changed:
        spark.conf.set(key, value)


def test_hours_keep_their_text_where_clocks_change(spark, setting):
    setting("spark.sql.session.timeZone", "Europe/Tallinn")
    hours = spark.sql("select timestamp_ntz'2024-03-31 03:00:00' as h union all select timestamp_ntz'2024-03-31 04:00:00'")
    got = hours.select(hour_text(F.col("h")), date_text(F.to_date("h"))).collect()
    assert sorted(map(tuple, got)) == [("2024-03-31 03:00:00", "2024-03-31"), ("2024-03-31 04:00:00", "2024-03-31")]


def test_a_line_break_after_a_time_or_date_is_no_time(spark):
    times = ["2024-10-21T10:00:00Z", "2024-10-21 10:00", "2024-10-21"]
    rows = spark.createDataFrame([(t + end,) for t in times for end in ("", "\n")], "t string")
    got = {r.t: (r.at, r.day) for r in rows.select("t", parse_iso_timestamp(F.col("t")).alias("at"), parse_plan_date(F.col("t")).alias("day")).collect()}
    assert all(got[t][0] is not None and got[t][1] == dt.date(2024, 10, 21) for t in times)
    assert all(got[t + "\n"] == (None, None) for t in times)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_missing_parts_have_no_count(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert spark.sql("select cast(null as array<int>) as parts").select(part_count(F.col("parts"))).first()[0] is None


def test_one_bad_coordinate_counts_beside_a_missing_one(spark):
    events = spark.createDataFrame([], "id long, user_id binary, cell_id string, timestamp timestamp_ntz, date date")
    cells = [("a", 91.0, None), ("b", None, float("nan")), ("c", None, None), ("d", -90.0, 180.0), ("e", 0.0, -181.0)]
    cells = spark.createDataFrame([(*c, dt.date(2024, 1, 1)) for c in cells], "cell_id string, latitude double, longitude double, date date")
    got = {(r.table_name, r.check): r.violation_count for r in stored_table_checks(events, cells).collect()}
    assert got["mobile_network_cells", "position out of range"] == 3
