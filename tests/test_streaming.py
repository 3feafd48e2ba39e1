"""Streams over delivery folders equal the batch results, also across a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcensus.operators import analytics as A
from cellcensus.operators.checks import accepted_events, validate_events
from cellcensus.operators.movement import unit_occupancy
from cellcensus.sinks.store import Store
from cellcensus.sources.deliveries import day_directory
from cellcensus.streaming import jobs

EV = "user_id binary, cell_id string, timestamp string, date string, event_type string"
DAYS = [dt.date(2024, 10, 21), dt.date(2024, 10, 22), dt.date(2024, 10, 23)]
ROWS = {
    DAYS[0]: [(b"a", "c1", "2024-10-21 08:00:00"), (b"a", "c1", "2024-10-21 08:00:00"),
              (b"b", "c2", "2024-10-21 08:30:00"), (None, "c1", "2024-10-21 09:00:00"),
              (b"c", "c3", "N/A")],
    DAYS[1]: [(b"a", "c2", "2024-10-22 10:00:00"), (b"b", "c2", "2024-10-21T11:30:00+03:00"),
              (b"d", "c1", "2024-10-21")],
    DAYS[2]: [(b"a", "c1", "2024-09-30 23:59:59"), (b"e", "c4", "2024-10-21 08:10:00"),
              (b"e", "c4" * 200, "2024-10-23 01:00:00")],
}


def deliver(spark, root, day):
    rows = [(u, c, t, None, "DATA") for u, c, t in ROWS[day]]
    spark.createDataFrame(rows, EV).coalesce(1).write.parquet(day_directory(root, day))


def all_raw(spark):
    rows = [(u, c, t, None, "DATA", d.year, d.month, d.day) for d in DAYS for u, c, t in ROWS[d]]
    return spark.createDataFrame(rows, EV + ", year int, month int, day int")


def bag(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def folders(workdir):
    return {k: f"{workdir}/{k}" for k in ("src", "log", "ck", "out", "store")}


def test_users_per_hour_survives_restart(spark, folders):
    deliver(spark, folders["src"], DAYS[0])
    jobs.run_to_end(jobs.stream_users_per_hour(spark, folders["src"], folders["log"], folders["ck"]))
    for day in DAYS[1:]:
        deliver(spark, folders["src"], day)
    jobs.run_to_end(jobs.stream_users_per_hour(spark, folders["src"], folders["log"], folders["ck"]))
    schema = T.StructType([T.StructField("hour", T.TimestampNTZType()), T.StructField("user_count", T.LongType())])
    got = jobs.read_latest_counts(spark, folders["log"], ["hour"], "user_count", schema)
    want = A.users_per_hour(accepted_events(all_raw(spark)))
    assert bag(got, "hour", "user_count") == bag(want, "hour", "user_count")
    compact = jobs.compact_update_log(spark, folders["log"], ["hour"], "user_count", schema, folders["out"])
    assert bag(compact, "hour", "user_count") == bag(want, "hour", "user_count")


def test_events_and_locations_streams(spark, folders):
    for day in DAYS:
        deliver(spark, folders["src"], day)
    jobs.run_to_end(jobs.stream_events_per_hour(spark, folders["src"], folders["log"] + "/e", folders["ck"] + "/e"))
    jobs.run_to_end(jobs.stream_locations_per_user(spark, folders["src"], folders["log"] + "/l", folders["ck"] + "/l"))
    accepted = accepted_events(all_raw(spark))
    e_schema = T.StructType([T.StructField("hour", T.TimestampNTZType()), T.StructField("event_count", T.LongType())])
    got = jobs.read_latest_counts(spark, folders["log"] + "/e", ["hour"], "event_count", e_schema)
    assert bag(got, "hour", "event_count") == bag(A.events_per_hour(accepted), "hour", "event_count")
    l_schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("user_id", T.BinaryType()),
                             T.StructField("location_count", T.LongType())])
    got = jobs.read_latest_counts(spark, folders["log"] + "/l", ["date", "user_id"], "location_count", l_schema)
    want = A.locations_per_user(accepted)
    assert bag(got, "date", "user_id", "location_count") == bag(want, "date", "user_id", "location_count")


def test_event_ingest_and_quarantine_lose_nothing_across_restart(spark, folders):
    store = Store(folders["store"])
    deliver(spark, folders["src"], DAYS[0])
    jobs.run_to_end(jobs.stream_event_ingest(spark, folders["src"], store, folders["ck"] + "/i"))
    jobs.run_to_end(jobs.stream_reject_quarantine(spark, folders["src"], folders["out"], folders["ck"] + "/q"))
    for day in DAYS[1:]:
        deliver(spark, folders["src"], day)
    jobs.run_to_end(jobs.stream_event_ingest(spark, folders["src"], store, folders["ck"] + "/i"))
    jobs.run_to_end(jobs.stream_reject_quarantine(spark, folders["src"], folders["out"], folders["ck"] + "/q"))
    events = store.events(spark)
    want = accepted_events(all_raw(spark))
    assert bag(events, "user_id", "cell_id", "timestamp", "date") == bag(want, "user_id", "cell_id", "timestamp", "date")
    assert events.select("id").distinct().count() == events.count()
    quarantined = spark.read.parquet(folders["out"])
    rejected = validate_events(all_raw(spark)).where(F.size("reasons") > 0)
    assert quarantined.count() == rejected.count() == 3
    assert bag(quarantined, "timestamp") == [("2024-10-21 09:00:00",), ("2024-10-23 01:00:00",), ("N/A",)]


def test_cell_stream_checks_a_day_split_over_files(spark, folders):
    ce = "cell_id string, latitude double, longitude double, date string"
    day = DAYS[0]
    spark.createDataFrame([("c1", 58.0, 25.0, "2024-10-21"), ("c2", 58.1, 25.1, "2024-10-21")], ce).coalesce(1).write.mode(
        "append"
    ).parquet(day_directory(folders["src"], day))
    spark.createDataFrame([("c2", 58.2, 25.2, "2024-10-21"), ("c3", 58.3, 25.3, "2024-10-21")], ce).coalesce(1).write.mode(
        "append"
    ).parquet(day_directory(folders["src"], day))
    store = Store(folders["store"])
    jobs.run_to_end(jobs.stream_cell_plan_ingest(spark, folders["src"], store, folders["ck"]))
    assert sorted(r.cell_id for r in store.cells(spark).collect()) == ["c1", "c3"]


def test_unit_stream_equals_batch(spark, folders):
    from builders import feature, features_df, rect
    from cellcensus.operators import spatial as S
    from cellcensus.operators.checks import accepted_units

    for day in DAYS:
        deliver(spark, folders["src"], day)
    cells = spark.createDataFrame(
        [("c1", 59.44, 24.75), ("c2", 59.42, 24.80), ("c3", 58.38, 26.72), ("c4", 58.39, 24.50)],
        "cell_id string, latitude double, longitude double",
    )
    units = accepted_units(features_df(spark, [
        feature("0001", "EE", "North", "Polygon", [rect(5140000, 4110000, 5170000, 4140000)]),
        feature("0002", "EE", "South", "Polygon", [rect(5280000, 4020000, 5300000, 4050000)]),
    ]))
    lookup = S.cells_in_units(cells, units)
    jobs.run_to_end(jobs.stream_unique_users_per_unit(spark, folders["src"], lookup, folders["log"], folders["ck"]))
    schema = T.StructType([T.StructField("lau_id", T.StringType()), T.StructField("lau_name", T.StringType()),
                           T.StructField("date", T.DateType()), T.StructField("unique_user_count", T.LongType())])
    got = jobs.read_latest_counts(spark, folders["log"], ["lau_id", "lau_name", "date"], "unique_user_count", schema)
    want = A.unit_user_counts(accepted_events(all_raw(spark)), lookup)
    cols = ("lau_id", "lau_name", "date", "unique_user_count")
    assert bag(got, *cols) == bag(want, *cols) and got.count() > 0


def test_unit_occupancy_ignores_late_events_and_survives_restart(spark, folders):
    # Made-up places: c1 and c2 lie in one unit each, c4 in both, c3 in none.
    lookup = spark.createDataFrame([("c1", "1"), ("c2", "2"), ("c4", "1"), ("c4", "2")], "cell_id string, lau_id string")
    units = spark.createDataFrame([("1", "One"), ("2", "Two"), ("3", "Three")], "lau_id string, lau_name string")

    def run(hours=24):
        jobs.run_to_end(jobs.stream_unit_occupancy(spark, folders["src"], lookup, units, folders["out"], folders["ck"], hours))
        return {r.lau_id: r.user_count for r in jobs.read_unit_occupancy(spark, folders["out"]).collect()}

    deliver(spark, folders["src"], DAYS[0])
    assert run() == {"1": 1, "2": 1, "3": 0}
    deliver(spark, folders["src"], DAYS[1])
    # a moved to c2; b and d were last seen over 24 hours before.
    assert run() == {"1": 0, "2": 1, "3": 0}
    deliver(spark, folders["src"], DAYS[2])
    # The late event of a doesn't move them back, and e comes too late to count.
    assert run() == {"1": 0, "2": 1, "3": 0}
    times = jobs.read_latest_counts(spark, folders["out"] + "/last_seen", ["user_id", "lau_id"], "last_time", jobs.LAST_SEEN)
    wider = {r.lau_id: r.user_count for r in unit_occupancy(times, units, 48).collect()}
    assert wider == {"1": 2, "2": 3, "3": 0}


def test_unit_occupancy_follows_moves_over_many_batches(spark, folders):
    # Made-up places: c1 and c2 lie in one unit each, c4 in both.
    lookup = spark.createDataFrame([("c1", "1"), ("c2", "2"), ("c4", "1"), ("c4", "2")], "cell_id string, lau_id string")
    units = spark.createDataFrame([("1", "One"), ("2", "Two")], "lau_id string, lau_name string")
    steps = [
        ([(f"u{i}".encode(), "c1", "2024-10-21 08:00:00") for i in range(50)], (50, 0)),
        ([(b"u0", "c2", "2024-10-21 09:00:00"), (b"u1", "c2", "2024-10-21 08:00:00")], (49, 2)),
        ([(b"u0", "c1", "2024-10-21 08:30:00"), (b"u2", "c4", "2024-10-21 10:00:00")], (49, 3)),
        ([(b"u0", "c1", "2024-10-21 11:00:00"), (b"u2", "c1", "2024-10-21 10:00:00")], (50, 2)),
        ([(b"u3", "c3", "2024-10-22 08:30:00")], (2, 1)),
    ]
    for number, (rows, _) in enumerate(steps):
        path = day_directory(folders["src"], DAYS[0] + dt.timedelta(number))
        spark.createDataFrame([(*r, None, "DATA") for r in rows], EV).coalesce(1).write.parquet(path)
    jobs.run_to_end(jobs.stream_unit_occupancy(spark, folders["src"], lookup, units, folders["out"], folders["ck"], files_per_trigger=1))
    counts = {(r.batch_id, r.lau_id): r.user_count for r in spark.read.parquet(folders["out"] + "/counts").collect()}
    assert counts == {(n, u): c for n, (_, both) in enumerate(steps) for u, c in zip("12", both)}
    # A batch logs the moves of its own users only.
    moves = spark.read.parquet(folders["out"] + "/moves").groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in moves} == {0: 50, 1: 3, 2: 3, 3: 2}
