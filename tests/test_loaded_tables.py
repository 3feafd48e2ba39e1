"""Loads keep their promises under change, and reports read what loads wrote."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import feature, features_df, rect
from cellcensus.operators.checks import validate_units
from cellcensus.plans import reports
from cellcensus.sinks.store import Store
from cellcensus.sources.deliveries import day_directory
from cellcensus.streaming import jobs

DAY1, DAY2 = dt.date(2024, 1, 10), dt.date(2024, 1, 11)
PLAN = "cell_id string, latitude double, longitude double, date string"


def deliver(spark, root, day, rows, schema, files=1):
    spark.createDataFrame(rows, schema).repartition(files).write.mode("append").parquet(day_directory(root, day))


def test_a_late_plan_file_never_moves_or_removes_a_stored_cell(spark, workdir):
    source, store = f"{workdir}/plans", Store(f"{workdir}/store")

    def stream():
        jobs.run_to_end(jobs.stream_cell_plan_ingest(spark, source, store, f"{workdir}/checkpoint"))
        return {r.cell_id: r.latitude for r in store.cells(spark).collect()}

    deliver(spark, source, DAY1, [("c1", 58.0, 25.0, "2024-01-10")], PLAN)
    assert stream() == {"c1": 58.0}
    deliver(spark, source, DAY2, [("c1", 59.0, 25.0, "2024-01-11"), ("c2", 59.0, 25.0, "2024-01-11")], PLAN)
    assert stream() == {"c1": 58.0, "c2": 59.0}
    deliver(spark, source, DAY1, [("c1", 57.0, 25.0, "2024-01-10"), ("c3", 57.0, 25.0, "2024-01-10")], PLAN)
    assert stream() == {"c1": 58.0, "c2": 59.0, "c3": 57.0}


def test_a_long_country_code_is_rejected(spark):
    rows = [feature("0001", code, "North", "Polygon", [rect(0, 0, 9, 9)]) for code in ("EST",)]
    assert [r.reasons for r in validate_units(features_df(spark, rows), "EST").collect()] == [["country_code too long"]]
