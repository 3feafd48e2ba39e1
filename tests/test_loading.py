"""Delivery scans, daily loads in each mode, and the resumable backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from cellcensus.operators.checks import plan_cell_checks
from cellcensus.sources.deliveries import day_directory

DAY1, DAY2 = dt.date(2024, 1, 1), dt.date(2024, 1, 15)
EV = "user_id binary, cell_id string, timestamp string"
CE = "cell_id string, latitude double, longitude double, date string"


def write_day(spark, root, day, rows, schema, sub=""):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(day_directory(root, day) + sub)


def counts(df):
    return {r.table_name: (r.read_count, r.loaded_count, r.rejected_count) for r in df.collect()}


def test_lean_plan_acceptance_equals_full_checks(spark, data_root):
    from cellcensus.operators.checks import accepted_plan_cells

    for folder in ("sf0.01", "odd"):
        raw = spark.read.parquet(str(data_root / folder / "raw_cells.parquet"))
        stored = spark.read.parquet(str(data_root / folder / "stored_cells.parquet"))
        full = plan_cell_checks(raw, stored).where("accepted").select("cell_id", "latitude", "longitude", "date")
        lean = accepted_plan_cells(raw, stored)
        assert sorted(map(tuple, full.collect())) == sorted(map(tuple, lean.collect()))
