"""Plan shape of the flagship: no Python, no cartesian product, date filters reach the scan."""

from __future__ import annotations

import contextlib
import io

from cellcensus.plans import reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_flagship_plan_is_all_jvm_and_equi_joins(spark, sf001):
    plan = plan_text(reports.unique_users_per_admin_unit(spark, sf001))
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_spatial_join_has_no_nested_loop(spark, sf001):
    plan = plan_text(reports.cells_in_units(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_date_parameter_reaches_the_event_scan(spark, sf001):
    df = reports.unit_users_on_date(spark, sf001, day="2024-10-18")
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if "stored_events" in line and "PushedFilters" in line]
    assert scans and all("date" in line.split("PushedFilters")[1] for line in scans)
    assert df.count() > 0


def test_duplicate_report_compares_a_bounded_number_of_rows_a_task(spark, monkeypatch):
    from cellcensus.operators import delivery_quality as Q

    monkeypatch.setattr(Q, "ROWS_A_TASK", 10)
    rows = [(None if i % 7 == 0 else bytes([i % 50]), "c1", None, None, "DATA", 2024, 10, 21 + i % 2) for i in range(200)]
    raw = spark.createDataFrame(rows, "user_id binary, cell_id string, timestamp string, date string, event_type string, year int, month int, day int")
    report = Q.duplicate_delivery_report(raw)
    want = {d: (100, len({r for r in rows if r[7] == d})) for d in (21, 22)}
    assert {r.delivery_day.day: (r.row_count, r.distinct_row_count) for r in report.collect()} == want
    plan = report._jdf.queryExecution().executedPlan().toString()
    rows_dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert rows_dealt and all(", 21), REPARTITION_BY_NUM" in line for line in rows_dealt)
