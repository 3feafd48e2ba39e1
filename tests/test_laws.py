"""Laws the reports obey on the warehouse tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellcensus.catalog import Warehouse
from cellcensus.plans import reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_and_mobility_laws(spark, data_root, folder):
    base = str(data_root / folder)
    events = Warehouse(base).stored_events(spark)
    per_hour = {r.hour: r.event_count for r in reports.events_per_hour(spark, base).collect()}
    assert sum(per_hour.values()) == events.count()
    users = {r.hour: r.user_count for r in reports.users_per_hour(spark, base).collect()}
    assert users.keys() == per_hour.keys() and all(users[h] <= per_hour[h] for h in users)
    loc_rows = reports.locations_per_user(spark, base).count()
    hist = reports.location_count_histogram(spark, base).agg(F.sum("user_count")).first()[0]
    assert hist == loc_rows
    raw_hist = reports.raw_location_count_histogram(spark, base).agg(F.sum("user_count")).first()[0]
    assert raw_hist == reports.raw_locations_per_user(spark, base).count()


def test_unit_maps_have_one_row_per_unit_and_date(spark, sf001):
    units = reports.stored_units(spark, sf001).count()
    day_map = reports.unit_map_dataset(spark, sf001)
    assert day_map.count() == units == day_map.select("lau_id").distinct().count()
    dates = Warehouse(sf001).stored_events(spark).select("date").distinct().count()
    assert reports.unit_map_all_days(spark, sf001).count() == units * dates
    assert reports.cells_per_unit(spark, sf001).count() == units


def test_unknown_cells_and_joins_agree(spark, sf001):
    unknown = reports.events_at_unknown_cells(spark, sf001).agg(F.sum("event_count"), F.sum("unknown_count")).first()
    joined = reports.events_with_cells(spark, sf001).count()
    assert unknown[0] - unknown[1] == joined
