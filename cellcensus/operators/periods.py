"""Distinct users over any period of dates, from one small sketch for each unit and date.

Daily counts cannot be added up, since a user may come on several days. Sketches can be
merged: a period's is the union of its days'. They are estimates, within about 1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.operators.analytics import SKETCH_BITS
from cellcensus.session import broadcast_if_small


def unit_day_summaries(events: DataFrame, cell_units: DataFrame) -> DataFrame:
    """``lau_id, lau_name, date, users``: a sketch of the users seen in each unit on each date."""
    lookup = broadcast_if_small(cell_units.select("cell_id", "lau_id", "lau_name"), F.octet_length("cell_id") + F.lit(320))
    seen = events.select("date", "user_id", "cell_id").join(lookup, "cell_id")
    return seen.groupBy("lau_id", "lau_name", "date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def unit_users_any_period(summaries: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``lau_id, lau_name, first_date, last_date, user_count`` for every period between two of ``dates``.

    A unit and date may have several summaries, one from each load that brought events of it. A
    period in which a unit had no user has no row. For each first date the sketches are merged
    day by day, so each period costs one merge, however long it is.
    """
    days = summaries.groupBy("lau_id", "lau_name", "date").agg(F.hll_union_agg("users").alias("users"))
    listed = F.array(*(F.lit(d) for d in dates)) if dates else F.array().cast("array<date>")
    grid = summaries.select("lau_id", "lau_name").distinct().select("lau_id", "lau_name", F.explode(listed).alias("date"))
    filled = grid.join(days, ["lau_id", "lau_name", "date"], "left")
    filled = filled.select("lau_id", "lau_name", F.col("date").alias("last_date"), "users", F.explode(listed).alias("first_date")).where("first_date <= last_date")
    so_far = Window.partitionBy("lau_id", "lau_name", "first_date").orderBy("last_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = filled.select("lau_id", "lau_name", "first_date", "last_date", F.count("users").over(so_far).alias("days"), F.hll_union_agg("users").over(so_far).alias("merged"))
    return counted.where("days > 0").select("lau_id", "lau_name", "first_date", "last_date", F.hll_sketch_estimate("merged").alias("user_count"))
