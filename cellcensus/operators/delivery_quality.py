"""Reports on the delivered data itself: lateness, repeats, rejections and moved cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.operators.checks import accepted_events, plan_cell_checks, too_long, validate_events, validate_units
from cellcensus.schemas import CELL_ID_MAX, DEFAULT_COUNTRY
from cellcensus.sources.deliveries import delivery_day_column

#: Delivered rows that one task compares at a time, on average.
ROWS_A_TASK = 500_000


def late_event_summary(raw_events: DataFrame) -> DataFrame:
    """``delivery_day, lateness_days, event_count`` over accepted events.

    Lateness is the delivery day minus the event's UTC date; negative when the
    event is dated after its delivery.
    """
    ok = accepted_events(raw_events.withColumn("delivery_day", delivery_day_column()), keep=("delivery_day",))
    return ok.groupBy(
        "delivery_day", F.datediff("delivery_day", "date").cast("int").alias("lateness_days")
    ).agg(F.count(F.lit(1)).alias("event_count"))


def duplicate_delivery_report(raw_events: DataFrame) -> DataFrame:
    """``delivery_day, row_count, distinct_row_count, duplicate_count`` per delivery day.

    Rows compare on every delivered column, nulls equal to nulls. Most rows are distinct, so
    grouping them where they are read would hold whole file splits in memory. They are dealt
    to tasks of about ``ROWS_A_TASK`` rows instead, as many tasks as the table needs. A row that
    repeats very often streams through one task, which keeps it once.
    """
    cols = raw_events.columns
    tasks = raw_events.count() // ROWS_A_TASK + 1
    groups = raw_events.repartition(tasks, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_day = groups.groupBy(delivery_day_column().alias("delivery_day")).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_row_count")
    )
    return per_day.withColumn("duplicate_count", F.col("row_count") - F.col("distinct_row_count"))


def rejection_summary(
    raw_events: DataFrame,
    raw_cells: DataFrame,
    features: DataFrame,
    stored_cells: DataFrame,
    country_code: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """``delivery_day, table_name, reason, rejected_count`` over the whole delivery window.

    Cells already stored are judged against the stored plan plus the cells
    accepted on earlier delivery days; units are counted once, with a null day.
    A row with two reasons counts under both.
    """
    ev = validate_events(
        raw_events.withColumn("delivery_day", delivery_day_column()), keep=("delivery_day",)
    ).select("delivery_day", F.lit("events").alias("table_name"), "reasons")
    ce = plan_cell_checks(raw_cells, stored_cells).select(
        "delivery_day", F.lit("cells").alias("table_name"), "reasons"
    )
    un = validate_units(features, country_code).select(
        F.lit(None).cast("date").alias("delivery_day"), F.lit("units").alias("table_name"), "reasons"
    )
    rows = ev.unionByName(ce).unionByName(un)
    return (
        rows.select("delivery_day", "table_name", F.explode("reasons").alias("reason"))
        .groupBy("delivery_day", "table_name", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
    )


def cell_position_changes(raw_cells: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """Plan rows that place a stored cell somewhere else than its stored position.

    One row per cell and delivery day; when a day lists the cell at several
    other positions, the smallest latitude, then longitude, is reported.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    plan = raw_cells.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)).select(
        "cell_id", delivery_day_column().alias("delivery_day"), "latitude", "longitude"
    )
    stored = stored_cells.select(
        "cell_id",
        F.col("latitude").alias("stored_latitude"),
        F.col("longitude").alias("stored_longitude"),
    )
    moved = plan.join(stored, "cell_id").where(
        ~(F.col("latitude") == F.col("stored_latitude")) | ~(F.col("longitude") == F.col("stored_longitude"))
    )
    return (
        moved.groupBy("cell_id", "delivery_day", "stored_latitude", "stored_longitude")
        .agg(F.min(F.struct("latitude", "longitude")).alias("p"))
        .select(
            "cell_id",
            "delivery_day",
            "stored_latitude",
            "stored_longitude",
            F.col("p.latitude").alias("plan_latitude"),
            F.col("p.longitude").alias("plan_longitude"),
        )
    )


def cell_position_history(raw_cells: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """``cell_id, version, latitude, longitude, valid_from, valid_to``: where each cell stood, and when.

    A cell starts at its stored position, whose ``valid_from`` is null, and follows the daily
    plans by delivery day. A plan row counts if it is the only one of its cell that day and has
    a valid position. The last period has no ``valid_to``. A cell has one row a day at most, so
    the history of one cell is short at any data size.
    """
    plan = (
        raw_cells.where(F.col("cell_id").isNotNull() & ~too_long(F.col("cell_id"), CELL_ID_MAX))
        .groupBy("cell_id", delivery_day_column().alias("valid_from"))
        .agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("latitude", "longitude")).alias("at"))
        .where((F.col("n") == 1) & F.col("at.latitude").between(-90, 90) & F.col("at.longitude").between(-180, 180))
        .select("cell_id", "valid_from", "at")
    )
    stored = stored_cells.select("cell_id", F.lit(None).cast("date").alias("valid_from"), F.struct("latitude", "longitude").alias("at"))
    in_time = Window.partitionBy("cell_id").orderBy("valid_from")
    listed = stored.unionByName(plan).withColumn("previous", F.lag("at").over(in_time))
    periods = listed.where(F.col("previous").isNull() | (F.col("at") != F.col("previous")))
    return periods.select(
        "cell_id",
        F.row_number().over(in_time).alias("version"),
        "at.latitude",
        "at.longitude",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"),
    )
