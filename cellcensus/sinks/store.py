"""The stored tables: seed tables plus the loads written under a store folder.

Layout under the store folder::

    events/load_day=D/run=R/date=E/*.parquet     mobile_network_events, by event date
    cells/load_day=D/run=R/*.parquet             mobile_network_cells
    units/*.parquet                              local_admin_units
    cell_units/units=U/run=R/*.parquet           the units around each cell, for unit table U
    unit_days/run=R/*.parquet                    sketches of the users of each unit and date
    rejected/{events,cells,units}/...            rejected rows with their reasons
    progress/delivery_day=D/*.parquet            counts of each completed backfill day
    id_marks/run=R/*.parquet                     highest event id each load wrote

Every write is first conformed to the stored table's schema (column order and
types; a missing column fails the write). Each load writes under its own
delivery day and run, so appending a day twice
keeps both loads, and replacing a day overwrites only that day's folder. A day's
folder can hold events of many dates, since late events arrive with later
deliveries; inside it, events are partitioned by event date so date filters
prune files. Seed tables (events and cells loaded before this store existed)
are read in place and never written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcensus.schemas import STORED_CELLS, STORED_EVENTS, STORED_UNITS
from cellcensus.sources.deliveries import is_missing_path

_LOAD_COLUMNS = [T.StructField("load_day", T.DateType()), T.StructField("run", T.StringType())]

EVENT_FILES = T.StructType(
    [f for f in STORED_EVENTS.fields if f.name != "date"]
    + _LOAD_COLUMNS
    + [T.StructField("date", T.DateType())]
)
CELL_FILES = T.StructType(STORED_CELLS.fields + _LOAD_COLUMNS)
CELL_UNITS = T.StructType(
    [f for f in STORED_CELLS.fields if f.name != "date"] + [T.StructField("lau_id", T.StringType()), T.StructField("lau_name", T.StringType())]
)
UNIT_DAYS = T.StructType(
    [
        T.StructField("lau_id", T.StringType()),
        T.StructField("lau_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("users", T.BinaryType()),
    ]
)
_MARKS = T.StructType([T.StructField("max_id", T.LongType()), T.StructField("run", T.StringType())])


#: Micro-batches of a stream write runs named ``stream-N`` and share one id mark.
STREAM_RUN = "stream"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], schema)
        raise


class Store:
    """Stored events, cells and units: optional seed tables plus a writable store folder."""

    def __init__(self, root: str, seed_events: str | None = None, seed_cells: str | None = None):
        self.root = root.rstrip("/")
        self.seed_events = seed_events
        self.seed_cells = seed_cells

    # paths ----------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def day_path(self, table: str, day: dt.date) -> str:
        return self.path(table, f"load_day={day.isoformat()}")

    # reads ----------------------------------------------------------
    def loaded_events(self, spark: SparkSession) -> DataFrame:
        """Events written by loads into this store, with ``load_day`` and ``run``."""
        return _read_or_empty(spark, self.path("events"), EVENT_FILES)

    def loaded_cells(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.path("cells"), CELL_FILES)

    def events(self, spark: SparkSession) -> DataFrame:
        """The stored event table: ``id, user_id, cell_id, timestamp, date``."""
        cols = STORED_EVENTS.fieldNames()
        loaded = self.loaded_events(spark).select(*cols)
        if self.seed_events:
            return spark.read.parquet(self.seed_events).select(*cols).unionByName(loaded)
        return loaded

    def cells(self, spark: SparkSession, excluding_day: dt.date | None = None) -> DataFrame:
        """The stored cell table, optionally without the cells an earlier load of one day wrote."""
        cols = STORED_CELLS.fieldNames()
        loaded = self.loaded_cells(spark)
        if excluding_day is not None:
            loaded = loaded.where(F.col("load_day") != F.lit(excluding_day))
        loaded = loaded.select(*cols)
        if self.seed_cells:
            return spark.read.parquet(self.seed_cells).select(*cols).unionByName(loaded)
        return loaded

    def units(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.path("units"), STORED_UNITS)

    def events_by_load(self, spark: SparkSession) -> DataFrame:
        """The stored events with ``load_day``, the delivery day whose load wrote them; null for seed events."""
        loaded = self.loaded_events(spark).drop("run")
        if self.seed_events:
            return spark.read.parquet(self.seed_events).withColumn("load_day", F.lit(None).cast("date")).select(*loaded.columns).unionByName(loaded)
        return loaded

    def cells_by_load(self, spark: SparkSession) -> DataFrame:
        """The stored cells with ``load_day``, the delivery day whose load wrote them; null for seed cells."""
        loaded = self.loaded_cells(spark).drop("run")
        if self.seed_cells:
            return spark.read.parquet(self.seed_cells).withColumn("load_day", F.lit(None).cast("date")).select(*loaded.columns).unionByName(loaded)
        return loaded

    def located_cells(self, spark: SparkSession) -> DataFrame:
        """Cells that were looked up in the present unit table, one row for each unit around them.

        ``lau_id`` and ``lau_name`` are null for a cell in no unit. A rewritten unit table with
        other content starts an empty table.
        """
        return _read_or_empty(spark, self.path("cell_units", f"units={self._units_mark(spark)}"), CELL_UNITS)

    def _units_mark(self, spark: SparkSession) -> str:
        """A name for the content of the unit table, whatever the order of its rows."""
        row = self.units(spark).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("lau_id", "lau_name", "country_code", "geometry")).alias("h")).first()
        return f"{row['n']}-{(row['h'] or 0) & (1 << 64) - 1:016x}"

    def max_event_id(self, spark: SparkSession) -> int:
        """Highest stored event id, or 0 for an empty table.

        Each load records the highest id it wrote under ``id_marks/``, and the
        seed table's highest id is recorded the first time it is needed, so a
        daily load reads a few one-row files instead of the whole id column.
        Loads written without a mark are scanned once and marked.
        """
        marks = _read_or_empty(spark, self.path("id_marks"), _MARKS)
        known = {r["run"]: r["max_id"] for r in marks.collect()}
        if self.seed_events and "seed" not in known:
            top = spark.read.parquet(self.seed_events).agg(F.max("id").alias("m")).first()["m"]
            self._write_mark(spark, "seed", top)
            known["seed"] = top
        unmarked = self.loaded_events(spark).where(~F.col("run").isin(*known.keys()) if known else F.lit(True))
        if STREAM_RUN in known:
            # One mark covers all micro-batches; an unfinished one is written again when its stream resumes.
            unmarked = unmarked.where(~F.col("run").startswith(f"{STREAM_RUN}-"))
        for r in unmarked.groupBy("run").agg(F.max("id").alias("m")).collect():
            self._write_mark(spark, r["run"], r["m"])
            known[r["run"]] = r["m"]
        values = [int(v) for v in known.values() if v is not None]
        return max(values) if values else 0

    def _write_mark(self, spark: SparkSession, run: str, max_id: int | None) -> None:
        spark.createDataFrame([(max_id,)], "max_id long").coalesce(1).write.mode("overwrite").parquet(
            self.path("id_marks", f"run={run}")
        )

    def record_mark(self, spark: SparkSession, run: str, max_id: int | None) -> None:
        """Record the highest id a finished load wrote, when the load already knows it."""
        self._write_mark(spark, run, max_id)

    # writes ---------------------------------------------------------
    @staticmethod
    def new_run() -> str:
        return uuid.uuid4().hex[:12]

    def write_events(self, events: DataFrame, day: dt.date, run: str, replace: bool) -> str:
        """Write one load's events in one job; ``replace`` overwrites every earlier load of that day.

        Files become visible when the whole job commits, so a failed load leaves
        no events behind, and ids assigned above this write are unique.
        """
        target = self.day_path("events", day)
        cols = [c for c in STORED_EVENTS.fieldNames() if c != "date"] + ["date"]
        (
            events.to(STORED_EVENTS)
            .select(*cols)
            .withColumn("run", F.lit(run))
            .write.mode("overwrite" if replace else "append")
            .partitionBy("run", "date")
            .parquet(target)
        )
        return f"{target}/run={run}"

    def write_cells(self, cells: DataFrame, day: dt.date, run: str, replace: bool) -> str:
        target = self.day_path("cells", day)
        (
            cells.to(STORED_CELLS)
            .withColumn("run", F.lit(run))
            .write.mode("overwrite" if replace else "append")
            .partitionBy("run")
            .parquet(target)
        )
        return f"{target}/run={run}"

    def write_located_cells(self, located: DataFrame, run: str) -> None:
        """Add cells to the lookup of the present unit table."""
        located.to(CELL_UNITS).write.parquet(self.path("cell_units", f"units={self._units_mark(located.sparkSession)}", f"run={run}"))

    def add_unit_days(self, summaries: DataFrame, run: str) -> None:
        """Add the summaries of newly loaded events; those already stored stay as they are."""
        summaries.write.parquet(self.path("unit_days", f"run={run}"))

    def unit_days(self, spark: SparkSession) -> DataFrame:
        """Summaries of the users of each unit and date, one from each load that brought some."""
        return _read_or_empty(spark, self.path("unit_days"), UNIT_DAYS)

    def write_units(self, units: DataFrame) -> str:
        target = self.path("units")
        units.to(STORED_UNITS).write.mode("overwrite").parquet(target)
        return target

    def write_rejected(self, table: str, rows: DataFrame, day: dt.date | None, run: str, replace: bool) -> str:
        base = self.path("rejected", table)
        target = f"{base}/load_day={day.isoformat()}" if day is not None else base
        rows.withColumn("run", F.lit(run)).write.mode("overwrite" if replace else "append").partitionBy(
            "run"
        ).parquet(target)
        return f"{target}/run={run}"

    def record_progress(self, counts: DataFrame, day: dt.date) -> None:
        counts.coalesce(1).write.mode("overwrite").parquet(self.path("progress", f"delivery_day={day.isoformat()}"))

    def progress(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("table_name", T.StringType()),
                T.StructField("read_count", T.LongType()),
                T.StructField("loaded_count", T.LongType()),
                T.StructField("rejected_count", T.LongType()),
                T.StructField("delivery_day", T.DateType()),
            ]
        )
        return _read_or_empty(spark, self.path("progress"), schema)

    def completed_days(self, spark: SparkSession) -> set[dt.date]:
        return {r["delivery_day"] for r in self.progress(spark).select("delivery_day").distinct().collect()}
