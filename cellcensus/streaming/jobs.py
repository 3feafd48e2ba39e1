"""Structured Streaming jobs over raw deliveries as they land.

Sources are delivery folders (``year=Y/month=M/day=D/*.parquet`` or plain
Parquet files) read as a file stream in arrival order; ``files_per_trigger``
bounds a micro-batch. Every job keeps its progress in a checkpoint folder, so a
restart resumes after the last committed micro-batch.

Aggregates keep late rows: there is no watermark, because an event may arrive
a month after it happened and must still count. Exact distinct counts keep
the distinct keys in the state store (use the RocksDB state store provider for
large state). Each micro-batch writes only the groups it changed, to an
append-only update log under ``batch_id=N``; a retried batch overwrites its own
folder, so nothing is doubled. Counts never decrease, so the current value of
a group is the largest logged value (see ``read_latest_counts``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellcensus.functions.timeparse import hour_of
from cellcensus.operators import checks as C
from cellcensus.operators.movement import unit_moves, unit_occupancy, within_hours
from cellcensus.plans.loading import assign_event_ids
from cellcensus.schemas import RAW_CELLS, RAW_EVENTS
from cellcensus.session import broadcast_if_small, materialize
from cellcensus.sinks.store import STREAM_RUN, Store
from cellcensus.sources.deliveries import delivery_day_column, is_missing_path, scan_day

#: Files that a micro-batch takes at most, unless a job is told otherwise.
FILES_PER_TRIGGER = 1000

# ---------------------------------------------------------------- sources


def delivery_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType = RAW_EVENTS,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """A file stream over a delivery folder, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("pathGlobFilter", "*.parquet")
        .parquet(source)
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- update logs


def _log_updates(log_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    return write


def _read_log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(log_path)


def read_latest_counts(
    spark: SparkSession, log_path: str, keys: list[str], value: str, schema: T.StructType
) -> DataFrame:
    """Current counts from an update log: the largest logged value per group."""
    try:
        log = _read_log(spark, log_path, schema)
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], schema)
        raise
    return log.groupBy(*keys).agg(F.max(value).alias(value)).select(*schema.fieldNames())


def compact_update_log(
    spark: SparkSession, log_path: str, keys: list[str], value: str, schema: T.StructType, output: str
) -> DataFrame:
    """Write the current counts of an update log as a table and return it read back.

    Readers can then use the compact table instead of folding the whole log;
    the log itself stays untouched, so compaction can run while the stream does.
    """
    read_latest_counts(spark, log_path, keys, value, schema).write.mode("overwrite").parquet(output)
    return spark.read.schema(schema).parquet(output)


def _accepted(stream: DataFrame) -> DataFrame:
    return C.accepted_events(stream)


def stream_events_per_hour(
    spark: SparkSession, source: str, log_path: str, checkpoint: str, available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Maintain accepted events per calendar hour, late rows included."""
    agg = _accepted(delivery_stream(spark, source, files_per_trigger=files_per_trigger)).groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return _start(agg.writeStream.outputMode("update").foreachBatch(_log_updates(log_path)), checkpoint, available_now)


def stream_users_per_hour(
    spark: SparkSession, source: str, log_path: str, checkpoint: str, available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Maintain exact distinct users per calendar hour, however late the events arrive."""
    pairs = _accepted(delivery_stream(spark, source, files_per_trigger=files_per_trigger)).select(
        hour_of(F.col("timestamp")).alias("hour"), "user_id"
    ).dropDuplicates(["hour", "user_id"])
    agg = pairs.groupBy("hour").agg(F.count(F.lit(1)).alias("user_count"))
    return _start(agg.writeStream.outputMode("update").foreachBatch(_log_updates(log_path)), checkpoint, available_now)


def stream_locations_per_user(
    spark: SparkSession, source: str, log_path: str, checkpoint: str, available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Maintain exact distinct cells per user and event date."""
    triples = _accepted(delivery_stream(spark, source, files_per_trigger=files_per_trigger)).select("date", "user_id", "cell_id").dropDuplicates(
        ["date", "user_id", "cell_id"]
    )
    agg = triples.groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("location_count"))
    return _start(agg.writeStream.outputMode("update").foreachBatch(_log_updates(log_path)), checkpoint, available_now)


def stream_unique_users_per_unit(
    spark: SparkSession,
    source: str,
    cell_units: DataFrame,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Maintain exact distinct users per unit and event date against a static cell-to-unit lookup.

    The lookup is materialized once in the shared checkpoint folder before the
    stream starts and joined to each micro-batch as a static table (broadcast
    when its measured size allows), so the spatial join never reruns per batch.
    """
    lookup = materialize(cell_units.select("cell_id", "lau_id", "lau_name"))
    lookup = broadcast_if_small(
        lookup, F.octet_length("cell_id") + F.octet_length("lau_id") + F.octet_length("lau_name") + F.lit(32)
    )
    located = (
        _accepted(delivery_stream(spark, source, files_per_trigger=files_per_trigger))
        .select("cell_id", "date", "user_id")
        .join(lookup, "cell_id")
        .select("lau_id", "lau_name", "date", "user_id")
        .dropDuplicates(["lau_id", "date", "user_id"])
    )
    agg = located.groupBy("lau_id", "lau_name", "date").agg(F.count(F.lit(1)).alias("unique_user_count"))
    return _start(agg.writeStream.outputMode("update").foreachBatch(_log_updates(log_path)), checkpoint, available_now)


LAST_SEEN = T.StructType(
    [T.StructField("user_id", T.BinaryType()), T.StructField("lau_id", T.StringType()), T.StructField("last_time", T.TimestampNTZType())]
)
MOVES = T.StructType([*LAST_SEEN.fields, T.StructField("change", T.IntegerType())])


def stream_unit_occupancy(
    spark: SparkSession, source: str, cell_units: DataFrame, units: DataFrame, output: str, checkpoint: str, hours: int = 24,
    available_now: bool = True, files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Keep a count of the users who are now in each unit (see ``unit_occupancy``).

    Each micro-batch logs when it saw each user in each unit under ``last_seen``, and under
    ``moves`` which units users came into and left by that. The counts that then hold are sums of
    these moves, so a batch looks up and shuffles only its own users, however many others there
    are. It writes them under ``counts``; ``read_unit_occupancy`` reads the newest.

    A user's latest time only moves forward, so late and repeated events change nothing. A start
    derives its first moves from all of ``last_seen``, and a retried batch writes its logs again.
    """
    lookup = materialize(cell_units.select("cell_id", "lau_id"))
    lookup = broadcast_if_small(lookup, F.octet_length("cell_id") + F.octet_length("lau_id") + F.lit(32))
    units = materialize(units.select("lau_id", "lau_name"))
    accepted = _accepted(delivery_stream(spark, source, files_per_trigger=files_per_trigger))
    # Events outside all units stay, because they too tell what time it is.
    seen = accepted.select("user_id", "cell_id", "timestamp").join(lookup, "cell_id", "left")
    log = f"{output}/last_seen"
    run: dict[str, str | None] = {"moves": None, "newest": None}

    def write(batch: DataFrame, batch_id: int) -> None:
        _log_updates(log)(batch.groupBy("user_id", "lau_id").agg(F.max("timestamp").alias("last_time")), batch_id)
        times, batch_of = _read_log(spark, log, LAST_SEEN), F.col("batch_id")
        times = times.where(batch_of <= batch_id if run["moves"] is None else batch_of == batch_id)
        newest = F.greatest(F.max("last_time"), F.lit(run["newest"]).cast("timestamp_ntz"))
        run["newest"] = times.agg(newest.cast("string")).first()[0]
        recent = within_hours(run["newest"], hours)
        times, before = times.where(F.col("lau_id").isNotNull() & recent), None
        if run["moves"] is None:
            run["moves"] = f"{output}/moves/start={batch_id}"
        else:
            # Short keys find the users; if two users share one, the other has no new time and doesn't move.
            key = F.xxhash64("user_id").alias("user_key")
            users = broadcast_if_small(times.select(key).distinct(), F.lit(16))
            before = _read_log(spark, run["moves"], MOVES).where((batch_of < batch_id) & (F.col("change") == 1) & recent)
            before = before.select("*", key).join(users, "user_key", "left_semi")
        _log_updates(run["moves"])(unit_moves(times, before), batch_id)
        moves = _read_log(spark, run["moves"], MOVES).where(batch_of <= batch_id)
        _log_updates(f"{output}/counts")(unit_occupancy(moves, units, hours, run["newest"]), batch_id)

    return _start(seen.writeStream.foreachBatch(write), checkpoint, available_now)


def read_unit_occupancy(spark: SparkSession, output: str) -> DataFrame:
    """The counts that the last micro-batch of ``stream_unit_occupancy`` wrote."""
    counts = spark.read.parquet(f"{output}/counts")
    newest = counts.agg(F.max("batch_id")).first()[0]
    return counts.where(F.col("batch_id") == newest).drop("batch_id")


# ---------------------------------------------------------------- ingest


def stream_event_ingest(
    spark: SparkSession, source: str, store: Store, checkpoint: str, available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Continuously load accepted raw events into the store; rejected rows go beside them.

    Each micro-batch overwrites only its own partitions (``run=stream-N``), so
    a retried batch replaces its earlier attempt. Ids continue above the
    highest stored id, which each batch learns from its own write.
    """
    high: dict[str, int | None] = {"id": None}

    def write(batch: DataFrame, batch_id: int) -> None:
        if high["id"] is None:
            high["id"] = store.max_event_id(spark)
        run = F.lit(f"{STREAM_RUN}-{batch_id}").alias("run")
        checked = C.validate_events(batch.withColumn("load_day", delivery_day_column()), keep=("load_day",))
        accepted = assign_event_ids(checked.where(F.size("reasons") == 0).drop("reasons"), high["id"] + 1)
        seen = Observation()
        accepted = accepted.observe(seen, F.max("id").alias("top"))
        _replace_partitions(accepted.select("id", "user_id", "cell_id", "timestamp", "load_day", run, "date"), store.path("events"), "load_day", "run", "date")
        _replace_partitions(checked.where(F.size("reasons") > 0).select("*", run), store.path("rejected", "events"), "load_day", "run")
        if seen.get["top"] is not None:
            high["id"] = seen.get["top"]
            store.record_mark(spark, STREAM_RUN, high["id"])

    events = delivery_stream(spark, source, files_per_trigger=files_per_trigger)
    return _start(events.writeStream.foreachBatch(write), checkpoint, available_now)


def _replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write rows over the partitions they belong to, and leave all others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def stream_cell_plan_ingest(
    spark: SparkSession, source: str, store: Store, checkpoint: str, available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Continuously load delivered cell plans, day by day, the first stored position winning.

    The stream tells which delivery days received files. Each such day is
    checked as a whole, from its complete delivery folder, against all cells
    stored so far, and only new cells are added: a stored cell is never moved
    or removed, also when a late file lists it again. A retried micro-batch
    finds its cells stored and adds nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        days = [r["d"] for r in batch.select(delivery_day_column().alias("d")).distinct().orderBy("d").collect()]
        run = f"{STREAM_RUN}-{batch_id}"
        for day in days:
            checked = C.validate_cells(scan_day(spark, source, day, RAW_CELLS), store.cells(spark))
            rejected = checked.where(F.size("reasons") > 0)
            _replace_partitions(rejected.select("*", F.lit(day).alias("load_day"), F.lit(run).alias("run")), store.path("rejected", "cells"), "load_day", "run")
            store.write_cells(checked.where(F.size("reasons") == 0).drop("reasons"), day, run, replace=False)

    plans = delivery_stream(spark, source, RAW_CELLS, files_per_trigger)
    return _start(plans.writeStream.foreachBatch(write), checkpoint, available_now)


def stream_reject_quarantine(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Continuously set aside rejected raw events, as delivered, with their reasons.

    The Parquet file sink commits each micro-batch exactly once through its own
    log, so a restart neither loses nor doubles a rejected row.
    """
    stream = delivery_stream(spark, source, files_per_trigger=files_per_trigger)
    checked = C.validate_events(
        stream.select("*", F.col("timestamp").alias("raw_timestamp"), delivery_day_column().alias("delivery_day")),
        keep=("raw_timestamp", "delivery_day"),
    )
    rejected = checked.where(F.size("reasons") > 0).select(
        "user_id", "cell_id", F.col("raw_timestamp").alias("timestamp"), "delivery_day", "reasons"
    )
    return _start(rejected.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint, available_now)
