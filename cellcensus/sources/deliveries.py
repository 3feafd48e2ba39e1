"""Raw daily deliveries of events and cell plans.

Deliveries land under ``{root}/year=Y/month=M/day=D/`` (month and day not
zero-padded), possibly with nested folders, ``_SUCCESS`` markers or other
files beside the Parquet files. A delivery table may also be one Parquet
table carrying ``year``, ``month`` and ``day`` columns; both shapes give the
same rows, and a day filter prunes partitions or row groups in either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERY_COLUMNS = ("year", "month", "day")


def day_directory(root: str, day: dt.date) -> str:
    """Directory of one delivery day under a dataset root."""
    return f"{root.rstrip('/')}/year={day.year}/month={day.month}/day={day.day}"


def is_missing_path(exc: AnalysisException) -> bool:
    cond = getattr(exc, "getCondition", lambda: None)() or ""
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(exc)


def read_parquet_tree(
    spark: SparkSession, path: str, schema: T.StructType | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Read every Parquet file under a path, at any depth, as one table.

    Files that do not end in ``.parquet`` are ignored. An absent path, or one
    that holds no Parquet file, reads as an empty table of ``schema``; other
    errors propagate.
    """
    reader = spark.read.options(**(options or {})).option("recursiveFileLookup", "true")
    reader = reader.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if schema is not None and (is_missing_path(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return spark.createDataFrame([], schema)
        raise


def read_deliveries(spark: SparkSession, source: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read every delivery of a dataset: a partitioned directory or one table with delivery columns.

    Only ``*.parquet`` files are read, at any depth below a day's directory.
    """
    return spark.read.options(**(options or {})).option("pathGlobFilter", "*.parquet").parquet(source)


def on_day(day: dt.date) -> Column:
    """Filter on the delivery columns of one day; prunes partitions and pushes down to Parquet."""
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)


def delivery_day_column() -> Column:
    """The delivery day as a date, from the delivery columns."""
    return F.make_date(F.col("year"), F.col("month"), F.col("day"))


def scan_day(
    spark: SparkSession,
    source: str,
    day: dt.date,
    schema: T.StructType,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rows delivered on one day, and nothing from other days.

    With directory deliveries only ``year=Y/month=M/day=D`` is listed and read.
    When the source is one table, the day filter is pushed to the scan.
    ``options`` go to the reader, for example the file-system settings of
    ``object_store_options``.
    """
    try:
        return read_parquet_tree(spark, day_directory(source, day), None, options).transform(
            lambda df: _with_day_columns(df, schema, day)
        )
    except AnalysisException as exc:
        if not (is_missing_path(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            raise
    try:
        table = read_deliveries(spark, source, options)
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], schema)
        raise
    return table.where(on_day(day))


def _with_day_columns(df: DataFrame, schema: T.StructType, day: dt.date) -> DataFrame:
    cols = [c for c in df.columns if c not in DELIVERY_COLUMNS]
    return df.select(
        *cols,
        F.lit(day.year).cast("int").alias("year"),
        F.lit(day.month).cast("int").alias("month"),
        F.lit(day.day).cast("int").alias("day"),
    )


def delivery_days(df: DataFrame) -> list[dt.date]:
    """Distinct delivery days present in a delivery table, oldest first.

    The result is one row per calendar day, so it stays small at any data size.
    """
    rows = df.select(delivery_day_column().alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def s3a_options(
    endpoint_url: str,
    access_key: str,
    secret_key: str,
    region: str | None = None,
    path_style: bool = True,
    ssl: bool = True,
) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store with a custom endpoint.

    Pass them as ``spark.hadoop.*`` session settings (or per-bucket settings)
    before reading ``s3a://bucket/prefix`` paths with the functions above.
    Certificate checks stay on.
    """
    opts = {
        "spark.hadoop.fs.s3a.endpoint": endpoint_url,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true" if ssl else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if region:
        opts["spark.hadoop.fs.s3a.endpoint.region"] = region
    return opts


def object_store_options(
    endpoint_url: str,
    access_key: str,
    secret_key: str,
    region: str | None = None,
    path_style: bool = True,
) -> dict[str, str]:
    """S3A settings as per-read options (``fs.s3a.*``), which Spark hands to the file system.

    Unlike session settings they apply to one read, so deliveries from several
    stores can be read in one session.
    """
    prefix = "spark.hadoop."
    return {
        k[len(prefix):]: v
        for k, v in s3a_options(endpoint_url, access_key, secret_key, region, path_style).items()
    }
