"""Publishing the stored tables to a relational database over JDBC.

For teams that serve the tables from a database: events and cells append as
they are; units carry their geometry as WKB (``geometry_wkb``), which a
spatial database turns into its own type (for PostGIS,
``ST_SetSRID(ST_GeomFromWKB(geometry_wkb), 3035)``). Writes go out from every
task in parallel; ``num_partitions`` caps the number of concurrent connections
and ``batch_size`` the rows per round trip. The JDBC driver jar must be on the
Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.functions.wkb import to_wkb
from cellcensus.schemas import CELLS_TABLE, EVENTS_TABLE, UNITS_TABLE


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append (or overwrite) ``df`` into a database table over JDBC."""
    writer = df.write.mode(mode).option("batchsize", str(batch_size))
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties)


def publish(
    events: DataFrame,
    cells: DataFrame,
    units: DataFrame,
    url: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append loaded events and cells and write the unit table, geometry as WKB."""
    write_table(events, url, EVENTS_TABLE, properties, "append", batch_size, num_partitions)
    write_table(cells, url, CELLS_TABLE, properties, "append", batch_size, num_partitions)
    units_out = units.select(
        "lau_id", "country_code", "lau_name", to_wkb(F.col("geometry")).alias("geometry_wkb")
    )
    write_table(units_out, url, UNITS_TABLE, properties, "append", batch_size, num_partitions)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, split into ranges of ``partition_column`` when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )
