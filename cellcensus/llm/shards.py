"""Training shards that all hold the same mixture of sources.

Rows of each source are put in a seeded random order. The r-th of n rows gets the
fractional rank (r - 1/2) / n, so sorting all rows by it interleaves the sources in
proportion to their sizes, and every contiguous cut of that order has the mixture
of the whole table. Ranks and positions are counted in two steps, first whole hash
or rank ranges and then rows inside one range, so a source that holds most of the
rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.llm.tables import fresh, only_column

ROWS_PER_RANGE = 20_000


def interleaved_shards(
    rows: DataFrame, shards: int, stratum: str = "source", keys: tuple[str, ...] = ("doc_id",), seed: int = 17
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, gapless from 0).

    Shard sizes differ by one row at most, and each source's share of a shard by about
    one row from its share of the table. Null sources form a source of their own. Rows
    with equal ``keys`` are interchangeable: they get neighbouring places in either
    order. Columns named ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    for name in (stratum, *keys):
        only_column(rows, name)
    rows = rows.drop("shard", "slot")
    order, part, rank, size = (fresh(rows, n) for n in ("_order", "_range", "_rank", "_size"))
    ranges = min(1 << 16, max(1 << 12, rows.count() // ROWS_PER_RANGE))

    hashed = rows.withColumn(order, F.xxhash64(F.lit(seed), *(F.col(f"`{k}`") for k in keys)))
    hashed = hashed.withColumn(part, F.pmod(F.shiftright(order, 40), F.lit(ranges)).cast("int"))
    before = (
        hashed.groupBy(F.col(f"`{stratum}`").alias("_stratum"), F.col(part).alias("_part"))
        .count()
        .withColumn("_ahead", F.sum("count").over(Window.partitionBy("_stratum").orderBy("_part")) - F.col("count"))
        .withColumn("_total", F.sum("count").over(Window.partitionBy("_stratum")))
        .drop("count")
    )
    in_range = Window.partitionBy(F.col(f"`{stratum}`"), part).orderBy(order, *(F.col(f"`{k}`") for k in keys))
    ranked = (
        hashed.withColumn(rank, F.row_number().over(in_range))
        .join(before, F.col(f"`{stratum}`").eqNullSafe(F.col("_stratum")) & (F.col(part) == F.col("_part")))
        .withColumn(rank, (F.col("_ahead") + F.col(rank) - 0.5) / F.col("_total"))
        .withColumn(part, F.least(F.floor(F.col(rank) * ranges), F.lit(ranges - 1)).cast("int"))
        .drop("_stratum", "_part", "_ahead", "_total")
    )
    ahead = (
        ranked.groupBy(F.col(part).alias("_part"))
        .count()
        .withColumn("_ahead", F.sum("count").over(Window.orderBy("_part")) - F.col("count"))
        .withColumn("_total", F.sum("count").over(Window.partitionBy()))
        .drop("count")
    )
    # At most 65,536 narrow rows, one for each range.
    ahead = F.broadcast(ahead)
    by_rank = Window.partitionBy(part).orderBy(rank, order, F.col(f"`{stratum}`"), *(F.col(f"`{k}`") for k in keys))
    place = F.col("_ahead") + F.row_number().over(by_rank) - 1
    return (
        ranked.join(ahead, F.col(part) == F.col("_part"))
        .withColumn(size, place)
        .withColumn("shard", F.expr(f"int(`{size}` * {shards} div _total)"))
        .withColumn("slot", F.expr(f"`{size}` - (shard * _total + {shards - 1}) div {shards}"))
        .drop(order, part, rank, size, "_part", "_ahead", "_total")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its files and rows in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
