"""Regions that people mostly move within, from the flows between administrative units.

Units start as regions of their own. In each round regions join the one they gain most from,
many at once, as long as each join raises the score by itself. Then single units move to better
regions. Several trials, each with its own leanings, run side by side in the same tables; the
best one is the result. The score is modularity: the share of moves inside regions, less what
would lie there if people moved regardless of place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcensus.session import scratch_path

#: Trials side by side, and the most rounds in which single units move.
TRIALS, MOVE_ROUNDS = 8, 10
#: Gains up to this, in moves, are rounding errors.
NO_GAIN = 1e-6


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Checkpoints keep what the optimizer knows of a table, which grows with every round until
    planning takes longer than the work. Files also tell their size, so small ones are broadcast.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "regions")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unit_links(flows: DataFrame) -> DataFrame:
    """``a, b, weight``: people who moved between two units either way on all dates, in both orders."""
    ways = [flows.select(F.col(f"{x}_lau_id").alias("a"), F.col(f"{y}_lau_id").alias("b"), "user_count") for x, y in (("from", "to"), ("to", "from"))]
    return ways[0].unionByName(ways[1]).where("a != b").groupBy("a", "b").agg(F.sum("user_count").alias("weight"))


def _placed(links: DataFrame, regions: DataFrame) -> DataFrame:
    """Every link in every trial, with the regions ``ra`` and ``rb`` of its units."""
    first = regions.select("trial", F.col("lau_id").alias("a"), "strength", F.col("region").alias("ra"))
    second = regions.select("trial", F.col("lau_id").alias("b"), F.col("region").alias("rb"))
    return links.join(first, "a").join(second, ["trial", "b"])


def _with_sizes(pairs: DataFrame, regions: DataFrame) -> DataFrame:
    """``pairs`` with ``size_a`` and ``size_b``, the weight of all links of the units in ``ra`` and ``rb``."""
    sizes = regions.groupBy("trial", "region").agg(F.sum("strength").alias("size"))
    for side in "ab":
        pairs = pairs.join(sizes.select("trial", F.col("region").alias(f"r{side}"), F.col("size").alias(f"size_{side}")), ["trial", f"r{side}"])
    return pairs


def _joins(links: DataFrame, regions: DataFrame, total: int) -> DataFrame:
    """``trial, region, into``: regions that join another one now.

    Of two regions that prefer each other, the one with the smaller id stays, and all that prefer
    it may join. Each counts those before it as part of the region, so together they gain too.
    """
    pairs = _placed(links, regions).where("ra != rb").groupBy("trial", "ra", "rb").agg(F.sum("weight").alias("weight"))
    # Both sides must rate a pair alike to the last digit, so sizes are multiplied in one order.
    gain = F.col("weight") - F.greatest("size_a", "size_b") * (F.least("size_a", "size_b") / total)
    pairs = _with_sizes(pairs, regions).where(gain > NO_GAIN)
    low, high = F.least("ra", "rb").alias("low"), F.greatest("ra", "rb").alias("high")
    leaning = 1 + F.pmod(F.xxhash64("trial", low, high), F.lit(1 << 20)) / (1 << 20)
    rated = pairs.select("trial", "ra", F.struct((gain * leaning).alias("rating"), low, high, "rb", "weight", "size_a", "size_b").alias("best"))
    best = rated.groupBy("trial", "ra").agg(F.max("best").alias("best")).select("trial", "ra", "best.*")
    stay = best.groupBy("trial", "low", "high").count().where("count = 2").select("trial", F.col("low").alias("rb"))
    line = Window.partitionBy("trial", "rb").orderBy(F.desc("rating"), "ra").rowsBetween(Window.unboundedPreceding, -1)
    coming = best.join(stay, ["trial", "rb"]).withColumn("before", F.coalesce(F.sum("size_a").over(line), F.lit(0)))
    still = F.col("weight") - F.col("size_a") * ((F.col("size_b") + F.col("before")) / total)
    return coming.where(still > NO_GAIN).select("trial", F.col("ra").alias("region"), F.col("rb").alias("into"))


def _moves(links: DataFrame, regions: DataFrame, total: int) -> DataFrame:
    """``trial, lau_id, into``: units that move now, at most one from or to each region, so that gains add up."""
    near = _placed(links, regions).groupBy("trial", "a", "strength", "ra", "rb").agg(F.sum("weight").alias("weight"))
    own = F.coalesce(F.sum(F.when(F.col("ra") == F.col("rb"), F.col("weight"))).over(Window.partitionBy("trial", "a")), F.lit(0))
    near = _with_sizes(near.withColumn("own", own).where("ra != rb"), regions)
    gain = F.col("weight") - F.col("own") - F.col("strength") * ((F.col("size_b") - F.col("size_a") + F.col("strength")) / total)
    change = F.struct(gain.alias("gain"), "a", "ra", "rb").alias("change")
    ends = near.where(gain > NO_GAIN).select("trial", change, F.explode(F.array("ra", "rb")).alias("region"))
    best = ends.groupBy("trial", "region").agg(F.max("change").alias("change"))
    agreed = best.groupBy("trial", "change").count().where("count = 2")
    return agreed.select("trial", F.col("change.a").alias("lau_id"), F.col("change.rb").alias("into"))


def _best_trial(links: DataFrame, regions: DataFrame, total: int) -> int:
    """The trial with the highest score, the first of equals; whole numbers keep the order exact."""
    inside = _placed(links, regions).where("ra = rb").groupBy("trial").agg(F.sum("weight").alias("inside"))
    size = F.col("size").cast("decimal(18,0)")
    sizes = regions.groupBy("trial", "region").agg(F.sum("strength").alias("size")).groupBy("trial").agg(F.sum(size * size).alias("squares"))
    score = F.coalesce("inside", F.lit(0)).cast("decimal(18,0)") * F.lit(total).cast("decimal(18,0)") - F.col("squares")
    return sizes.join(inside, "trial", "left").orderBy(score.desc(), "trial").first()["trial"]


def mobility_regions(flows: DataFrame, units: DataFrame, trials: int = TRIALS, move_rounds: int = MOVE_ROUNDS) -> DataFrame:
    """``lau_id, region_id``: each unit's region, named after its smallest ``lau_id``.

    ``flows`` has ``from_lau_id, to_lau_id, user_count``. Units that nobody moves from or to are
    regions of their own. The same flows always give the same regions.
    """
    links = _stored(unit_links(flows))
    total = links.agg(F.sum("weight")).first()[0]
    if not total:
        return units.select("lau_id", F.col("lau_id").alias("region_id"))
    strength = links.groupBy("a").agg(F.sum("weight").alias("strength"))
    regions = _stored(strength.select(F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial"), F.col("a").alias("lau_id"), "strength", F.col("a").alias("region")))

    def changed(changes: DataFrame, key: str) -> tuple[DataFrame, bool]:
        after = regions.join(changes, ["trial", key], "left")
        after = _stored(after.select("trial", "lau_id", "strength", F.coalesce("into", "region").alias("region"), F.col("into").isNotNull().alias("changed")))
        return after.drop("changed"), not after.where("changed").isEmpty()

    more = True
    while more:
        regions, more = changed(_joins(links, regions, total), "region")
    for _ in range(move_rounds):
        regions, more = changed(_moves(links, regions, total), "lau_id")
        if not more:
            break
    best = regions.where(F.col("trial") == _best_trial(links, regions, total))
    named = best.select("lau_id", F.min("lau_id").over(Window.partitionBy("region")).alias("region_id"))
    return units.select("lau_id").join(named, "lau_id", "left").select("lau_id", F.coalesce("region_id", "lau_id").alias("region_id"))
