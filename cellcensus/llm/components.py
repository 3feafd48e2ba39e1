"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any path.

    ``links`` has two columns of the same type, ``a`` and ``b``; repeated links and links of a
    node to itself do no harm. In each round every node joins its smallest neighbour, and links
    are rewritten between the groups, so the table shrinks until no link is left. Each round is
    written to the shared folder: rounds never repeat after a lost executor.
    """
    links = written(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = written(both.groupBy(F.col("a").alias("old")).agg(F.least("old", F.min("b")).alias("new")), "step")
        if roots is None:
            roots = step.toDF("node", "root")
        else:
            moved = roots.join(step, F.col("root") == F.col("old"), "left")
            roots = written(moved.select("node", F.coalesce("new", "root").alias("root")), "roots")
        left = links.join(step.toDF("a", "low"), "a").join(step.toDF("b", "high"), "b")
        left = left.where("low != high").select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b"))
        links = written(left.distinct(), "links")
    return roots if roots is not None else links.toDF("node", "root")
