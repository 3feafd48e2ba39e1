"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled_ids(rows: DataFrame, label: Column, per_label: int, id_col: str = "doc_id", seed: int = 5) -> tuple[DataFrame, dict]:
    """Up to ``per_label`` rows of each label, spread evenly over the ids, and the number of rows by label.

    Each label's ids are dealt by hash into ``per_label`` cells, and the first of each cell is
    taken. Rows without a label or an id are left out. Returns ``id``, ``label`` and the counts.
    """
    rows = rows.select(F.col(f"`{id_col}`").alias("id"), label.alias("label")).dropna()
    order = F.xxhash64(F.lit(seed), "id")
    cells = rows.groupBy("label", F.pmod(order, F.lit(per_label)).alias("cell")).agg(F.min(F.struct(order.alias("order"), "id")).alias("first"), F.count("*").alias("n"))
    cells = cells.select("label", "first.id", "n").toPandas()
    counts = cells.groupby("label")["n"].sum().to_dict()
    schema = rows.select("id", "label").schema
    return rows.sparkSession.createDataFrame(list(zip(cells["id"].tolist(), cells["label"].tolist(), strict=True)), schema), counts
