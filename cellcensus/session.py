"""Session-level helpers: the shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a join side only when it is known to be at most this large.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    try:
        return spark.conf.get("spark.checkpoint.dir", None) or None
    except Exception:
        return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for tables a job writes itself."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return f"{root.rstrip('/')}/cellcensus/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a derived table by checkpointing it to the shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        root = checkpoint_root(df.sparkSession)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        context.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def estimated_bytes(df: DataFrame, width: Column) -> int:
    """Size estimate of a table from one aggregate pass: the sum of a per-row width."""
    row = df.agg(F.coalesce(F.sum(width), F.lit(0)).alias("b")).first()
    return int(row["b"]) if row is not None else 0


def broadcast_if_small(df: DataFrame, width: Column, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is within ``max_bytes``.

    Beyond the bound the plain table is returned, so the join shuffles both
    sides and adaptive execution may still split skewed partitions.
    """
    if estimated_bytes(df, width) <= max_bytes:
        return F.broadcast(df)
    return df
