"""Derived tables in the shared folder, and column names that cannot clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellcensus.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table under the shared checkpoint folder and read it back.

    The result has no lineage: an executor lost later costs only the tasks it ran.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores so that no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def only_column(df: DataFrame, name: str) -> None:
    """Fail early when a column that an operator reads is missing."""
    if name not in df.columns:
        raise ValueError(f"column {name!r} is missing; there are {df.columns}")


def extended(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` and more columns, given as ``name type, ...``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
