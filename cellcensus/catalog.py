"""Locations of the warehouse input tables.

A warehouse folder holds one Parquet table per name: the raw deliveries
``raw_events`` and ``raw_cells`` (with ``year``, ``month``, ``day`` delivery
columns, as one table or as ``year=/month=/day=`` directories), the boundary
feature table ``lau_features``, and the stored tables ``stored_events``
(``mobile_network_events``) and ``stored_cells`` (``mobile_network_cells``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellcensus.sinks.store import Store

RAW_EVENTS = "raw_events"
RAW_CELLS = "raw_cells"
LAU_FEATURES = "lau_features"
STORED_EVENTS = "stored_events"
STORED_CELLS = "stored_cells"


class Warehouse:
    """Input tables under one base folder, each at ``{base}/{name}.parquet``.

    Given a ``Store`` instead, the stored tables are those that its loads wrote.
    """

    def __init__(self, base: str | Store):
        self.store = base if isinstance(base, Store) else None
        self.base = base.root if isinstance(base, Store) else base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def raw_events(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, RAW_EVENTS)

    def raw_cells(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, RAW_CELLS)

    def lau_features(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, LAU_FEATURES)

    def stored_events(self, spark: SparkSession) -> DataFrame:
        return self.store.events(spark) if self.store else self.read(spark, STORED_EVENTS)

    def stored_cells(self, spark: SparkSession) -> DataFrame:
        return self.store.cells(spark) if self.store else self.read(spark, STORED_CELLS)


def warehouse(base: str | os.PathLike) -> Warehouse:
    return Warehouse(os.fspath(base))
