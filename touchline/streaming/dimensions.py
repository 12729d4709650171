"""Snapshots of dimension tables that may change while the streaming jobs that read them are running."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.storage import Location, materialize
from touchline.sources.tables import RECORDS
from touchline.sources.warehouse import Table, Warehouse


class DimensionSnapshot:
    """A private, materialized snapshot of the result of ``load``, refreshed when ``source`` changes.

    Micro-batches read the snapshot, so the source can be overwritten while a job is running. Spark
    knows the snapshot's size and broadcasts it if it is small enough.
    """

    def __init__(self, source: Location, load: Callable[[], DataFrame]):
        self._source, self._load = source, load
        self.version = source.version()
        self.rows = materialize(load())

    @classmethod
    def of_table(
        cls, warehouse: Warehouse, table: Table, build: Callable[[], object]
    ) -> DimensionSnapshot:
        """Snapshot a warehouse table, calling ``build`` to write it first if it is missing."""
        if not warehouse.has(table):
            build()
        return cls(warehouse.completion_mark(table), lambda: warehouse.read(table))

    @classmethod
    def of_records(
        cls,
        spark: SparkSession,
        data_dir: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DimensionSnapshot:
        """Snapshot the result of applying ``transform`` to the match records."""
        return cls(
            RECORDS.locate(spark, data_dir),
            lambda: transform(RECORDS.read(spark, data_dir)),
        )

    def refreshed(self) -> DataFrame:
        """Return the snapshot, reloading it if the source changed. Keep the last one if the source is missing."""
        version = self._source.version()
        if version and version != self.version:
            self.rows, self.version = materialize(self._load()), version
        return self.rows
