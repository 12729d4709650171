"""Incrementally updated tables. Parquet has no MERGE, so both table types overwrite whole partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.storage import Location, compute_partition_count
from touchline.sources.warehouse import Table, Warehouse

MIN_BUCKETS = 8
# Above this limit, directory listing overhead outweighs the benefit of smaller buckets.
MAX_BUCKETS = 16384


def compute_bucket_count(size_bytes: int, min_buckets: int = MIN_BUCKETS) -> int:
    """Return the number of buckets to use for a table of about ``size_bytes`` bytes."""
    return min(compute_partition_count(size_bytes, min_buckets), MAX_BUCKETS)


def bucket_number(key: str, num_buckets: int, period: str) -> Column:
    """Hash ``key`` into one of ``num_buckets`` buckets, with a separate id range per integer ``period``."""
    return F.expr(
        f"bigint({period}) * {MAX_BUCKETS} + pmod(xxhash64({key}), {num_buckets})"
    )


class _PartitionedTable:
    """Base class for tables partitioned by an integer column."""

    partition_column: str

    def __init__(self, warehouse: Warehouse, table: Table, schema: StructType):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.table = table
        self.schema = schema
        self.folder = Location(self.spark, warehouse.path(table))
        warehouse.register(table, schema, self.partition_column)
        if self.folder.exists():
            self.spark.catalog.recoverPartitions(table.name)

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self._scan([self.folder] if self.folder.exists() else [])

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*(folder.path for folder in folders)).drop(
            self.partition_column
        )

    def _partition(self, value: int) -> Location:
        return self.folder / f"{self.partition_column}={value}"

    def _save(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.partition_column).parquet(self.folder.path)

    def _announce(self, values: Iterable[int]) -> None:
        """Register written partitions in the catalog so that they are visible to SQL queries."""
        partition_specs = " ".join(
            f"PARTITION ({self.partition_column} = {value})" for value in values
        )
        self.spark.sql(
            f"ALTER TABLE {self.table.name} ADD IF NOT EXISTS {partition_specs}"
        )


class BatchLog(_PartitionedTable):
    """An append-only table partitioned by batch id; a replayed batch overwrites its own partition."""

    partition_column = "batch_id"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back from storage."""
        folder = self._partition(batch_id)
        df.select(*self.schema.names).write.mode("overwrite").parquet(folder.path)
        self._announce([batch_id])
        return self._scan([folder])

    def start_over(self, df: DataFrame) -> None:
        """Overwrite the whole log with ``df`` as batch 0."""
        initial_batch = df.select(
            *self.schema.names, F.lit(0).alias(self.partition_column)
        )
        self._save(initial_batch, "static")
        self.spark.catalog.recoverPartitions(self.table.name)


class BucketedTable(_PartitionedTable):
    """A table partitioned by ``bucket_expr``, so that an update rewrites only the affected buckets.

    Within a bucket, rows are sorted by ``key``. Concurrent writers are not supported.
    """

    partition_column = "bucket"

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        schema: StructType,
        key: str,
        bucket_expr: Column,
    ):
        super().__init__(warehouse, table, schema)
        self._key = key
        self._bucket = bucket_expr.cast("long").alias("bucket")
        self._staged = warehouse.state(table) / "staged"
        self._pending = warehouse.state(table) / "pending"
        if pending_buckets := self._pending.read_text():
            self._publish([int(bucket_id) for bucket_id in pending_buckets.split()])

    @classmethod
    def by(
        cls,
        key: str,
        warehouse: Warehouse,
        table: Table,
        schema: StructType,
        num_buckets: int,
        period: str = "0",
    ) -> BucketedTable:
        """Open a table with ``num_buckets`` hash buckets on ``key`` per ``period``, an SQL expression.

        ``num_buckets`` applies only on first use; later calls read the count from the table's state.
        """
        bucket_count_file = warehouse.state(table) / "buckets"
        if not bucket_count_file.read_text():
            bucket_count_file.write_text(str(num_buckets))
        return cls(
            warehouse,
            table,
            schema,
            key,
            bucket_number(key, int(bucket_count_file.read_text()), period),
        )

    @property
    def mark(self) -> Location:
        """The file in which an incremental job records its progress; overwriting the table clears it."""
        return self.folder / "_mark"

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket ids of the rows in ``df``."""
        return sorted(
            row.bucket for row in df.select(self._bucket).distinct().collect()
        )

    def buckets_holding(self, keys: DataFrame) -> list[int]:
        """Return the ids of buckets with rows matching ``keys``. Scans the key columns of the whole table."""
        reader = self.spark.read.schema(
            StructType(list(keys.schema)).add("bucket", "long")
        )
        existing = (
            reader.parquet(self.folder.path)
            if self.folder.exists()
            else reader.parquet()
        )
        matching = existing.join(keys, keys.columns, "left_semi")
        return [row.bucket for row in matching.select("bucket").distinct().collect()]

    def read_buckets(self, bucket_ids: Sequence[int]) -> DataFrame:
        """Read the given buckets without listing the other partitions."""
        return self._scan(self._stored(bucket_ids))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys``, which must include the bucket key column."""
        return self.read_buckets(self.buckets_of(keys)).join(
            keys, keys.columns, "left_semi"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "static")
        self.spark.catalog.recoverPartitions(self.table.name)

    def write_buckets(self, bucket_ids: Sequence[int], df: DataFrame) -> None:
        """Overwrite the given buckets with ``df``, which must not read from this table."""
        if not bucket_ids:
            return
        previous_listings = [
            (folder, folder.child_names()) for folder in self._stored(bucket_ids)
        ]
        self._write(df, "dynamic")
        for folder, old_files in previous_listings:
            # Dynamic partition overwrite skips buckets with no output rows, so clear them explicitly.
            if folder.child_names() == old_files:
                self._scan([]).write.mode("overwrite").parquet(folder.path)
        self._announce(bucket_ids)
        self.warehouse.completion_mark(self.table).write_text("")

    def rewrite(
        self, bucket_ids: Sequence[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given buckets by applying ``transform`` to their current rows.

        An interrupted overwrite loses rows, so the new data is staged first. Reopening the table
        after a failure completes the overwrite from the staged copy.
        """
        existing_partitions = self._stored(bucket_ids)
        updated = transform(self._scan(existing_partitions))
        if not existing_partitions:
            self.write_buckets(bucket_ids, updated)
            return
        updated.select(*self.schema.names).write.mode("overwrite").parquet(
            self._staged.path
        )
        self._pending.write_text(" ".join(map(str, bucket_ids)))
        self._publish(bucket_ids)

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows that match ``keys`` and insert ``df``, whose rows must also match ``keys``."""
        bucket_ids = self.buckets_of(keys)
        self.rewrite(
            bucket_ids,
            lambda existing: existing.join(keys, keys.columns, "left_anti").unionByName(
                df
            ),
        )

    def _publish(self, bucket_ids: Sequence[int]) -> None:
        self.write_buckets(bucket_ids, self._scan([self._staged]))
        self._pending.write_text("")

    def _stored(self, bucket_ids: Sequence[int]) -> list[Location]:
        if not self.folder.exists():
            return []
        return [
            folder for folder in map(self._partition, bucket_ids) if folder.exists()
        ]

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Unlike repartitioning, rebalancing splits a skewed bucket across several tasks.
        rebalanced = df.select(*self.schema.names, self._bucket).hint(
            "rebalance", "bucket"
        )
        self._save(rebalanced.sortWithinPartitions("bucket", self._key), overwrite_mode)
