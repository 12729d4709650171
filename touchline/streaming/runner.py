"""Start and await a job's streaming queries, each with its own checkpoint in the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.session import cached, session_setting
from touchline.sources.landing import RawFileSource
from touchline.sources.partitioned import BucketedTable, compute_bucket_count
from touchline.sources.storage import compute_partition_count
from touchline.sources.tables import SourceTable
from touchline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LIVE_FILES_PER_BATCH = 10


@dataclass(frozen=True)
class StreamOptions:
    """Execution settings for a streaming job. None of them affect its results.

    Attributes:
        interval: Processing-time trigger interval for a live job. If unset, the job runs in
            catch-up mode (``availableNow``): it processes the available files and stops.
        files_per_batch: Maximum number of files per micro-batch. Defaults to 10 for a live job
            and no limit in catch-up mode.
        partitions: Number of state partitions, fixed on the first run. Defaults to one per core,
            or more for a large input backlog.
        cohort_hours: Length of the cohort window in hours. Matches whose first deliveries arrive
            in the same window are stored together, separately from earlier cohorts.
        cohort_buckets: Number of buckets per cohort. By default it scales with the size of the
            input backlog.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    partitions: int | None = None
    cohort_hours: int = 12
    cohort_buckets: int | None = None

    @property
    def batch_limit(self) -> int | None:
        return self.files_per_batch or (LIVE_FILES_PER_BATCH if self.interval else None)


CATCH_UP = StreamOptions()


class StreamJob:
    """Manage the input stream, warehouse and active queries for one run of a streaming job.

    A job restarted on the same warehouse resumes from its checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: SourceTable | RawFileSource,
        data_dir: str,
        warehouse_dir: str | None,
        options: StreamOptions,
    ):
        self.spark = spark
        self.options = options
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.input = source.stream(spark, data_dir, options.batch_limit)
        input_size = source.size(spark, data_dir)
        self.partitions = options.partitions or compute_partition_count(
            input_size, spark.sparkContext.defaultParallelism
        )
        self.buckets = options.cohort_buckets or compute_bucket_count(input_size, 1)
        self._running: dict[Table, StreamingQuery] = {}
        self._reported: dict[Table, int] = {}

    def append(self, table: Table, df: DataFrame) -> None:
        """Start appending a stream to a table; Spark's file sink commits each batch exactly once."""
        self._start(
            table,
            df.writeStream.format("parquet").option("path", self.warehouse.path(table)),
        )
        self.warehouse.register(table, df.schema)

    def each_batch(
        self,
        table: Table,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent, as batches can be replayed."""
        self._start(table, df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def upsert(
        self, table: BucketedTable, aggregates: DataFrame, keys: Sequence[str]
    ) -> None:
        """Start upserting a streaming aggregate into a table; each micro-batch replaces updated rows by key."""

        def upsert_batch(updates: DataFrame, _: int) -> None:
            with cached(updates):
                table.replace(updates.select(*keys), updates)

        self.each_batch(table.table, aggregates, upsert_batch, "update")

    def wait(self) -> None:
        """Log progress until all started queries terminate; if one fails, stop the others and raise."""
        try:
            while self._running:
                for table, query in list(self._running.items()):
                    if query.awaitTermination(1):
                        del self._running[table]
                    self._report(table, query)
        finally:
            for query in self._running.values():
                query.stop()

    def run_into(self, table: Table, df: DataFrame) -> DataFrame:
        """Append a stream to a table, wait for the job to end and return the table."""
        self.append(table, df)
        self.wait()
        return self.warehouse.read(table, df.schema)

    def _start(self, table: Table, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.options.interval}
            if self.options.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.warehouse.checkpoint(table).path
        )
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", str(self.partitions)
        ):
            self._running[table] = writer.start()

    def _report(self, table: Table, query: StreamingQuery) -> None:
        last_logged_id = self._reported.get(table, -1)
        latest = query.lastProgress
        if latest is None or latest.batchId <= last_logged_id:
            return
        for progress in (
            [latest] if latest.batchId == last_logged_id + 1 else query.recentProgress
        ):
            if progress.numInputRows and progress.batchId > last_logged_id:
                self._reported[table] = progress.batchId
                metrics = {
                    name: row.asDict() for name, row in progress.observedMetrics.items()
                }
                log.info(
                    "%s: batch %d took %d ms %s",
                    table.name,
                    progress.batchId,
                    progress.batchDuration,
                    metrics,
                )
