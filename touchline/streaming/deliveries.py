"""Deduplicate and upsert feed deliveries. Retries and corrections can deliver an event many times.

These jobs use no watermark, so state is retained for every event id. The state store keeps
only a few bytes per id; the events themselves are stored in tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.clock import utc_now
from touchline.operators.joins import lookup
from touchline.operators.ranking import latest_per_key
from touchline.registry import entry_point
from touchline.session import cached, run_concurrently
from touchline.sources.partitioned import BatchLog, BucketedTable, bucket_number
from touchline.sources.tables import LIVE_FEED
from touchline.sources.warehouse import Table
from touchline.streaming.dimensions import DimensionSnapshot
from touchline.streaming.runner import CATCH_UP, StreamJob, StreamOptions

Transform = Callable[[DataFrame], DataFrame]

FIRST_DELIVERIES = Table(
    "live.first_deliveries", "silver", "Each event as it was first delivered"
)
CURRENT_EVENTS = Table(
    "live.current_events", "silver", "Each event as it was last delivered"
)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class MaterializedView:
    """A table computed per match by ``derive``, with its downstream views listed in ``feeds``."""

    table: Table
    derive: Transform
    feeds: tuple[MaterializedView, ...] = ()


class EventUpserter:
    """Upserts the latest delivery per event id into a table and refreshes its materialized views.

    Running aggregates cannot retract a corrected goal or a maximum, so views are recomputed. To keep
    that cheap, matches are partitioned into *cohorts* by first delivery time. The state store tracks
    each match's cohort, so a batch reads and writes only concurrently live matches and skips
    historical partitions. It also tracks every match id seen for each event, because a correction
    may move an event to another match.

    ``prepare`` filters and parses deliveries on the stream. ``enrich`` is for joins: it runs on each
    micro-batch, where adaptive query execution can split a skewed key. If the views depend on
    ``fixtures``, a match is also recomputed when its fixture row changes.
    """

    def __init__(
        self,
        job: StreamJob,
        deliveries: DataFrame,
        table: Table,
        views: Sequence[MaterializedView] = (),
        prepare: Transform = _identity,
        enrich: Transform = _identity,
        fixtures: DimensionSnapshot | None = None,
    ):
        self._job = job
        self._views = views
        self._enrich = enrich
        self._fixtures = fixtures
        self._updates = prepare(deliveries).unionByName(
            self._remembered(deliveries), allowMissingColumns=True
        )
        self._tables: dict[Table, BucketedTable] = {}
        self._events = self._open(table, enrich(self._updates).schema, views)

    def run(self) -> None:
        """Start the upsert query and block until the whole job terminates."""
        self._follow_fixtures()
        self._job.each_batch(self._events.table, self._updates, self._merge, "update")
        self._job.wait()

    def read(self, table: Table) -> DataFrame:
        """Read the events table or one of its materialized views."""
        return self._tables[table].read().drop("cohort")

    def _open(
        self, table: Table, schema: StructType, views: Sequence[MaterializedView]
    ) -> BucketedTable:
        bucketed = self._tables[table] = BucketedTable(
            self._job.warehouse, table, schema, "match_id", F.col("cohort")
        )
        for view in views:
            self._open(
                view.table, view.derive(bucketed.read_buckets([])).schema, view.feeds
            )
        return bucketed

    def _remembered(self, deliveries: DataFrame) -> DataFrame:
        """Emit each batch's matches with their ``cohort``, plus all matches seen for its events with a null cohort."""
        hours = self._job.options.cohort_hours
        start_hour = f"timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', ingestion_ts) div {hours} * {hours}"
        # The earliest batch assigns the cohort, so it stays stable when older deliveries arrive out of order.
        candidate = F.struct(
            utc_now().alias("seen"),
            bucket_number("match_id", self._job.buckets, start_hour).alias("cohort"),
        )
        return (
            deliveries.filter("event_id IS NOT NULL AND match_id IS NOT NULL")
            .withColumn("of_event", F.explode(F.array("event_id", F.lit(None))))
            .withColumn("sighting", F.when(F.isnull("of_event"), candidate))
            .groupBy(
                "of_event", F.expr("IF(of_event IS NULL, match_id, NULL) AS of_match")
            )
            .agg(
                F.collect_set("match_id").alias("ids"), F.min("sighting").alias("first")
            )
            .select(F.explode("ids").alias("match_id"), "first.cohort")
        )

    def _merge(self, batch: DataFrame, _: int) -> None:
        self._follow_fixtures()
        with cached(batch):
            matches = batch.groupBy("match_id").agg(F.max("cohort").alias("cohort"))
            cohorts = {
                row.cohort for row in matches.select("cohort").distinct().collect()
            }
            if None in cohorts:
                # An event moved from a match with no delivery in this batch. Only this case needs a table scan.
                cohorts = cohorts - {None} | set(
                    self._stored_cohorts(matches.filter("cohort IS NULL"))
                )
            deliveries = lookup(
                batch.filter("ingestion_ts IS NOT NULL").drop("cohort"),
                matches,
                ["match_id"],
            )
            updates = self._enrich(deliveries)
            self._events.rewrite(
                sorted(cohorts),
                lambda existing: current_events(existing.unionByName(updates)),
            )
        self._recompute(sorted(cohorts))

    def _stored_cohorts(self, matches: DataFrame) -> list[int]:
        """Find these matches' cohorts in all tables; after an interruption, a view may hold a match with no events."""
        match_ids = matches.select("match_id")
        return sorted(
            {
                cohort
                for table in self._tables.values()
                for cohort in table.buckets_holding(match_ids)
            }
        )

    def _recompute(self, cohorts: list[int]) -> None:
        def refresh_view(view: MaterializedView, source: DataFrame) -> None:
            table = self._tables[view.table]
            table.write_buckets(
                cohorts, lookup(view.derive(source), match_cohorts, ["match_id"])
            )
            for downstream_view in view.feeds:
                refresh_view(downstream_view, table.read_buckets(cohorts))

        if cohorts and self._views:
            events = self._events.read_buckets(cohorts)
            match_cohorts = events.select("match_id", "cohort").distinct()
            run_concurrently(
                self._job.spark,
                [partial(refresh_view, view, events) for view in self._views],
            )

    def _follow_fixtures(self) -> None:
        """Recompute views for matches whose fixture changed since the last applied snapshot."""
        if self._fixtures is None:
            return
        state_dir = self._job.warehouse.state(self._events.table)
        snapshot = state_dir / "fixtures"
        version_file = state_dir / "fixtures_version"
        current = self._fixtures.refreshed()
        if version_file.read_text() != self._fixtures.version:
            previous = (
                current.sparkSession.read.schema(current.schema).parquet(snapshot.path)
                if snapshot.exists()
                else current.limit(0)
            )
            changed = current.exceptAll(previous).union(previous.exceptAll(current))
            self._recompute(self._stored_cohorts(changed))
            current.write.mode("overwrite").parquet(snapshot.path)
            version_file.write_text(self._fixtures.version)


def current_events(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each event, breaking ties by ``sequence`` if that column exists."""
    arrival_order = F.struct(
        *(name for name in ("ingestion_ts", "sequence") if name in deliveries.columns)
    )
    return latest_per_key(deliveries, ["event_id"], arrival_order)


@entry_point
def stream_upsert_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Upsert the feed into a table keyed by event id. Corrections replace rows and replays are idempotent.

    A delivery replaces the entire stored row if its ingestion time is later, so the order in which
    files are read does not matter.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    upserter = EventUpserter(job, job.input, CURRENT_EVENTS)
    upserter.run()
    return upserter.read(CURRENT_EVENTS)


@entry_point
def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Deduplicate the feed by event id, keeping the first delivery no matter how late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary delivery within a batch. Instead, the state store
    counts deliveries: an event is new when its cumulative count equals its count in the current batch.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    feed = job.input
    sink = BatchLog(job.warehouse, FIRST_DELIVERIES, feed.schema)
    counts = feed.groupBy("event_id").agg(F.count("*").alias("deliveries_so_far"))

    def write_new_events(batch: DataFrame, batch_id: int) -> None:
        events = batch.groupBy("event_id").agg(
            F.min_by(F.struct(*feed.columns), "ingestion_ts").alias("earliest"),
            F.expr("count(ingestion_ts) = max(deliveries_so_far) AS is_new"),
        )
        sink.write(events.filter("is_new").select("earliest.*"), batch_id)

    job.each_batch(
        FIRST_DELIVERIES,
        feed.unionByName(counts, allowMissingColumns=True),
        write_new_events,
        "update",
    )
    job.wait()
    return sink.read()
