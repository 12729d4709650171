"""Incremental refresh of the career table, without reparsing historical events.

Each run appends the appearances from new events to a ledger and re-aggregates the affected players
from it. A batch is keyed by its starting watermark and the next watermark is committed last, so
retries are idempotent: an interrupted run can be repeated without double counting.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import utc_now
from touchline.operators.joins import lookup
from touchline.plans.players.careers import (
    APPEARANCE_AGGREGATIONS,
    CAREER_STATS,
    aggregate_appearances,
    aggregate_career_stats,
)
from touchline.registry import entry_point
from touchline.sources.arrivals import FileChangeTracker
from touchline.sources.partitioned import BatchLog, BucketedTable, compute_bucket_count
from touchline.sources.storage import materialize
from touchline.sources.tables import EVENTS
from touchline.sources.warehouse import Table, Warehouse

APPEARANCE_LEDGER = Table(
    "silver.player_appearances",
    "silver",
    "Totals per match and player, as each refresh found them",
)

_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


def _is_after_watermark(watermark: datetime) -> Column:
    return F.expr(f"ingestion_ts > TIMESTAMP_NTZ '{watermark}'")


def _aggregate_ledger_careers(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger into career totals, first merging appearances split across batches."""
    appearances = ledger.groupBy("match_id", "player_id").agg(
        F.expr("max(player_name) AS player_name"),
        *(F.expr(f"sum({name}) AS {name}") for name in APPEARANCE_AGGREGATIONS),
    )
    return aggregate_career_stats(appearances).withColumn("last_updated", utc_now())


def _is_ledger_in_sync(
    ledger: DataFrame, tracker: FileChangeTracker, watermark: datetime
) -> bool:
    """Check whether the ledger and source event counts match up to the watermark.

    The full source scan is skipped if files were only added and all their rows are after the watermark.
    """
    if (
        tracker.only_added
        and tracker.new_rows.filter(~_is_after_watermark(watermark)).isEmpty()
    ):
        return True
    ledger_event_count = (
        ledger.filter(~_is_after_watermark(watermark))
        .agg(F.zeroifnull(F.sum("events")))
        .first()[0]
    )
    return (
        ledger_event_count
        == tracker.all_rows.filter(
            ~_is_after_watermark(watermark) & F.col("player_id").isNotNull()
        ).count()
    )


def refresh_careers(
    warehouse: Warehouse,
    tracker: FileChangeTracker,
    last_run: datetime,
    num_buckets: int,
) -> DataFrame:
    """Upsert career totals for players with new events and return the table with each row's ``change_kind``.

    If no watermark is stored, the table is first backfilled from events ingested before ``last_run``.
    It is also rebuilt if historical events were removed or reloaded, to avoid stale or double counts.
    """
    events = tracker.all_rows
    ledger = BatchLog(
        warehouse, APPEARANCE_LEDGER, aggregate_appearances(events).schema
    )
    careers = BucketedTable.by(
        "player_id",
        warehouse,
        CAREER_STATS,
        _aggregate_ledger_careers(ledger.read()).schema,
        num_buckets,
    )
    stored_watermark = careers.mark.read_text()
    if stored_watermark and tracker.unchanged:
        return (
            careers.read()
            .drop("last_updated")
            .withColumn("change_kind", F.lit("unchanged"))
        )

    watermark = (
        datetime.fromisoformat(stored_watermark)
        if stored_watermark
        else last_run - _TIMESTAMP_RESOLUTION
    )
    if stored_watermark and _is_ledger_in_sync(ledger.read(), tracker, watermark):
        events = tracker.new_rows
    else:
        tracker.forget()
        careers.mark.write_text("")
        ledger.start_over(
            aggregate_appearances(events.filter(~_is_after_watermark(watermark)))
        )
        careers.overwrite(_aggregate_ledger_careers(ledger.read()))
        careers.mark.write_text(str(watermark))

    new_appearances = ledger.write(
        aggregate_appearances(events.filter(_is_after_watermark(watermark))),
        (watermark - datetime.min) // _TIMESTAMP_RESOLUTION,
    )
    affected_history = materialize(
        lookup(
            ledger.read(),
            new_appearances.select("player_id").distinct(),
            ["player_id"],
            "left_semi",
        )
    )
    careers.replace(
        affected_history.select("player_id").distinct(),
        _aggregate_ledger_careers(affected_history),
    )
    careers.mark.write_text(
        str(new_appearances.agg(F.max("ingestion_ts")).first()[0] or watermark)
    )
    tracker.mark_handled()

    change_kind = F.when(F.every(_is_after_watermark(watermark)), "inserted").otherwise(
        "updated"
    )
    changes = affected_history.groupBy("player_id").agg(
        change_kind.alias("change_kind")
    )
    refreshed = careers.read().drop("last_updated").join(changes, "player_id", "left")
    return refreshed.fillna({"change_kind": "unchanged"})


@entry_point
def refresh_career_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    last_run: str = "2024-07-01 00:00",
) -> DataFrame:
    """Bring ``silver.player_career_stats`` up to date, touching only players with new events.

    New events are those loaded since the previous refresh, or since ``last_run`` the first time. The
    result equals a full rebuild, and ``change_kind`` says whether each row was inserted, updated or
    unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    num_buckets = compute_bucket_count(EVENTS.size(spark, data_dir))
    tracker = FileChangeTracker(EVENTS, data_dir, warehouse.state(CAREER_STATS))
    return refresh_careers(
        warehouse, tracker, datetime.fromisoformat(last_run), num_buckets
    )
