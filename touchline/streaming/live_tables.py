"""End-to-end streaming pipeline from the feed to the gold tables::

feed -> bronze_stream_events -> quarantined_events
                             -> silver_enriched_events -> gold_pitch_events
                                                       -> gold_live_match_state -> gold_win_probability
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.clock import utc_now
from touchline.registry import entry_point
from touchline.sources.landing import FEED_FILES
from touchline.sources.tables import LIVE_FEED, build_stream_reader
from touchline.sources.warehouse import Table
from touchline.streaming.deliveries import EventUpserter, MaterializedView
from touchline.streaming.dimensions import DimensionSnapshot
from touchline.streaming.enrichment import load_career_dimension, with_career_stats
from touchline.streaming.feed_files import feed_lines, lines_to_deliveries, pitch_events
from touchline.streaming.match_figures import match_state, with_live_details
from touchline.streaming.quality import (
    RULES,
    accepted,
    quarantined,
    with_validation_results,
)
from touchline.streaming.runner import CATCH_UP, StreamJob, StreamOptions

BRONZE = Table(
    "live.bronze_stream_events",
    "bronze",
    "Every delivery of the feed as it arrived, with its verdict",
)
QUARANTINE = Table(
    "live.quarantined_events",
    "bronze",
    "Deliveries kept out of silver, with the reason",
)
SILVER = Table(
    "live.silver_enriched_events",
    "silver",
    "Each event's last good delivery, with career totals",
)
PITCH_EVENTS = Table(
    "live.gold_pitch_events", "gold", "Every event with its place and payload"
)
LIVE_MATCH_STATE = Table(
    "live.gold_live_match_state", "gold", "Figures per match, minute and team"
)
WIN_PROBABILITY = Table(
    "live.gold_win_probability", "gold", "A quick index of each team's hold on a minute"
)

# Silver is keyed by event and match, so deliveries missing either ID are rejected.
SILVER_RULES = {**RULES, "missing_id": "event_id IS NULL OR match_id IS NULL"}

# Weights for the win probability heuristic, per 100 events.
SHOT_WEIGHT = 0.4
POSSESSION_WEIGHT = 0.6


def live_match_state(events: DataFrame) -> DataFrame:
    """Compute the match state and add a ``computed_at`` timestamp."""
    return match_state(events).withColumn("computed_at", utc_now())


def quick_win_probability(state: DataFrame) -> DataFrame:
    """Compute an uncapped, model-free weighted sum of shots and possession events per team and minute."""
    return state.selectExpr(
        "match_id",
        "match_minute AS current_minute",
        "team_id",
        "team_name",
        "shots",
        "possession_events",
        f"({SHOT_WEIGHT}D * shots + {POSSESSION_WEIGHT}D * possession_events) / 100 AS win_probability",
        "computed_at",
    )


def run_live_tables(
    job: StreamJob, deliveries: DataFrame, careers: DimensionSnapshot
) -> DataFrame:
    """Run the pipeline on a stream of deliveries; return ``gold_win_probability`` when the job ends."""
    validated = with_validation_results(deliveries, SILVER_RULES).withColumn(
        "ingested_at", utc_now()
    )
    job.append(BRONZE, validated)
    if not job.options.interval:
        # A catch-up query only reads data available when it starts, so the bronze write must finish first.
        job.wait()

    bronze = build_stream_reader(
        job.spark, validated.schema, job.options.files_per_batch
    ).parquet(job.warehouse.path(BRONZE))
    job.append(QUARANTINE, quarantined(bronze))
    probability_view = MaterializedView(WIN_PROBABILITY, quick_win_probability)
    upserter = EventUpserter(
        job,
        accepted(bronze),
        SILVER,
        views=[
            MaterializedView(PITCH_EVENTS, pitch_events),
            MaterializedView(
                LIVE_MATCH_STATE, live_match_state, feeds=(probability_view,)
            ),
        ],
        prepare=with_live_details,
        enrich=lambda events: with_career_stats(events, careers.refreshed()),
    )
    upserter.run()
    return upserter.read(WIN_PROBABILITY).drop("computed_at")


@entry_point
def stream_live_match_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Run the live bronze, silver and gold tables in dependency order; return ``gold_win_probability``.

    Bronze retains every delivery, and those that fail a quality rule are also quarantined. Valid
    deliveries are deduplicated by event, keeping the latest one no matter how late it arrives.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    return run_live_tables(
        job, job.input, load_career_dimension(job.warehouse, data_dir)
    )


@entry_point
def stream_live_tables_from_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Run the live pipeline directly on the feed's JSON files; return ``gold_win_probability``.

    Use this instead of ``stream_live_match_tables`` when no upstream job parses the files into a typed
    feed. Lines that are malformed or lack an event or match ID are quarantined.
    """
    job = StreamJob(spark, FEED_FILES, data_dir, warehouse_dir, options)
    return run_live_tables(
        job,
        lines_to_deliveries(feed_lines(job.input)),
        load_career_dimension(job.warehouse, data_dir),
    )
