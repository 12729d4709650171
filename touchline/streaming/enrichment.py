"""Enrich live events with historical statistics.

Each micro-batch is left-joined to the current snapshots of the silver tables and match records. Each
dimension is unique on its join key, so no delivery is duplicated or dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.players.careers import CAREER_STATS, write_careers
from touchline.plans.players.matchups import (
    MATCHUP_KEYS,
    PLAYER_VS_TEAM,
    write_matchups,
)
from touchline.plans.teams.form import TEAM_FORM, write_team_form
from touchline.plans.teams.results import current_matches, read_results
from touchline.registry import entry_point
from touchline.session import run_concurrently
from touchline.sources.partitioned import BatchLog
from touchline.sources.tables import LINEUPS, LIVE_FEED, read_events
from touchline.sources.warehouse import Table, Warehouse
from touchline.streaming.deliveries import Transform
from touchline.streaming.dimensions import DimensionSnapshot
from touchline.streaming.runner import CATCH_UP, StreamJob, StreamOptions

DELIVERIES_WITH_CAREERS = Table(
    "live.silver_deliveries_with_careers",
    "silver",
    "Deliveries with the player's career",
)
DELIVERIES_WITH_CONTEXT = Table(
    "live.silver_deliveries_with_context", "silver", "Deliveries with form and matchup"
)

CAREER_STAT_COLUMNS = [
    "total_goals",
    "total_shots",
    "total_xg",
    "avg_xg_per_shot",
    "shot_conversion_pct",
]


def load_career_dimension(warehouse: Warehouse, data_dir: str) -> DimensionSnapshot:
    """Snapshot the career stats table, building it from the archive first if it is missing."""
    return DimensionSnapshot.of_table(
        warehouse,
        CAREER_STATS,
        lambda: write_careers(warehouse, read_events(warehouse.spark, data_dir)),
    )


def match_teams(records: DataFrame) -> DataFrame:
    """Return the home and away team ids for each match."""
    return current_matches(records).select("match_id", "home_team_id", "away_team_id")


def with_career_stats(events: DataFrame, careers: DataFrame) -> DataFrame:
    """Add the player's career stats, which are null for players with no history."""
    joined = events.join(
        careers.select("player_id", *CAREER_STAT_COLUMNS), "player_id", "left"
    )
    return joined.select(*events.columns, *CAREER_STAT_COLUMNS)


def with_context(
    events: DataFrame, matches: DataFrame, team_form: DataFrame, matchups: DataFrame
) -> DataFrame:
    """Add the match opponent, the team's form and the player's stats against that opponent."""
    matchup_aliases = {
        "total_appearances": "appearances_vs_opponent",
        "goals": "goals_vs_opponent",
        "shots": "shots_vs_opponent",
        "xg": "xg_vs_opponent",
    }
    opponent_expr = "CASE team_id WHEN home_team_id THEN away_team_id WHEN away_team_id THEN home_team_id END"
    return (
        events.join(
            matches.select("match_id", "home_team_id", "away_team_id"),
            "match_id",
            "left",
        )
        .selectExpr("*", f"{opponent_expr} AS opponent_team_id")
        .join(
            team_form.select("team_id", "form_string", "last5_wins"), "team_id", "left"
        )
        .join(
            matchups.select(*MATCHUP_KEYS, *matchup_aliases).withColumnsRenamed(
                matchup_aliases
            ),
            MATCHUP_KEYS,
            "left",
        )
        .select(
            *events.columns,
            "opponent_team_id",
            "form_string",
            "last5_wins",
            *matchup_aliases.values(),
        )
    )


def _enrich_batches(
    job: StreamJob, table: Table, deliveries: DataFrame, enrich: Transform
) -> DataFrame:
    sink = BatchLog(job.warehouse, table, enrich(deliveries).schema)
    job.each_batch(
        table, deliveries, lambda batch, batch_id: sink.write(enrich(batch), batch_id)
    )
    job.wait()
    return sink.read()


@entry_point
def stream_enriched_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Enrich each incoming delivery with the player's career stats.

    The stats come from ``silver.player_career_stats``, which is built first if it is missing from the
    warehouse. Live events do not update them.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    deliveries = job.input.select(
        "event_id",
        "match_id",
        "match_period",
        "match_minute",
        "match_second",
        "period_clock",
        "event_type_name",
        "player_id",
        "player_name",
        "team_id",
        "team_name",
        "location_x",
        "location_y",
        "ingestion_ts",
    )
    careers = load_career_dimension(job.warehouse, data_dir)
    return _enrich_batches(
        job,
        DELIVERIES_WITH_CAREERS,
        deliveries,
        lambda df: with_career_stats(df, careers.refreshed()),
    )


@entry_point
def stream_context_enrichment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Enrich each delivery with team form and the player's stats against the opponent, for commentary.

    The opponent is the other team in the match record. When there is no historical data, the columns
    are null rather than 0.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    warehouse = job.warehouse

    def build_team_form() -> DataFrame:
        return write_team_form(warehouse, read_results(spark, data_dir))

    def build_matchups() -> DataFrame:
        return write_matchups(
            warehouse, read_events(spark, data_dir), LINEUPS.read(spark, data_dir)
        )

    loaders = [
        partial(DimensionSnapshot.of_records, spark, data_dir, match_teams),
        partial(DimensionSnapshot.of_table, warehouse, TEAM_FORM, build_team_form),
        partial(DimensionSnapshot.of_table, warehouse, PLAYER_VS_TEAM, build_matchups),
    ]
    dimensions = run_concurrently(spark, loaders)
    deliveries = job.input.select(
        "event_id", "ingestion_ts", "match_id", "team_id", "player_id"
    )
    return _enrich_batches(
        job,
        DELIVERIES_WITH_CONTEXT,
        deliveries,
        lambda df: with_context(df, *(dim.refreshed() for dim in dimensions)),
    )
