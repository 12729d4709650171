"""Matchups: a player's totals against one opposing team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.players.careers import aggregate_appearances
from touchline.plans.teams.results import current_matches
from touchline.registry import entry_point
from touchline.sources.tables import LINEUPS, RECORDS, read_events
from touchline.sources.warehouse import Table, Warehouse

MATCHUP_KEYS = ["player_id", "opponent_team_id"]
MATCHUP_KEYS_WITH_NAMES = [
    "player_id",
    "player_name",
    "opponent_team_id",
    "opponent_team_name",
]

PLAYER_VS_TEAM = Table(
    "silver.player_vs_team",
    "silver",
    "Each player's totals against each opposing team",
    checks=(
        "count(*) AS matchups",
        "count(DISTINCT player_id) AS players",
        "count(DISTINCT opponent_team_id) AS opponents",
    ),
)


def with_opponents(appearances: DataFrame, lineups: DataFrame) -> DataFrame:
    """Join each appearance to its opponent, the other team in the match's lineups.

    Players missing from the lineups and matches with only one lineup are dropped. All three join inputs
    are pre-aggregated, so duplicate lineup rows cause no fan-out and no raw events are shuffled.
    """
    player_teams = lineups.groupBy("match_id", "player_id").agg(
        F.expr("IF(min(team_id) = max(team_id), min(team_id), NULL) AS only_team_id")
    )
    match_teams = lineups.groupBy(
        "match_id", F.expr("team_id AS opponent_team_id")
    ).agg(F.expr("max(team_name) AS opponent_team_name"))
    return (
        appearances.join(player_teams, ["match_id", "player_id"])
        .join(match_teams, "match_id")
        .filter("NOT opponent_team_id <=> only_team_id")
    )


def aggregate_matchups(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Aggregate appearances, goals, shots and xG by player and opponent."""
    return (
        with_opponents(aggregate_appearances(events), lineups)
        .groupBy(*MATCHUP_KEYS)
        .agg(
            F.expr("max(player_name) AS player_name"),
            F.expr("max(opponent_team_name) AS opponent_team_name"),
            F.expr("count(*) AS total_appearances"),
            F.expr("sum(goals) AS goals"),
            F.expr("sum(shots) AS shots"),
            F.expr("sum(xg) AS xg"),
        )
        .select(*MATCHUP_KEYS_WITH_NAMES, "total_appearances", "goals", "shots", "xg")
    )


def read_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the matchup table if ``data_dir`` is a warehouse, otherwise compute it from events."""
    return Warehouse(spark, data_dir).read_or(
        PLAYER_VS_TEAM,
        lambda: aggregate_matchups(
            read_events(spark, data_dir), LINEUPS.read(spark, data_dir)
        ),
    )


def write_matchups(
    warehouse: Warehouse, events: DataFrame, lineups: DataFrame
) -> DataFrame:
    """Overwrite the matchup table and return it."""
    return warehouse.replace(
        PLAYER_VS_TEAM, aggregate_matchups(events, lineups), stamp="last_updated"
    )


@entry_point
def build_player_vs_team(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``silver.player_vs_team`` with one row per player and opponent.

    An appearance requires an event in the match, not just a lineup entry. Opponents come from the lineups,
    so events of players missing from them are excluded; ``bronze_link_audit`` reports those.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return write_matchups(
        warehouse, read_events(spark, data_dir), LINEUPS.read(spark, data_dir)
    )


@entry_point
def player_vs_team_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passes, assists, scoring rates and the latest match date for each matchup.

    Matches missing from the match records count towards the totals but not ``last_match_date``.
    """
    match_dates = current_matches(RECORDS.read(spark, data_dir)).select(
        "match_id", "match_date"
    )
    return (
        with_opponents(
            aggregate_appearances(read_events(spark, data_dir)),
            LINEUPS.read(spark, data_dir),
        )
        .join(match_dates, "match_id", "left")
        .groupBy(*MATCHUP_KEYS)
        .agg(
            F.expr("count(*) AS matches_played"),
            F.expr("sum(passes) AS total_passes"),
            F.expr("sum(assists) AS total_assists"),
            F.expr("sum(goals) / count(*) AS avg_goals_per_match"),
            F.expr("try_divide(100D * sum(goals), sum(shots)) AS conversion_rate"),
            F.expr("max(match_date) AS last_match_date"),
        )
    )
