"""Defensive and goalkeeping statistics per player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.events import SHOOTOUT_PERIOD, is_type, with_shot_details
from touchline.plans.players.roles import get_starting_goalkeepers
from touchline.registry import entry_point
from touchline.sources.tables import EVENTS, LINEUPS, read_events

# Maps each output column to the event type it counts.
DEFENSIVE_ACTIONS = {
    "duels": "Duel",
    "interceptions": "Interception",
    "clearances": "Clearance",
    "blocks": "Block",
    "recoveries": "Ball Recovery",
}


def compute_goalkeeper_match_stats(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Compute shots on target faced, their xG, goals conceded and own goals per goalkeeper start.

    Matches with no events are excluded.
    """
    is_shot_faced = F.col("is_on_target") & (F.col("match_period") < SHOOTOUT_PERIOD)
    team_stats = (
        with_shot_details(events)
        .groupBy("match_id", F.col("team_id").alias("attacking_team_id"))
        .agg(
            F.count_if(is_shot_faced).alias("on_target"),
            F.count_if(is_shot_faced & F.col("is_goal")).alias("conceded"),
            F.sum(F.when(is_shot_faced, F.col("xg"))).alias("xg"),
            F.count_if(is_type("Own Goal Against")).alias("own_goals"),
        )
    )
    opponent_aggs = (
        F.expr(
            f"zeroifnull(sum({metric}) FILTER (WHERE attacking_team_id != team_id)) AS {metric}"
        )
        for metric in ("on_target", "conceded", "xg")
    )
    goalkeepers = get_starting_goalkeepers(lineups)
    own_goals = F.expr(
        "zeroifnull(sum(own_goals) FILTER (WHERE attacking_team_id = team_id)) AS own_goals"
    )
    return (
        goalkeepers.join(team_stats, "match_id")
        .groupBy(*goalkeepers.columns)
        .agg(*opponent_aggs, own_goals)
    )


@entry_point
def player_defensive_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's duels, interceptions, clearances, blocks and recoveries, in total and per match."""
    per_match = (
        EVENTS.read(spark, data_dir)
        .filter("player_id IS NOT NULL")
        .groupBy("match_id", "player_id")
        .agg(
            F.max("player_name").alias("player_name"),
            *(
                F.count_if(is_type(event_type)).alias(name)
                for name, event_type in DEFENSIVE_ACTIONS.items()
            ),
        )
    )
    return per_match.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count("*").alias("total_matches"),
        *(F.sum(name).alias(name) for name in DEFENSIVE_ACTIONS),
        F.avg(F.expr(" + ".join(DEFENSIVE_ACTIONS))).alias("actions_per_match"),
    )


@entry_point
def goalkeeper_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each goalkeeper's starts, clean sheets, saves and xG prevented.

    The whole match, excluding shoot-outs, is attributed to the starting goalkeeper. An own goal counts
    as conceded and ends a clean sheet, but is not a shot, so it does not affect the other metrics.
    ``xg_prevented`` is the xG of the shots on target minus the goals from them. It uses pre-shot xG,
    so it is biased negative and is intended for comparing goalkeepers.
    """
    return (
        compute_goalkeeper_match_stats(
            read_events(spark, data_dir), LINEUPS.read(spark, data_dir)
        )
        .groupBy("player_id")
        .agg(
            F.expr("max(player_name) AS player_name"),
            F.expr("count(*) AS starts"),
            F.expr("count_if(conceded + own_goals = 0) AS clean_sheets"),
            F.expr("sum(on_target - conceded) AS saves"),
            F.expr("sum(conceded + own_goals) AS goals_conceded"),
            F.expr(
                "try_divide(100D * sum(on_target - conceded), sum(on_target)) AS save_pct"
            ),
            F.expr("sum(xg) - sum(conceded) AS xg_prevented"),
        )
    )
