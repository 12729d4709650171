"""Shot maps and derived summaries. Only shots with a location and an xG value are mapped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.events import SHOOTOUT_PERIOD, with_shot_details
from touchline.functions.numbers import round_to_tolerance
from touchline.functions.parsing import prevent_filter_pushdown
from touchline.functions.pitch import LENGTH, WIDTH, with_clean_location
from touchline.operators.joins import lookup
from touchline.plans.teams.results import current_matches
from touchline.registry import entry_point
from touchline.sources.tables import RECORDS, read_events

MARKER_SIZE_PER_XG = 1400


def build_shot_map(
    events: DataFrame, matches: DataFrame, include_shootout: bool = True
) -> DataFrame:
    """Return shots that have a location and an xG value, in a coordinate system shared by both teams."""
    shots = events.filter(
        "event_type_name = 'Shot' AND location_x IS NOT NULL AND NOT isnan(location_x)"
    )
    if not include_shootout:
        shots = shots.filter(F.col("match_period") < SHOOTOUT_PERIOD)
    shots = with_shot_details(shots).withColumn("xg", prevent_filter_pushdown("xg"))
    return build_shot_markers(shots.filter("xg IS NOT NULL"), matches)


def build_shot_markers(
    shots: DataFrame, matches: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build plot markers from parsed shots, mirroring away-team coordinates so the teams attack opposite ends."""
    return lookup(
        with_clean_location(shots),
        matches.select("match_id", "away_team_id"),
        ["match_id"],
    ).selectExpr(
        "event_id",
        "match_id",
        "team_id",
        "player_id",
        *extra_cols,
        f"IF(team_id = away_team_id, {LENGTH} - location_x, location_x) AS plot_x",
        f"IF(team_id = away_team_id, {WIDTH} - location_y, location_y) AS plot_y",
        "xg",
        f"{MARKER_SIZE_PER_XG} * xg AS marker_size",
        "is_goal",
        "(team_id = away_team_id) IS TRUE AS is_mirrored",
    )


def match_summaries(
    events: DataFrame, shots: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate both teams' mapped ``shots`` and identify the higher-xG team for each match with a record and events."""
    team_stats = (
        events.selectExpr("match_id", "team_id", "1 AS is_event")
        .unionByName(
            shots.select("match_id", "team_id", "xg", "is_goal"),
            allowMissingColumns=True,
        )
        .groupBy("match_id", "team_id")
        .agg(
            F.expr("count(is_event) AS events"),
            F.expr("count(xg) AS shots"),
            F.expr("count_if(is_goal) AS goals"),
            F.expr("zeroifnull(sum(xg)) AS xg"),
        )
    )
    agg_exprs = ["sum(events) AS total_events"]
    for side in ("home", "away"):
        sum_exprs = {
            metric: f"sum(IF(team_id = {side}_team_id, {metric}, 0))"
            for metric in ("shots", "goals", "xg")
        }
        agg_exprs += [
            f"{expr} AS {side}_{metric}" for metric, expr in sum_exprs.items()
        ]
        agg_exprs.append(
            f"try_divide({sum_exprs['xg']}, {sum_exprs['shots']}) AS {side}_xg_per_shot"
        )
    name_cols = ["home_team_name", "away_team_name"]
    home_has_higher_xg = round_to_tolerance("home_xg") > round_to_tolerance("away_xg")
    return (
        team_stats.join(matches, "match_id")
        .groupBy("match_id", *name_cols)
        .agg(*map(F.expr, agg_exprs))
        .withColumn("xg_difference", F.expr("abs(home_xg - away_xg)"))
        .withColumn(
            "higher_xg_team",
            F.when(home_has_higher_xg, F.col(name_cols[0])).otherwise(
                F.col(name_cols[1])
            ),
        )
        .drop(*name_cols)
    )


def summarize_players(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate player touches and mapped-shot statistics by ``group_cols``."""
    return (
        with_shot_details(with_clean_location(events.filter("player_id IS NOT NULL")))
        .selectExpr("*", "IF(location_x IS NULL, NULL, xg) AS mapped_xg")
        .groupBy(*group_cols)
        .agg(
            F.expr("max(player_name) AS player_name"),
            F.expr("count(location_x, location_y) AS touches"),
            F.expr("count(mapped_xg) AS shots"),
            F.expr("count_if(is_goal AND mapped_xg IS NOT NULL) AS goals"),
            F.expr("zeroifnull(sum(mapped_xg)) AS total_xg"),
        )
    )


@entry_point
def shot_map(
    spark: SparkSession, data_dir: str, include_shootout: bool = True
) -> DataFrame:
    """Build a shot map for each match, with markers sized by xG.

    The home team attacks to the right and the away team to the left. Shots with no corresponding match record
    are not mirrored.
    """
    matches = current_matches(RECORDS.read(spark, data_dir))
    return build_shot_map(read_events(spark, data_dir), matches, include_shootout)


@entry_point
def player_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate touches and mapped-shot statistics (shots, goals and xG) per match and player.

    A touch is any event with both coordinates, even if they are outside the pitch.
    """
    return summarize_players(read_events(spark, data_dir), ["match_id", "player_id"])
