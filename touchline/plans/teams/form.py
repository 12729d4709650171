"""Team form: each team's recent results, both current and as of each match date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import collect_ranked, top_k_per_group
from touchline.operators.sequences import find_consecutive_runs, collect_trailing_items
from touchline.plans.teams.results import (
    CHRONOLOGICAL_ORDER,
    newest_first,
    read_results,
    to_team_results,
)
from touchline.registry import entry_point
from touchline.sources.warehouse import Table, Warehouse

FORM_MATCHES = 5
LONG_FORM_MATCHES = 10

TEAM_FORM = Table(
    "silver.team_form", "silver", "Each team's results in its last five matches"
)


def compute_recent_form(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals and ``form_string`` from the same five most recent results per key."""
    return (
        top_k_per_group(results, keys, newest_first(), FORM_MATCHES)
        .groupBy(*keys)
        .agg(
            F.expr("min_by(team_name, rank_no) AS team_name"),
            F.expr("count(*) AS n_matches"),
            F.expr("count_if(result = 'W') AS wins"),
            F.expr("count_if(result = 'D') AS draws"),
            F.expr("count_if(result = 'L') AS losses"),
            F.expr("sum(goals_for) AS goals_scored"),
            F.expr("sum(goals_against) AS goals_conceded"),
            F.array_join(collect_ranked("result"), " ").alias("form_string"),
        )
    )


def team_form(results: DataFrame) -> DataFrame:
    """Return one row per team with its last five results, newest first."""
    metrics = ("wins", "draws", "losses", "goals_scored", "goals_conceded")
    return compute_recent_form(results, ["team_id"]).selectExpr(
        "team_id",
        "team_name",
        *(f"{metric} AS last5_{metric}" for metric in metrics),
        "form_string",
    )


def with_form_points(fixtures: DataFrame, played_matches: DataFrame) -> DataFrame:
    """Add ``home_form_pts`` and ``away_form_pts``: 3 per win and 1 per draw in the last five matches.

    ``fixtures`` has one row per match. Only matches on earlier dates are included, so that a match's
    own result does not leak into its features.
    """
    points_expr = "CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END"
    daily_form = collect_trailing_items(
        to_team_results(played_matches),
        ["team_id"],
        "match_date",
        newest_first(),
        points_expr,
        FORM_MATCHES,
    ).selectExpr(
        "team_id",
        "match_date",
        "aggregate(recent, 0L, (total, won) -> total + won) AS points",
    )
    team_fixtures = (
        to_team_results(fixtures)
        .select("match_id", "venue", "team_id", "match_date")
        .dropna()
    )
    # As-of join: fixture rows have null points, so they sort before the form row for the same date.
    as_of_window = Window.partitionBy("team_id").orderBy(
        "match_date", F.asc_nulls_first("points")
    )
    venue_agg_template = "max(form_pts) FILTER (WHERE venue = '{0}') AS {0}_form_pts"
    pre_match_form = (
        daily_form.unionByName(team_fixtures, allowMissingColumns=True)
        .withColumn(
            "form_pts",
            F.zeroifnull(F.last("points", ignorenulls=True).over(as_of_window)),
        )
        .filter("points IS NULL")
        .groupBy("match_id")
        .agg(*(F.expr(venue_agg_template.format(venue)) for venue in ("home", "away")))
    )
    return fixtures.join(pre_match_form, "match_id", "left")


def write_team_form(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Overwrite the form table and return it."""
    return warehouse.replace(TEAM_FORM, team_form(results), stamp="last_updated")


@entry_point
def build_team_form(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``silver.team_form`` and return it sorted by wins, then goals scored, both descending.

    Form covers a team's last five played matches, home or away, or all of them if it has fewer.
    ``form_string`` lists them newest first, and the team name comes from the latest match.
    """
    form = write_team_form(
        Warehouse(spark, warehouse_dir), read_results(spark, data_dir)
    )
    return form.orderBy(F.desc("last5_wins"), F.desc("last5_goals_scored"), "team_id")


@entry_point
def team_home_away_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form over its last five home matches and its last five away matches.

    There is one row per team and venue at which it has played.
    """
    return compute_recent_form(
        read_results(spark, data_dir), ["team_id", "venue"]
    ).drop("team_name")


@entry_point
def team_form_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling five- and ten-match form as of each of its match dates.

    Each window includes matches on ``as_of_date`` and excludes later ones.
    """
    match_struct = "struct(result, goals_for, goals_against)"
    history = collect_trailing_items(
        read_results(spark, data_dir),
        ["team_id"],
        "match_date",
        newest_first(),
        match_struct,
        LONG_FORM_MATCHES,
    )
    return (
        history.selectExpr(
            "*", "recent AS last_10", f"slice(recent, 1, {FORM_MATCHES}) AS last_5"
        )
        .selectExpr(
            "*",
            "aggregate(last_5, 0L, (total, m) -> total + m.goals_for) AS scored",
            "aggregate(last_5, 0L, (total, m) -> total + m.goals_against) AS conceded",
        )
        .selectExpr(
            "team_id",
            "match_date AS as_of_date",
            "array_join(last_5.result, ' ') AS last_5_results",
            "array_join(last_10.result, ' ') AS last_10_results",
            "100D * size(filter(last_5, m -> m.result = 'W')) / size(last_5) AS win_rate_last_5",
            "100D * size(filter(last_10, m -> m.result = 'W')) / size(last_10) AS win_rate_last_10",
            "scored / size(last_5) AS goals_scored_avg_last_5",
            "conceded / size(last_5) AS goals_conceded_avg_last_5",
            "scored - conceded AS goal_difference_last_5",
        )
    )


@entry_point
def team_current_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's current streak of wins, draws or losses, and its start date.

    Streaks span venues and seasons. A match without a score neither extends nor breaks a streak.
    """
    streaks = find_consecutive_runs(
        read_results(spark, data_dir),
        ["team_id"],
        [*CHRONOLOGICAL_ORDER, "team_name"],
        "result",
    )
    return top_k_per_group(streaks, ["team_id"], [F.desc("last")], 1).selectExpr(
        "team_id",
        "last.team_name AS team_name",
        "result AS streak_result",
        "length AS streak_length",
        "first.match_date AS streak_since",
    )
