"""League reports: rivalries, result and goal distributions, and the top-six matrices.

A rivalry is an unordered pair of teams, where team A is the one with the smaller id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import round_half_up
from touchline.functions.text import format_matchup
from touchline.operators.distribution import distribution, with_histogram, with_whiskers
from touchline.operators.ranking import top_k_per_group
from touchline.plans.teams.head_to_head import (
    MIN_ESTABLISHED_MEETINGS,
    PAIR_KEYS,
    read_pairs,
    pct_of_meetings,
)
from touchline.registry import entry_point
from touchline.sources.tables import LEAGUES

_H2H_STAT_COLUMNS = [
    "total_meetings",
    "team_a_wins",
    "draws",
    "team_b_wins",
    "team_a_goals",
    "team_b_goals",
]


def with_leagues(pairs: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add team A's ``league`` (null if unmatched) and a ``same_league`` flag for whether team B shares it."""
    return (
        pairs.join(
            leagues.selectExpr("team_id AS team_a_id", "league"), "team_a_id", "left"
        )
        .join(
            leagues.selectExpr("team_id AS team_b_id", "league AS league_b"),
            "team_b_id",
            "left",
        )
        .withColumn("same_league", F.expr("league = league_b"))
        .drop("league_b")
    )


def _read_league_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_leagues(read_pairs(spark, data_dir), LEAGUES.read(spark, data_dir))


def _read_rivalries(spark: SparkSession, data_dir: str, min_meetings: int) -> DataFrame:
    """Read rivalries with at least ``min_meetings`` whose team A has a known league."""
    rivalries = _read_league_pairs(spark, data_dir).filter(
        "league IS NOT NULL AND team_a_id < team_b_id"
    )
    return rivalries.filter(F.col("total_meetings") >= min_meetings)


def _get_most_played_pairs(pairs: DataFrame, group_column: str, size: int) -> DataFrame:
    return top_k_per_group(
        pairs, [group_column], [F.desc("total_meetings"), *PAIR_KEYS], size
    )


def _get_top_rivalries(
    spark: SparkSession, data_dir: str, min_meetings: int, size: int
) -> DataFrame:
    rivalries = _read_rivalries(spark, data_dir, min_meetings).filter("same_league")
    derived_columns = {
        "rivalry": format_matchup("team_a_name", "team_b_name"),
        "draw_pct": pct_of_meetings("draws"),
    }
    return _get_most_played_pairs(rivalries, "league", size).withColumns(
        derived_columns
    )


def _avg_per_meeting(goals_expr: str) -> Column:
    return round_half_up(F.expr(f"({goals_expr}) / total_meetings"), 2)


@entry_point
def most_played_pairs(
    spark: SparkSession,
    data_dir: str,
    min_meetings: int = MIN_ESTABLISHED_MEETINGS,
    overall_size: int = 20,
    league_size: int = 5,
) -> DataFrame:
    """Rank the most played pairs overall and within each league.

    The leaderboards are ``overall`` and ``league:<name>``; ``min_meetings`` applies only to ``overall``.
    Both orderings of a pair can appear.
    """
    leaderboards = F.array(
        F.when(F.col("total_meetings") >= min_meetings, "overall"),
        F.when(F.col("same_league"), F.concat(F.lit("league:"), "league")),
    )
    entries = _read_league_pairs(spark, data_dir).withColumn(
        "board", F.explode(F.array_compact(leaderboards))
    )
    leaderboard_size = F.when(F.col("board") == "overall", overall_size).otherwise(
        league_size
    )
    return (
        _get_most_played_pairs(entries, "board", max(overall_size, league_size))
        .filter(F.col("rank_no") <= leaderboard_size)
        .select(
            "board",
            "rank_no",
            "team_a_id",
            "team_a_name",
            "team_b_id",
            "team_b_name",
            *_H2H_STAT_COLUMNS,
        )
    )


@entry_point
def league_top_rivalries(
    spark: SparkSession,
    data_dir: str,
    min_meetings: int = MIN_ESTABLISHED_MEETINGS,
    size: int = 3,
) -> DataFrame:
    """Return each league's most played rivalries and their draw rates.

    Both teams must belong to the league.
    """
    return _get_top_rivalries(spark, data_dir, min_meetings, size).selectExpr(
        "league",
        "rank_no",
        *PAIR_KEYS,
        "rivalry",
        "total_meetings",
        "total_meetings - draws AS total_decisive",
        "draws",
        "draw_pct",
    )


@entry_point
def league_rivalry_breakdown(
    spark: SparkSession, data_dir: str, min_meetings: int = 2, size: int = 12
) -> DataFrame:
    """Return stats for each league's most played rivalries and flag the one with the highest draw rate."""
    draw_rate_window = Window.partitionBy("league").orderBy(
        F.desc("draw_pct"), "rank_no"
    )
    return (
        _get_top_rivalries(spark, data_dir, min_meetings, size)
        .withColumn("is_most_drawn", F.row_number().over(draw_rate_window) == 1)
        .select(
            "league",
            "rank_no",
            *PAIR_KEYS,
            "rivalry",
            *_H2H_STAT_COLUMNS,
            "draw_pct",
            "is_most_drawn",
        )
    )


@entry_point
def league_win_rate_box(
    spark: SparkSession, data_dir: str, min_meetings: int = MIN_ESTABLISHED_MEETINGS
) -> DataFrame:
    """Compute box plot statistics of rivalry win rates and the mean draw rate for each league.

    A rivalry's league and win rate are those of its team A. Rivalries are weighted equally,
    regardless of the number of meetings.
    """
    rivalries = _read_rivalries(spark, data_dir, min_meetings).withColumn(
        "draw_rate", pct_of_meetings("draws")
    )
    win_rate_stats = distribution(
        rivalries,
        ["league"],
        pct_of_meetings("team_a_wins"),
        also_average=["draw_rate"],
    )
    league_order = (
        LEAGUES.read(spark, data_dir)
        .groupBy("league")
        .agg(F.min("league_order").alias("league_order"))
    )
    return (
        with_whiskers(win_rate_stats)
        .join(league_order, "league")
        .selectExpr(
            "league",
            "league_order",
            "n AS n_pairs",
            "mean AS avg_win_rate",
            "mean_draw_rate AS avg_draw_rate",
            "whisker_low",
            "q1",
            "median AS median_rate",
            "q3",
            "whisker_high",
        )
        .orderBy("league_order", "league")
    )


@entry_point
def league_goal_patterns(
    spark: SparkSession, data_dir: str, min_meetings: int = MIN_ESTABLISHED_MEETINGS
) -> DataFrame:
    """Summarise goals per meeting (total, scored and conceded) across each league's rivalries.

    A rivalry belongs to the league of its team A, and goals are scored or conceded by that team.
    """
    averages = {
        "goals_scored": _avg_per_meeting("team_a_goals"),
        "goals_conceded": _avg_per_meeting("team_b_goals"),
    }
    rivalries = _read_rivalries(spark, data_dir, min_meetings).withColumns(averages)
    avg_total_goals = _avg_per_meeting("team_a_goals + team_b_goals")
    return distribution(
        rivalries, ["league"], avg_total_goals, also_average=list(averages)
    ).selectExpr(
        "league",
        "n AS n_pairs",
        "mean AS mean_total_goals",
        "mean_goals_scored",
        "mean_goals_conceded",
        "low AS min_total_goals",
        "median AS median_total_goals",
        "high AS max_total_goals",
    )


@entry_point
def league_goal_extremes(
    spark: SparkSession, data_dir: str, min_meetings: int = 2, bins: int = 15
) -> DataFrame:
    """Find each league's highest- and lowest-scoring rivalry, with a histogram of goals per meeting.

    Rivalries are compared by combined goals per meeting, and both teams must belong to the league.
    """
    rivalries = (
        _read_rivalries(spark, data_dir, min_meetings)
        .filter("same_league")
        .withColumn("goals", _avg_per_meeting("team_a_goals + team_b_goals"))
    )
    extremes = rivalries.groupBy("league").agg(
        F.min_by(F.array(*PAIR_KEYS), F.struct(-F.col("goals"), *PAIR_KEYS)).alias(
            "highest_pair"
        ),
        F.min_by(F.array(*PAIR_KEYS), F.struct("goals", *PAIR_KEYS)).alias(
            "lowest_pair"
        ),
    )
    goal_distribution = with_histogram(
        distribution(rivalries, ["league"], F.col("goals")), F.lit(bins)
    )
    return goal_distribution.join(extremes, "league").selectExpr(
        "league",
        "n AS n_pairs",
        "mean AS mean_goals",
        "median AS median_goals",
        "high AS highest_goals",
        "highest_pair",
        "low AS lowest_goals",
        "lowest_pair",
        "bins.n_values AS histogram",
    )


@entry_point
def league_top_six_matrix(
    spark: SparkSession, data_dir: str, size: int = 6
) -> DataFrame:
    """Build head-to-head win percentage and goal difference matrices for each league's top teams by wins.

    Column ``k`` of either matrix is the league's team of rank ``k``; a cell without meetings is 0.
    """
    pairs = read_pairs(spark, data_dir).withColumnRenamed("team_a_id", "team_id")
    wins = pairs.groupBy("team_id").agg(F.sum("team_a_wins").alias("total_wins"))
    league_teams = wins.join(
        LEAGUES.read(spark, data_dir).select("team_id", "league"), "team_id"
    )
    top_teams = top_k_per_group(
        league_teams, ["league"], [F.desc("total_wins"), "team_id"], size
    )
    opponents = top_teams.selectExpr(
        "league", "team_id AS team_b_id", "rank_no AS opponent_rank"
    )
    metrics = {
        "win_pct": pct_of_meetings("team_a_wins"),
        "goal_diff": F.expr("team_a_goals - team_b_goals"),
    }
    pivot_aggregations = (
        F.expr(
            f"sum(IF(opponent_rank = {rank} AND rank_no != {rank}, {metric}, 0)) AS {metric}_vs_{rank}"
        )
        for metric in metrics
        for rank in range(1, size + 1)
    )
    return (
        top_teams.join(pairs.withColumns(metrics), "team_id")
        .join(opponents, ["league", "team_b_id"], "left")
        .groupBy("league", "rank_no", "team_id", "total_wins")
        .agg(*pivot_aggregations)
    )
