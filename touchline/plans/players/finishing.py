"""Scoring and finishing leaderboards. Ties are always broken by ascending player id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import (
    percent,
    ratio,
    round_half_up,
    round_to_tolerance,
)
from touchline.operators.ranking import (
    LeaderboardSpec,
    build_leaderboards,
    top_k_overall,
)
from touchline.plans.players.careers import read_careers
from touchline.registry import entry_point

_PLAYER_COLUMNS = ["player_id", "player_name"]


def compute_finishing_stats(
    careers: DataFrame, min_goals: int, min_xg: float
) -> DataFrame:
    """Filter players by minimum goals and xG, and add ``finishing_diff`` and ``goal_per_xg``."""
    return careers.filter(
        (F.col("total_goals") >= min_goals) & (round_to_tolerance("total_xg") >= min_xg)
    ).withColumns(
        {
            "finishing_diff": round_half_up(F.expr("total_goals - total_xg"), 2),
            "goal_per_xg": round_half_up(ratio("total_goals", "total_xg"), 2),
        }
    )


@entry_point
def top_scorer_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leaderboards for goals, xG, and goals among players with more than 50 shots.

    They contain the top 30, 10 and 20 players respectively. Metrics are rounded for display after ranking.
    """
    specs = [
        LeaderboardSpec("goals", 30, F.col("total_goals")),
        LeaderboardSpec("xg", 10, round_to_tolerance("total_xg")),
        LeaderboardSpec(
            "goals_over_50_shots", 20, F.col("total_goals"), eligible="total_shots > 50"
        ),
    ]
    return build_leaderboards(
        read_careers(spark, data_dir), specs, ["player_id"]
    ).select(
        "board",
        "rank_no",
        *_PLAYER_COLUMNS,
        "total_matches",
        "total_shots",
        "total_goals",
        round_half_up("total_xg", 2).alias("total_xg"),
        round_half_up("avg_xg_per_shot", 3).alias("avg_xg_per_shot"),
        round_half_up("shot_conversion_pct", 1).alias("shot_conversion_pct"),
    )


@entry_point
def best_shot_conversion(
    spark: SparkSession, data_dir: str, min_shots: int = 50, size: int = 20
) -> DataFrame:
    """Return the top players by shot conversion rate.

    ``min_shots`` excludes players whose sample is too small for a reliable rate.
    """
    qualified_players = read_careers(spark, data_dir).filter(
        F.col("total_shots") >= min_shots
    )
    return top_k_overall(
        qualified_players, [F.desc("shot_conversion_pct"), "player_id"], size
    ).select(
        "rank_no",
        *_PLAYER_COLUMNS,
        "total_goals",
        "total_shots",
        round_half_up("shot_conversion_pct", 1).alias("conversion_pct"),
        round_half_up("avg_xg_per_shot", 3).alias("avg_xg_per_shot"),
    )


@entry_point
def goals_above_expected(
    spark: SparkSession, data_dir: str, min_shots: int = 100, size: int = 20
) -> DataFrame:
    """Return the top high-volume shooters by goals minus xG.

    ``overperformance_pct`` is that difference per 100 shots.
    """
    shooters = (
        read_careers(spark, data_dir)
        .filter(F.col("total_shots") >= min_shots)
        .selectExpr("*", "total_goals - total_xg AS goals_above_expected")
    )
    return top_k_overall(
        shooters, [round_to_tolerance("goals_above_expected").desc(), "player_id"], size
    ).select(
        "rank_no",
        *_PLAYER_COLUMNS,
        "total_goals",
        "total_shots",
        round_half_up("total_xg", 2).alias("expected_goals"),
        "goals_above_expected",
        round_half_up(percent("goals_above_expected", "total_shots"), 2).alias(
            "overperformance_pct"
        ),
    )


@entry_point
def xg_over_under_performers(
    spark: SparkSession,
    data_dir: str,
    min_goals: int = 5,
    min_xg: float = 5,
    size: int = 10,
) -> DataFrame:
    """Return the top xG overperformers and underperformers.

    Both leaderboards rank by goals minus xG, rounded to two decimals. If few players qualify, a player
    can appear on both.
    """
    specs = [
        LeaderboardSpec("over", size, F.col("finishing_diff")),
        LeaderboardSpec("under", size, -F.col("finishing_diff")),
    ]
    scorers = compute_finishing_stats(read_careers(spark, data_dir), min_goals, min_xg)
    return build_leaderboards(scorers, specs, ["player_id"]).selectExpr(
        "board AS side",
        "rank_no",
        *_PLAYER_COLUMNS,
        "total_goals",
        "total_xg",
        "finishing_diff",
        "goal_per_xg",
    )


@entry_point
def clinical_finishers(
    spark: SparkSession,
    data_dir: str,
    min_goals: int = 30,
    min_xg: float = 5,
    size: int = 15,
) -> DataFrame:
    """Return the top qualified scorers by goals per expected goal.

    Unlike goals minus xG, the ratio does not favour high-volume shooters.
    """
    scorers = compute_finishing_stats(read_careers(spark, data_dir), min_goals, min_xg)
    return top_k_overall(scorers, [F.desc("goal_per_xg"), "player_id"], size).select(
        "rank_no", *_PLAYER_COLUMNS, "total_goals", "total_xg", "goal_per_xg"
    )
