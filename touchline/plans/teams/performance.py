"""Rolling averages of team performance metrics: goals, xG for and against, and possession."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.events import (
    SHOOTOUT_PERIOD,
    is_in_possession,
    with_shot_details,
)
from touchline.operators.sequences import collect_trailing_items
from touchline.plans.teams.form import FORM_MATCHES
from touchline.plans.teams.results import newest_first, read_results
from touchline.registry import entry_point
from touchline.sources.tables import read_events
from touchline.sources.warehouse import Table, Warehouse

ROLLING_PERFORMANCE = Table(
    "silver.team_rolling_performance", "silver", "Five-match averages per team and date"
)


def with_performance_metrics(results: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``xg_for``, ``xg_against`` and ``possession_pct`` per team and match; null if the match has no events."""
    team_match_stats = (
        with_shot_details(events.filter(F.col("match_period") < SHOOTOUT_PERIOD))
        .groupBy("match_id", F.col("team_id").alias("of_team"))
        .agg(
            F.zeroifnull(F.sum("xg")).alias("xg"),
            F.count_if(is_in_possession()).alias("on_the_ball"),
        )
    )
    team_count, opponent_count = (
        f"sum(IF(of_team = {key}, on_the_ball, 0))"
        for key in ("team_id", "opponent_id")
    )
    return (
        results.join(team_match_stats, "match_id", "left")
        .groupBy("match_id", "match_date", "venue", "team_id", "goals_for")
        .agg(
            F.expr("sum(xg * int(of_team = team_id)) AS xg_for"),
            F.expr("sum(xg * int(of_team = opponent_id)) AS xg_against"),
            F.expr(
                f"try_divide(100D * {team_count}, {team_count} + {opponent_count}) AS possession_pct"
            ),
        )
    )


def compute_rolling_averages(match_metrics: DataFrame) -> DataFrame:
    """Compute five-match rolling averages of :func:`with_performance_metrics` output per team and match date."""
    metrics_struct = "struct(goals_for, xg_for, xg_against, possession_pct)"
    return (
        collect_trailing_items(
            match_metrics,
            ["team_id"],
            "match_date",
            newest_first(),
            metrics_struct,
            FORM_MATCHES,
        )
        .selectExpr("team_id", "match_date AS as_of_date", "inline(recent)")
        .groupBy("team_id", "as_of_date")
        .agg(
            F.count("*").alias("n_matches"),
            F.count("xg_for").alias("n_covered"),
            F.avg("goals_for").alias("goals_scored_avg"),
            *(
                F.avg(metric).alias(f"{metric}_avg")
                for metric in ("xg_for", "xg_against", "possession_pct")
            ),
        )
    )


@entry_point
def team_rolling_xg_possession(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``silver.team_rolling_performance``: five-match averages as of every date a team played.

    Shoot-outs are excluded. xG and possession are averaged over the matches that have events
    (counted in ``n_covered``), and are null if there are none.
    """
    match_metrics = with_performance_metrics(
        read_results(spark, data_dir), read_events(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).replace(
        ROLLING_PERFORMANCE, compute_rolling_averages(match_metrics)
    )
