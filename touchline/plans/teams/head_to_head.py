"""Head-to-head records and reports for every ordered pair of teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import percent, round_half_up
from touchline.operators.distribution import distribution, with_histogram
from touchline.operators.ranking import collect_ranked, top_k_overall, top_k_per_group
from touchline.operators.sequences import find_consecutive_runs
from touchline.plans.teams.results import (
    CHRONOLOGICAL_ORDER,
    latest_match_value,
    newest_first,
    read_results,
)
from touchline.registry import entry_point
from touchline.sources.warehouse import Table, Warehouse

PAIR_KEYS = ["team_a_id", "team_b_id"]
RECENT_MEETINGS = 5
MIN_ESTABLISHED_MEETINGS = 5

H2H_RECORDS = Table(
    "silver.h2h_records",
    "silver",
    "Totals and last five results of every ordered pair of teams that met",
    checks=("count(*) AS pairs", "sum(total_meetings) DIV 2 AS matches"),
)


def _to_pair_results(results: DataFrame) -> DataFrame:
    """Key results by team A and team B, and add ``winner``: ``A``, ``B`` or ``D`` for a draw."""
    pairs = results.withColumnsRenamed(
        {"team_id": "team_a_id", "opponent_id": "team_b_id"}
    )
    return pairs.withColumn("winner", F.translate("result", "WDL", "ADB"))


def aggregate_pair_totals(results: DataFrame) -> DataFrame:
    """Aggregate meetings, wins and goals per ordered pair of team ids, with names from the latest meeting."""
    return (
        _to_pair_results(results)
        .groupBy(*PAIR_KEYS)
        .agg(
            latest_match_value("team_name").alias("team_a_name"),
            latest_match_value("opponent_name").alias("team_b_name"),
            F.expr("count(*) AS total_meetings"),
            F.expr("count_if(winner = 'A') AS team_a_wins"),
            F.expr("count_if(winner = 'D') AS draws"),
            F.expr("count_if(winner = 'B') AS team_b_wins"),
            F.expr("sum(goals_for) AS team_a_goals"),
            F.expr("sum(goals_against) AS team_b_goals"),
        )
    )


def build_head_to_head(results: DataFrame) -> DataFrame:
    """Return pair totals with ``last_5_results``, the winners of the latest meetings, e.g. ``'A,D,B'``."""
    recent_results = (
        top_k_per_group(
            _to_pair_results(results), PAIR_KEYS, newest_first(), RECENT_MEETINGS
        )
        .groupBy(*PAIR_KEYS)
        .agg(F.array_join(collect_ranked("winner"), ",").alias("last_5_results"))
    )
    records = aggregate_pair_totals(results).join(recent_results, PAIR_KEYS, "left")
    team_columns = ["team_a_id", "team_a_name", "team_b_id", "team_b_name"]
    return records.select(
        *team_columns,
        *(column for column in records.columns if column not in team_columns),
    )


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored pair totals if ``data_dir`` is a warehouse, otherwise compute them from match records."""
    return Warehouse(spark, data_dir).read_or(
        H2H_RECORDS, lambda: aggregate_pair_totals(read_results(spark, data_dir))
    )


def pct_of_meetings(count_column: str) -> Column:
    """Return ``count_column`` as a percentage of the pair's meetings, rounded to one decimal place."""
    return round_half_up(percent(count_column, "total_meetings"), 1)


def write_head_to_head(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Overwrite the head-to-head table and return it."""
    return warehouse.replace(
        H2H_RECORDS, build_head_to_head(results), stamp="last_updated"
    )


@entry_point
def build_h2h_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``silver.h2h_records``; each pair appears twice, once from each team's perspective.

    Home and away meetings are included. Teams are keyed by id, with names from their latest meeting,
    so renaming a team does not split its record.
    """
    return write_head_to_head(
        Warehouse(spark, warehouse_dir), read_results(spark, data_dir)
    )


@entry_point
def h2h_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's goals per match, recent results and both teams' longest winning streaks.

    A draw or a loss between the two ends a streak; matches against other teams do not.
    """
    results = read_results(spark, data_dir)
    longest_streaks = (
        find_consecutive_runs(
            _to_pair_results(results), PAIR_KEYS, CHRONOLOGICAL_ORDER, "winner"
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("max(IF(winner = 'A', length, 0)) AS longest_winning_streak_a"),
            F.expr("max(IF(winner = 'B', length, 0)) AS longest_winning_streak_b"),
        )
    )
    return (
        build_head_to_head(results)
        .join(longest_streaks, PAIR_KEYS, "left")
        .selectExpr(
            *PAIR_KEYS,
            "total_meetings",
            "(team_a_goals + team_b_goals) / total_meetings AS avg_goals_per_match",
            "split(last_5_results, ',') AS last_5_results",
            "longest_winning_streak_a",
            "longest_winning_streak_b",
        )
    )


@entry_point
def h2h_rate_histograms(
    spark: SparkSession,
    data_dir: str,
    min_meetings: int = MIN_ESTABLISHED_MEETINGS,
    bins: int = 20,
) -> DataFrame:
    """Build win, draw and loss rate histograms for pairs with at least ``min_meetings``, one row per bin.

    Rates are percentages of a pair's meetings. Both orderings of each pair are included, so the win
    and loss histograms are identical.
    """
    count_columns = {
        "win_rate": "team_a_wins",
        "draw_rate": "draws",
        "loss_rate": "team_b_wins",
    }
    rates = (
        read_pairs(spark, data_dir)
        .filter(F.col("total_meetings") >= min_meetings)
        .select(
            *(
                pct_of_meetings(column).alias(metric)
                for metric, column in count_columns.items()
            )
        )
        .unpivot([], list(count_columns), "metric", "rate")
    )
    histograms = with_histogram(
        distribution(rates, ["metric"], F.col("rate")), F.lit(bins)
    )
    bin_rows = histograms.selectExpr("metric", "inline(bins)", "mean AS mean_rate")
    return bin_rows.withColumnRenamed("n_values", "n_pairs")


@entry_point
def team_dominance(
    spark: SparkSession, data_dir: str, min_matches: int = 20, size: int = 15
) -> DataFrame:
    """Return the top teams by win percentage.

    All opponents and both venues are included. Ranking uses the percentage rounded to one decimal place.
    """
    team_stats = (
        read_results(spark, data_dir)
        .groupBy("team_id")
        .agg(
            latest_match_value("team_name").alias("team_name"),
            F.expr("count(*) AS total_matches"),
            F.expr("count_if(result = 'W') AS total_wins"),
            F.expr("count_if(result = 'D') AS total_draws"),
            F.expr("count_if(result = 'L') AS total_losses"),
        )
        .filter(F.col("total_matches") >= min_matches)
        .withColumn("win_pct", round_half_up(percent("total_wins", "total_matches"), 1))
        .withColumn(
            "draw_pct", round_half_up(percent("total_draws", "total_matches"), 1)
        )
    )
    return top_k_overall(team_stats, [F.desc("win_pct"), "team_id"], size).select(
        "rank_no", *team_stats.columns
    )
