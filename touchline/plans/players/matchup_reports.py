"""Reports on qualified matchups: those that meet minimum shot and appearance thresholds.

One player can dominate every ranking, so several reports select a *featured* player by name
substring, either to cap their share of the results or to compare them with everyone else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import (
    percent,
    ratio,
    round_half_up,
    round_to_tolerance,
)
from touchline.functions.text import last_word, format_matchup
from touchline.operators.distribution import distribution, with_histogram, with_whiskers
from touchline.operators.ranking import (
    LeaderboardSpec,
    build_leaderboards,
    top_k_overall,
)
from touchline.plans.players.matchups import (
    MATCHUP_KEYS,
    MATCHUP_KEYS_WITH_NAMES,
    read_matchups,
)
from touchline.registry import entry_point
from touchline.sources.storage import materialize

MIN_SHOTS = 20
MIN_APPEARANCES = 3
FEATURED_PLAYER = "Zorvane"

# Maps each shot count bin to its inclusive upper bound.
SHOT_COUNT_BINS = {"20-30": 30, "31-50": 50, "51-100": 100, "100+": 500}


def filter_qualified_matchups(
    matchups: DataFrame,
    min_shots: int = MIN_SHOTS,
    min_appearances: int = MIN_APPEARANCES,
) -> DataFrame:
    """Keep matchups meeting both thresholds and add ``shot_conversion``, ``xg_per_shot`` and ``goals_minus_xg``."""
    derived_metrics = {
        "shot_conversion": round_half_up(percent("goals", "shots"), 2),
        "xg_per_shot": round_half_up(ratio("xg", "shots"), 3),
        "goals_minus_xg": round_half_up(F.expr("goals - xg"), 2),
    }
    threshold_filter = (
        f"shots >= {min_shots:d} AND total_appearances >= {min_appearances:d}"
    )
    return matchups.filter(threshold_filter).withColumns(derived_metrics)


def _read_qualified_matchups(
    spark: SparkSession, data_dir: str, min_shots: int
) -> DataFrame:
    return filter_qualified_matchups(read_matchups(spark, data_dir), min_shots)


def _is_featured(name_substring: str) -> Column:
    return F.col("player_name").contains(name_substring).eqNullSafe(True)


def _order_by_goals() -> list[Column | str]:
    return [F.desc("goals"), *MATCHUP_KEYS]


def _get_top_by_goals(
    matchups: DataFrame, key: str, size: int, rank_column: str
) -> DataFrame:
    """Return the top ``size`` values of ``key`` by total goals. The result is small enough to broadcast."""
    totals = matchups.groupBy(key).agg(F.sum("goals").alias("total_goals"))
    return F.broadcast(
        top_k_overall(totals, [F.desc("total_goals"), key], size, rank_column)
    )


def _build_goal_matrix(
    matchups: DataFrame, players: DataFrame, opponents: int
) -> DataFrame:
    """Build the goal matrix for ``players`` against the top opponents by goals conceded.

    Missing cells are filled with 0. The number of cells collected into a single row is bounded by
    players times opponents.
    """
    top_opponents = _get_top_by_goals(
        matchups, "opponent_team_id", opponents, "opponent_rank"
    )
    cells = matchups.join(players, "player_id").join(top_opponents, "opponent_team_id")
    matrix = cells.selectExpr(
        "collect_set(struct(player_id, player_rank)) AS players",
        "collect_set(struct(opponent_team_id, opponent_rank)) AS opponents",
        "map_from_entries(collect_list(struct(array(player_rank, opponent_rank), goals))) AS cells",
    )
    return (
        matrix.selectExpr("inline(players)", "opponents", "cells")
        .selectExpr("*", "inline(opponents)")
        .selectExpr(
            *MATCHUP_KEYS,
            "player_rank",
            "opponent_rank",
            "zeroifnull(try_element_at(cells, array(player_rank, opponent_rank))) AS goals",
        )
    )


@entry_point
def top_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build goal leaderboards for matchups with at least two and at least three appearances.

    They contain the top 10 and 20 matchups respectively. No shot threshold is applied.
    """
    specs = [
        LeaderboardSpec(
            "two_plus", 10, F.col("goals"), eligible="total_appearances >= 2"
        ),
        LeaderboardSpec(
            "three_plus", 20, F.col("goals"), eligible="total_appearances >= 3"
        ),
    ]
    return build_leaderboards(
        read_matchups(spark, data_dir), specs, MATCHUP_KEYS
    ).select(
        "board",
        "rank_no",
        *MATCHUP_KEYS_WITH_NAMES,
        "total_appearances",
        "goals",
        "shots",
        round_half_up("xg", 2).alias("xg"),
        round_half_up(ratio("goals", "total_appearances"), 2).alias("goals_per_match"),
        round_half_up(ratio("xg", "shots"), 3).alias("xg_per_shot"),
    )


@entry_point
def favourite_opponents(
    spark: SparkSession,
    data_dir: str,
    min_shots: int = MIN_SHOTS,
    featured: str = FEATURED_PLAYER,
) -> DataFrame:
    """Rank each player's opponents in qualified matchups by the goals scored against them.

    Each row also has the player's conversion rate, xG per shot and goals minus xG against that team.
    """
    # Window partitions stay small: a player has one row per opponent, regardless of event volume.
    rank_window = Window.partitionBy("player_id").orderBy(*_order_by_goals())
    return _read_qualified_matchups(spark, data_dir, min_shots).select(
        *MATCHUP_KEYS_WITH_NAMES,
        F.row_number().over(rank_window).alias("opponent_rank"),
        "goals",
        "shots",
        "shot_conversion",
        "xg_per_shot",
        "goals_minus_xg",
        _is_featured(featured).alias("is_featured"),
    )


@entry_point
def matchup_goal_heatmap(
    spark: SparkSession,
    data_dir: str,
    min_shots: int = MIN_SHOTS,
    players: int = 10,
    opponents: int = 10,
) -> DataFrame:
    """Build a goal heatmap of the top scorers against the opponents conceding most, one row per cell.

    Cells without a qualified matchup are 0. A selected player or opponent is omitted if none of their
    cells has a qualified matchup.
    """
    matchups = materialize(
        _read_qualified_matchups(spark, data_dir, min_shots).select(
            *MATCHUP_KEYS, "goals"
        )
    )
    return _build_goal_matrix(
        matchups,
        _get_top_by_goals(matchups, "player_id", players, "player_rank"),
        opponents,
    )


@entry_point
def matchup_goal_heatmap_capped(
    spark: SparkSession,
    data_dir: str,
    min_shots: int = MIN_SHOTS,
    featured: str = FEATURED_PLAYER,
    featured_matchups: int = 3,
    players: int = 15,
    opponents: int = 10,
) -> DataFrame:
    """Build the goal heatmap, ranking the featured player by only their top ``featured_matchups`` matchups.

    The cap affects only player selection and order. Cell values still include all qualified
    matchups.
    """
    is_featured = _is_featured(featured).alias("is_featured")
    matchups = materialize(
        _read_qualified_matchups(spark, data_dir, min_shots).select(
            *MATCHUP_KEYS, "goals", is_featured
        )
    )
    top_featured = (
        matchups.filter("is_featured")
        .orderBy(*_order_by_goals())
        .limit(featured_matchups)
    )
    capped_matchups = matchups.filter("NOT is_featured").unionByName(top_featured)
    return _build_goal_matrix(
        matchups,
        _get_top_by_goals(capped_matchups, "player_id", players, "player_rank"),
        opponents,
    )


@entry_point
def matchup_top_combinations(
    spark: SparkSession,
    data_dir: str,
    min_shots: int = MIN_SHOTS,
    featured: str = FEATURED_PLAYER,
    featured_size: int = 4,
    others_size: int = 16,
) -> DataFrame:
    """Return the top matchups by goals, with separate quotas for the featured player and everyone else.

    Unused quota is not reallocated to the other group.
    """
    matchups = _read_qualified_matchups(spark, data_dir, min_shots).withColumn(
        "is_featured", _is_featured(featured)
    )
    specs = [
        LeaderboardSpec(
            "featured", featured_size, F.col("goals"), eligible="is_featured"
        ),
        LeaderboardSpec(
            "others", others_size, F.col("goals"), eligible="NOT is_featured"
        ),
    ]
    selected_matchups = build_leaderboards(matchups, specs, MATCHUP_KEYS)
    label = format_matchup(last_word("player_name"), "opponent_team_name").alias(
        "label"
    )
    return top_k_overall(
        selected_matchups, _order_by_goals(), featured_size + others_size
    ).select("rank_no", *MATCHUP_KEYS, label, "goals", "is_featured")


@entry_point
def matchup_overperformers(
    spark: SparkSession,
    data_dir: str,
    min_shots: int = MIN_SHOTS,
    size: int = 10,
    standouts: int = 5,
    standout_margin: float = 5,
) -> DataFrame:
    """Return the top matchups by goals minus xG, flagging the first ``standouts`` if above ``standout_margin``."""
    ranked = top_k_overall(
        _read_qualified_matchups(spark, data_dir, min_shots),
        [F.desc("goals_minus_xg"), *MATCHUP_KEYS],
        size,
    )
    is_standout = (F.col("rank_no") <= standouts) & (
        F.col("goals_minus_xg") > standout_margin
    )
    return ranked.select(
        "rank_no",
        *MATCHUP_KEYS_WITH_NAMES,
        "goals",
        "shots",
        "xg",
        "goals_minus_xg",
        is_standout.alias("is_standout"),
    )


@entry_point
def matchup_shot_efficiency(
    spark: SparkSession, data_dir: str, min_shots: int = 30, labelled: int = 5
) -> DataFrame:
    """Return conversion rate and shot count for high-volume matchups, labelling the top converters.

    A label is the first eight characters of the player's last name, short enough for a scatter plot.
    """
    output_columns = [*MATCHUP_KEYS, "shots", "goals", "shot_conversion", "xg_per_shot"]
    matchups = materialize(
        _read_qualified_matchups(spark, data_dir, min_shots).select(
            *output_columns, "player_name"
        )
    )
    top_converters = matchups.orderBy(F.desc("shot_conversion"), *MATCHUP_KEYS).limit(
        labelled
    )
    labels = top_converters.select(
        *MATCHUP_KEYS,
        F.lit(True).alias("is_top_converter"),
        last_word("player_name").substr(1, 8).alias("label"),
    )
    return (
        matchups.select(*output_columns)
        .join(F.broadcast(labels), MATCHUP_KEYS, "left")
        .fillna(False, "is_top_converter")
    )


@entry_point
def goals_per_match_histogram(
    spark: SparkSession,
    data_dir: str,
    min_shots: int = MIN_SHOTS,
    featured: str = FEATURED_PLAYER,
    featured_bins: int = 15,
    others_bins: int = 30,
) -> DataFrame:
    """Build histograms of goals per match across matchups, for the featured player and everyone else.

    There is one row per cohort and bin, including empty bins. Each cohort's bins span its own range.
    """
    cohort = F.when(_is_featured(featured), "featured").otherwise("others")
    matchups = _read_qualified_matchups(spark, data_dir, min_shots).withColumn(
        "cohort", cohort
    )
    cohort_stats = distribution(
        matchups, ["cohort"], ratio("goals", "total_appearances")
    )
    num_bins = F.when(F.col("cohort") == "featured", featured_bins).otherwise(
        others_bins
    )
    histogram = with_histogram(cohort_stats, num_bins).selectExpr(
        "cohort", "inline(bins)", "mean AS cohort_mean"
    )
    return histogram.withColumnRenamed("n_values", "n_matchups")


@entry_point
def top_scorer_xg_spread(
    spark: SparkSession, data_dir: str, min_shots: int = MIN_SHOTS, size: int = 10
) -> DataFrame:
    """Summarise each top scorer's distribution of goals minus xG, ranked by descending median.

    Each row has the minimum, quartiles and maximum across one player's qualified matchups.
    """
    matchups = materialize(
        _read_qualified_matchups(spark, data_dir, min_shots).select(
            *MATCHUP_KEYS, "goals", "goals_minus_xg"
        )
    )
    top_scorer_matchups = matchups.join(
        _get_top_by_goals(matchups, "player_id", size, "scorer_rank"), "player_id"
    )
    xg_diff_stats = distribution(
        top_scorer_matchups, ["player_id", "total_goals"], F.col("goals_minus_xg")
    )
    return top_k_overall(
        xg_diff_stats, [round_to_tolerance("median").desc(), "player_id"], size
    ).selectExpr(
        "player_id",
        "rank_no",
        "total_goals",
        "n AS n_opponents",
        "low AS min_diff",
        "q1",
        "median AS median_diff",
        "q3",
        "high AS max_diff",
    )


@entry_point
def opponent_shot_breakdown(
    spark: SparkSession, data_dir: str, min_shots: int = MIN_SHOTS, size: int = 10
) -> DataFrame:
    """Break down shots into goals and misses for the top opponents by shots faced.

    Only qualified matchups count. A miss is any shot that is not a goal, including saved and blocked shots.
    """
    opponents = (
        _read_qualified_matchups(spark, data_dir, min_shots)
        .groupBy("opponent_team_id")
        .agg(
            F.expr("max(opponent_team_name) AS opponent_team_name"),
            F.expr("count(*) AS n_players"),
            F.expr("sum(shots) AS shots"),
            F.expr("sum(goals) AS goals"),
        )
    )
    ranked = top_k_overall(opponents, [F.desc("shots"), "opponent_team_id"], size)
    return ranked.selectExpr("rank_no", *opponents.columns, "shots - goals AS missed")


@entry_point
def xg_per_shot_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of xG per shot for each shot count bin.

    Matchups above the last bin's upper bound are excluded.
    """
    category = F.coalesce(
        *(
            F.when(F.col("shots") <= upper_bound, label)
            for label, upper_bound in SHOT_COUNT_BINS.items()
        )
    )
    binned_matchups = _read_qualified_matchups(spark, data_dir, MIN_SHOTS).withColumn(
        "shot_category", category
    )
    bin_stats = distribution(
        binned_matchups.dropna(subset="shot_category"),
        ["shot_category"],
        F.col("xg_per_shot"),
    )
    return with_whiskers(bin_stats).selectExpr(
        "shot_category",
        "n AS n_matchups",
        "whisker_low",
        "q1",
        "median AS median_xg",
        "q3",
        "whisker_high",
        "n_outliers",
    )


@entry_point
def matchup_summary(
    spark: SparkSession, data_dir: str, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Return a one-row summary of qualified matchups: players, opponents, shots, goals and xG."""
    return _read_qualified_matchups(spark, data_dir, min_shots).selectExpr(
        "count(*) AS n_matchups",
        "count(DISTINCT player_id) AS n_players",
        "count(DISTINCT opponent_team_id) AS n_opponents",
        "zeroifnull(sum(shots)) AS shots",
        "zeroifnull(sum(goals)) AS goals",
        "zeroifnull(sum(xg)) AS xg",
    )
