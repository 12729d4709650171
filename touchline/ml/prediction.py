"""Batch inference with the win model: probability trajectories, comeback analysis and what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.ml.model import PROBABILITIES
from touchline.ml.states import LAST_MINUTE, STATE_KEYS
from touchline.ml.training import load_or_train_model, score_match_states
from touchline.plans.teams.results import current_matches
from touchline.registry import entry_point
from touchline.sources.tables import RECORDS

# Baseline state for what-if scenarios: the home side has more shots and higher xG.
EXAMPLE_STATE = {
    "home_xg_so_far": 1.2,
    "away_xg_so_far": 0.5,
    "home_shots": 8,
    "away_shots": 3,
    "home_red_cards": 0,
    "away_red_cards": 0,
    "home_form_pts": 0,
    "away_form_pts": 0,
}
EXAMPLE_MAX_LEAD = 3


def with_turning_points(predictions: DataFrame) -> DataFrame:
    """Add each minute's ``home_swing`` and flag the largest absolute swing per match (the earliest on a tie)."""
    # Each window partition has 96 states, regardless of the match's event count.
    match_window = Window.partitionBy("match_id")
    swing = F.col("p_home_win") - F.lag("p_home_win").over(
        match_window.orderBy("match_minute")
    )
    swing_window = match_window.orderBy(
        F.abs("home_swing").desc_nulls_last(), "match_minute"
    )
    return predictions.withColumn("home_swing", swing).withColumn(
        "is_turning_point", F.row_number().over(swing_window) == 1
    )


def find_comebacks(predictions: DataFrame) -> DataFrame:
    """Return one row per match and side that trailed but did not lose, with win-or-draw probabilities at key minutes."""
    side_states = predictions.selectExpr(
        *STATE_KEYS,
        "final_outcome",
        """stack(2, 'home', -current_score_diff, least(p_home_win + p_draw, 1D), 'away_win',
                    'away', current_score_diff, least(p_away_win + p_draw, 1D), 'home_win')
           AS (side, deficit, chance, defeat)""",
    )
    max_deficit_state = F.min(
        F.struct(-F.col("deficit"), "match_minute", "chance")
    ).over(Window.partitionBy("match_id", "side"))
    return (
        side_states.filter("final_outcome != defeat")
        .withColumn("deepest", max_deficit_state)
        .groupBy("match_id", "side", "final_outcome", "deepest")
        .agg(
            F.expr("max(deficit) AS max_deficit"),
            F.expr("min(struct(chance, match_minute)) AS lowest"),
            F.expr(
                """min(struct(match_minute, chance)) FILTER (WHERE deficit <= 0 AND match_minute > deepest.match_minute)
                   AS level"""
            ),
        )
        .filter("max_deficit > 0")
    )


def build_example_states(spark: SparkSession) -> DataFrame:
    """Generate the example state for every combination of minute and score difference."""
    return spark.range(
        -EXAMPLE_MAX_LEAD, EXAMPLE_MAX_LEAD + 1, numPartitions=1
    ).selectExpr(
        f"explode(sequence(0, {LAST_MINUTE})) AS match_minute",
        "id AS current_score_diff",
        *(f"{value}D AS {feature}" for feature, value in EXAMPLE_STATE.items()),
    )


@entry_point
def win_probability_trajectories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict outcome probabilities for every minute of each played match and flag its turning point.

    The turning point is the minute with the largest absolute change in home win probability.
    """
    predictions = score_match_states(spark, data_dir, warehouse_dir)
    return with_turning_points(
        predictions.select(*STATE_KEYS, "current_score_diff", *PROBABILITIES)
    )


@entry_point
def predict_what_if_states(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    states: DataFrame | None = None,
) -> DataFrame:
    """Predict outcome probabilities for ``states``, which must contain the ten feature columns.

    Defaults to the example state at every minute and score difference. Each prediction is independent of
    the other input rows.
    """
    model = load_or_train_model(spark, data_dir, warehouse_dir).model
    output_cols = (
        ["match_minute", "current_score_diff"] if states is None else states.columns
    )
    return model.predict(
        build_example_states(spark) if states is None else states
    ).select(*output_cols, *PROBABILITIES)


@entry_point
def model_comeback_review(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each comeback with the predicted chance at the largest deficit, at recovery and at its minimum.

    A side's chance is its win-or-draw probability. Recovery is the first minute after its largest
    deficit in which it no longer trails; it is null if that came after minute 95 or from an own goal.
    """
    comebacks = find_comebacks(score_match_states(spark, data_dir, warehouse_dir))
    return comebacks.join(
        current_matches(RECORDS.read(spark, data_dir)), "match_id"
    ).selectExpr(
        "match_id",
        "side",
        "IF(side = 'home', home_team_id, away_team_id) AS team_id",
        "final_outcome",
        "max_deficit",
        "deepest.match_minute AS deficit_minute",
        "level.match_minute AS recovery_minute",
        "deepest.chance AS chance_at_deficit",
        "level.chance AS chance_at_recovery",
        "lowest.chance AS lowest_chance",
        "lowest.match_minute AS lowest_minute",
    )
