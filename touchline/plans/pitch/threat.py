"""Expected threat (xT): the probability that possession in a zone ends in a goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.events import (
    SHOOTOUT_PERIOD,
    with_pass_details,
    with_shot_details,
)
from touchline.functions.pitch import WIDTH, is_on_pitch, count_zones, get_zone_index
from touchline.operators.graphs import compute_absorption_probabilities
from touchline.registry import entry_point
from touchline.sources.tables import read_events

CELL_SIZE = 10


def count_ball_transitions(events: DataFrame) -> DataFrame:
    """Count shots and passes by source cell and, for completed passes, target cell."""
    actions = events.filter(
        f"event_type_name IN ('Shot', 'Pass') AND match_period < {SHOOTOUT_PERIOD}"
    )
    is_completed_pass = F.expr("is_pass AND NOT is_failed_pass") & is_on_pitch(
        "end_x", "end_y"
    )
    target_cell = F.when(is_completed_pass, get_zone_index(CELL_SIZE, "end_x", "end_y"))
    return (
        with_pass_details(with_shot_details(actions.filter(is_on_pitch())))
        .groupBy(get_zone_index(CELL_SIZE).alias("source"), target_cell.alias("target"))
        .agg(F.count("*").alias("steps"), F.count_if("is_goal").alias("successes"))
    )


@entry_point
def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pitch cell's threat: the probability of a goal, directly or after completed passes.

    Shots and passes form a Markov chain over the 96 cells, in which a shot or a failed pass ends the
    possession. Shoot-outs are excluded.
    """
    num_y_cells = WIDTH // CELL_SIZE
    return compute_absorption_probabilities(
        count_ball_transitions(read_events(spark, data_dir)), count_zones(CELL_SIZE)
    ).selectExpr(
        f"int(state DIV {num_y_cells}) AS cell_x",
        f"pmod(state, {num_y_cells}) AS cell_y",
        "steps AS n_actions",
        "successes AS n_goals",
        "moves AS n_moves",
        "chance AS threat",
    )
