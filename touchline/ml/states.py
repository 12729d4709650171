"""Match states: point-in-time features for each minute of a match, shared by training and live scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.events import is_sending_off, with_shot_details
from touchline.functions.numbers import round_half_up
from touchline.plans.teams.form import with_form_points
from touchline.plans.teams.results import (
    get_played_matches,
    materialize_current_matches,
    filter_matches_with_result,
)
from touchline.registry import entry_point
from touchline.sources.tables import RECORDS, read_events
from touchline.sources.warehouse import Table, Warehouse

LAST_MINUTE = 95
STATE_KEYS = ["match_id", "match_minute"]

# Order matters: outcomes are in label index order, and features are in model input order.
OUTCOMES = ("home_win", "draw", "away_win")
FEATURES = (
    "match_minute",
    "current_score_diff",
    "home_xg_so_far",
    "away_xg_so_far",
    "home_shots",
    "away_shots",
    "home_red_cards",
    "away_red_cards",
    "home_form_pts",
    "away_form_pts",
)

TRAINING_STATES = Table(
    "ml.training_match_states",
    "gold",
    "Every played match at every minute, with its final outcome",
    checks=(
        "count(*) AS samples",
        "count(DISTINCT match_id) AS matches",
        "try_divide(count(*), count(DISTINCT match_id)) AS samples_per_match",
    ),
)

_CUMULATIVE_FEATURES = {
    "current_score_diff": "IF(is_home, goals, 0) - IF(is_away, goals, 0)",
    "home_xg_so_far": "IF(is_home, xg, 0)",
    "away_xg_so_far": "IF(is_away, xg, 0)",
    "home_shots": "IF(is_home, shots, 0)",
    "away_shots": "IF(is_away, shots, 0)",
    "home_red_cards": "IF(is_home, red_cards, 0)",
    "away_red_cards": "IF(is_away, red_cards, 0)",
}


def with_shot_and_card_details(events: DataFrame) -> DataFrame:
    """Add the columns that affect a match state: the shot details and ``is_red_card``."""
    return with_shot_details(events).withColumn("is_red_card", is_sending_off())


def build_match_states(matches: DataFrame, enriched_events: DataFrame) -> DataFrame:
    """Expand each match to one row per minute from 0 to ``last_minute``, with cumulative event features.

    An event counts from its own minute onward; stoppage-time minutes overlap with the next half.
    Running sums are computed over only the minutes with shots or fouls (at most two rows
    per match and minute) and then forward-filled, so the dense output is
    never sorted or shuffled.
    """
    minute_totals = (
        enriched_events.filter(
            f"event_type_name IN ('Shot', 'Foul Committed') AND match_minute <= {LAST_MINUTE}"
        )
        .groupBy(
            F.expr("match_id AS of_match"),
            "team_id",
            F.expr("greatest(match_minute, 0) AS at_minute"),
        )
        .agg(
            F.expr("count_if(is_shot) AS shots"),
            F.expr("count_if(is_goal) AS goals"),
            F.expr("sum(coalesce(xg, 0)) AS xg"),
            F.expr("count_if(is_red_card) AS red_cards"),
        )
    )
    # Use a sort-merge join so tasks are sized by event volume, which the large exploded output scales with.
    increments = matches.join(
        minute_totals.hint("merge"),
        F.expr("of_match = match_id AND team_id IN (home_team_id, away_team_id)"),
        "left",
    ).selectExpr(
        "*", "team_id = home_team_id AS is_home", "team_id = away_team_id AS is_away"
    )
    match_window = Window.partitionBy("match_id").orderBy("at_minute", "team_id")
    window_exprs = {
        **{
            name: f"sum({increment})"
            for name, increment in _CUMULATIVE_FEATURES.items()
        },
        "step_no": "row_number()",
        "next_minute": f"lead(at_minute, 1, {LAST_MINUTE + 1})",
    }
    return (
        increments.withColumns(
            {
                name: F.expr(expr).over(match_window)
                for name, expr in window_exprs.items()
            }
        )
        .selectExpr(
            "*",
            "IF(step_no = 1, 0, at_minute) AS from_minute",
            "least(next_minute - 1, last_minute) AS to_minute",
        )
        .filter("from_minute <= to_minute")
        .selectExpr("*", "explode(sequence(from_minute, to_minute)) AS match_minute")
        .selectExpr(
            *matches.columns,
            "match_minute",
            *(
                f"IF(match_minute >= at_minute, {name}, 0) AS {name}"
                for name in _CUMULATIVE_FEATURES
            ),
        )
    )


def final_outcome() -> Column:
    """Derive a played match's outcome from its recorded score."""
    return F.expr(
        """CASE WHEN home_score > away_score THEN 'home_win' WHEN home_score = away_score THEN 'draw'
                ELSE 'away_win' END AS final_outcome"""
    )


def build_labelled_states(played_matches: DataFrame, events: DataFrame) -> DataFrame:
    """Build all 96 states of each played match, labelled with its ``final_outcome``."""
    labelled_matches = played_matches.select(
        "*", F.lit(LAST_MINUTE).alias("last_minute"), final_outcome()
    )
    return build_match_states(labelled_matches, with_shot_and_card_details(events))


def build_live_states(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Build the states of each match in ``fixtures``, up to its latest event minute."""
    latest_minutes = (
        events.filter("match_minute IS NOT NULL")
        .groupBy("match_id")
        .agg(F.expr(f"least(max(match_minute), {LAST_MINUTE}) AS last_minute"))
    )
    return build_match_states(fixtures.join(latest_minutes, "match_id"), events)


def fixtures_with_form(records: DataFrame) -> DataFrame:
    """Return every recorded match, played or not, with its date, teams and their pre-match form."""
    matches = materialize_current_matches(records)
    return with_form_points(matches, filter_matches_with_result(matches)).drop(
        "home_score", "away_score"
    )


def build_training_states(records: DataFrame, events: DataFrame) -> DataFrame:
    """Build the training table: match id, the ten features and the final outcome."""
    played_matches = filter_matches_with_result(materialize_current_matches(records))
    states = build_labelled_states(
        with_form_points(played_matches, played_matches), events
    )
    return states.select("match_id", *FEATURES, "final_outcome")


def read_training_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored training table if ``data_dir`` is a warehouse; otherwise compute it from the archive."""
    return Warehouse(spark, data_dir).read_or(
        TRAINING_STATES,
        lambda: build_training_states(
            RECORDS.read(spark, data_dir), read_events(spark, data_dir)
        ),
    )


def write_training_states(
    warehouse: Warehouse, records: DataFrame, events: DataFrame
) -> DataFrame:
    """Overwrite the training table and return it."""
    return warehouse.replace(TRAINING_STATES, build_training_states(records, events))


@entry_point
def build_training_match_states(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``ml.training_match_states``: every played match at minutes 0 to 95, with its outcome.

    The features are the score difference, each side's cumulative xG, shots and red cards, and its form before
    the match date. Event features are 0 for a match without events. The outcome comes from the recorded score.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return write_training_states(
        warehouse, RECORDS.read(spark, data_dir), read_events(spark, data_dir)
    )


@entry_point
def training_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training data: sample count, mean score difference and mean xG per final outcome.

    Home wins should show a positive mean difference and away wins a negative one; otherwise, labels and
    events are misaligned.
    """
    states = build_labelled_states(
        get_played_matches(RECORDS.read(spark, data_dir)), read_events(spark, data_dir)
    )
    return states.groupBy("final_outcome").agg(
        F.count("*").alias("samples"),
        round_half_up(F.avg("current_score_diff"), 2).alias("avg_score_diff"),
        round_half_up(F.avg("home_xg_so_far"), 2).alias("avg_home_xg"),
        round_half_up(F.avg("away_xg_so_far"), 2).alias("avg_away_xg"),
    )
