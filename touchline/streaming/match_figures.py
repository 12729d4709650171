"""Live match metrics that are idempotent under retries and recomputed when corrections arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import utc_now
from touchline.functions.events import is_in_possession
from touchline.ml.model import PROBABILITIES
from touchline.ml.states import (
    FEATURES,
    fixtures_with_form,
    build_live_states,
    with_shot_and_card_details,
)
from touchline.ml.training import load_or_train_model
from touchline.registry import entry_point
from touchline.sources.tables import LIVE_FEED
from touchline.sources.warehouse import Table
from touchline.streaming.deliveries import EventUpserter, Transform, MaterializedView
from touchline.streaming.dimensions import DimensionSnapshot
from touchline.streaming.runner import CATCH_UP, StreamJob, StreamOptions

MATCH_STATE = Table(
    "live.gold_match_state",
    "gold",
    "Events, shots and possession per match, minute and team",
)
SCOREBOARD = Table("live.gold_scoreboard", "gold", "Score and xG per match and team")
SHOT_MOMENTUM = Table(
    "live.gold_shot_momentum", "gold", "Shots and xG per team over sliding five minutes"
)
MODEL_PROBABILITIES = Table(
    "live.gold_model_probabilities", "gold", "The win model's view of each live minute"
)

MOMENTUM_WINDOW_DURATION = "5 minutes"
MOMENTUM_SLIDE_DURATION = "1 minute"

_SHOT_COLUMNS = ["team_id", "is_shot", "is_goal", "xg"]


def with_live_details(deliveries: DataFrame) -> DataFrame:
    """Extract all payload fields the live metrics need, so the JSON is parsed only at ingestion."""
    return with_shot_and_card_details(deliveries).withColumn(
        "in_possession", is_in_possession()
    )


def match_state(events: DataFrame) -> DataFrame:
    """Aggregate metrics per match, minute and team; a null minute or team forms its own group."""
    return events.groupBy("match_id", "match_minute", "team_id").agg(
        F.expr("max(team_name) AS team_name"),
        F.expr("count(*) AS total_events"),
        F.expr("count_if(is_shot) AS shots"),
        F.expr("count_if(is_goal) AS goals"),
        F.expr("count_if(is_on_target) AS shots_on_target"),
        F.expr("avg(xg) AS avg_xg"),
        F.expr("count_if(in_possession) AS possession_events"),
        F.expr("100D * count_if(in_possession) / count(*) AS possession_pct"),
        F.expr("max(period_clock) AS last_event_time"),
    )


def scoreboard(events: DataFrame) -> DataFrame:
    """Aggregate event, shot, goal and xG totals per match and team."""
    return (
        events.filter("team_id IS NOT NULL")
        .groupBy("match_id", "team_id")
        .agg(
            F.expr("count(*) AS total_events"),
            F.expr("count_if(is_shot) AS shots"),
            F.expr("count_if(is_goal) AS goals"),
            F.expr("zeroifnull(sum(xg)) AS total_xg"),
            F.expr("max(match_minute) AS latest_minute"),
        )
    )


def shot_momentum(events: DataFrame) -> DataFrame:
    """Aggregate shots, goals and xG per match and team over sliding event-time windows."""
    return (
        events.filter("is_shot AND team_id IS NOT NULL")
        .groupBy(
            "match_id",
            "team_id",
            F.window("event_ts", MOMENTUM_WINDOW_DURATION, MOMENTUM_SLIDE_DURATION),
        )
        .agg(
            F.expr("count(*) AS shots"),
            F.expr("count_if(is_goal) AS goals"),
            F.expr("zeroifnull(sum(xg)) AS xg"),
        )
        .selectExpr(
            "match_id",
            "team_id",
            "window.start AS window_start",
            "shots",
            "goals",
            "xg",
        )
    )


def run_metrics_job(
    job: StreamJob,
    table: Table,
    compute_metrics: Transform,
    input_columns: Sequence[str],
    prepare: Transform = with_live_details,
    fixtures: DimensionSnapshot | None = None,
) -> DataFrame:
    """Maintain one metrics table, storing only each event's keys, ingestion time and ``input_columns``."""
    upserter = EventUpserter(
        job,
        job.input,
        Table(
            f"{table.name}_events", "silver", f"The current events behind {table.name}"
        ),
        views=[
            MaterializedView(
                table,
                lambda df: compute_metrics(df).withColumn("computed_at", utc_now()),
            )
        ],
        prepare=lambda df: prepare(df).select(
            "event_id", "match_id", "ingestion_ts", *input_columns
        ),
        fixtures=fixtures,
    )
    upserter.run()
    return upserter.read(table).drop("computed_at")


@entry_point
def stream_live_match_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain event, shot, goal, possession and xG metrics per match, minute and team.

    A shot on target is a goal or a save. Possession is the share of a team's events during which it had
    the ball.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    input_columns = [
        "match_minute",
        "team_name",
        "period_clock",
        "is_on_target",
        "in_possession",
        *_SHOT_COLUMNS,
    ]
    return run_metrics_job(job, MATCH_STATE, match_state, input_columns)


@entry_point
def stream_live_scoreboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain the live score and xG per match and team; goals overturned by a correction are removed."""
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    return run_metrics_job(
        job, SCOREBOARD, scoreboard, ["match_minute", *_SHOT_COLUMNS]
    )


@entry_point
def stream_shot_momentum(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Track each team's shots and xG over five-minute windows that slide by one minute.

    Each shot falls into five windows, and windows without shots produce no row.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    return run_metrics_job(
        job, SHOT_MOMENTUM, shot_momentum, ["event_ts", *_SHOT_COLUMNS]
    )


@entry_point
def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Score live matches with the saved win model; late events and corrections update earlier minutes.

    Each match has one row per minute up to its latest event. Scoring requires a match record for the
    teams and date; records that arrive while the job is running take effect in the next micro-batch.
    """
    model = load_or_train_model(spark, data_dir, warehouse_dir).model
    fixtures = DimensionSnapshot.of_records(spark, data_dir, fixtures_with_form)
    return run_metrics_job(
        StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options),
        MODEL_PROBABILITIES,
        lambda events: model.predict(build_live_states(events, fixtures.rows)).select(
            "match_id", *FEATURES, *PROBABILITIES
        ),
        ["match_minute", "event_type_name", "is_red_card", *_SHOT_COLUMNS],
        fixtures=fixtures,
    )
