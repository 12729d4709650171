"""Live match dashboard tables: shot map, xG timeline, pass networks and the full pitch analysis.

All outputs deduplicate events, keeping the latest delivery that passes every quality rule.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import utc_now
from touchline.functions.events import with_shot_details
from touchline.operators.joins import lookup, union_by_name
from touchline.operators.ranking import top_k_per_group
from touchline.operators.sequences import sums_before
from touchline.plans.pitch.heatmaps import count_touches_per_cell
from touchline.plans.pitch.passing import (
    NODE_KEYS,
    PassNetworks,
    compute_node_degrees,
    build_network_nodes,
    get_network_passes,
)
from touchline.plans.pitch.report import PitchReport, of_match, write_pitch_report
from touchline.plans.pitch.shots import build_shot_markers, summarize_players
from touchline.plans.teams.results import materialize_current_matches
from touchline.registry import entry_point
from touchline.sources.storage import materialize
from touchline.sources.tables import LIVE_FEED, RECORDS
from touchline.sources.warehouse import Table, Warehouse
from touchline.streaming.deliveries import EventUpserter, MaterializedView
from touchline.streaming.dimensions import DimensionSnapshot
from touchline.streaming.enrichment import match_teams
from touchline.streaming.feed_files import pitch_events
from touchline.streaming.live_tables import PITCH_EVENTS, SILVER
from touchline.streaming.match_figures import run_metrics_job
from touchline.streaming.quality import accepted, with_validation_results
from touchline.streaming.runner import CATCH_UP, StreamJob, StreamOptions

XG_TIMELINE = Table(
    "live.gold_shot_map",
    "gold",
    "Each live shot's marker, with its team's running xG and goals",
)
NETWORK_SNAPSHOTS = Table(
    "live.gold_pass_networks", "gold", "Each team's pass network after every 15 minutes"
)
LATEST_VALID_EVENTS = Table(
    "live.silver_counted_events", "silver", "Each event's last good delivery"
)
REPORT_PITCH_EVENTS = replace(PITCH_EVENTS, name="live.gold_report_pitch_events")

SNAPSHOT_MINUTES = 15
HALF_MINUTES = 45

_PITCH_EVENT_COLUMNS = [
    "team_id",
    "player_id",
    "match_period",
    "match_minute",
    "location_x",
    "location_y",
]
_INDEXES_PER_BLOCK = 1024


def build_xg_timeline(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Return shot markers with each team's running shot count, xG and goals, accumulated in event order."""
    extra_columns = ("match_period", "match_minute", "event_index")
    markers = build_shot_markers(
        events.filter("is_shot AND team_id IS NOT NULL"), matches, *extra_columns
    )
    sort_key = F.coalesce("event_index", F.lit(2**31))
    prior_totals = sums_before(
        markers.withColumns({"shots": F.lit(1), "goals": F.col("is_goal").cast("int")}),
        ["match_id", "team_id"],
        [sort_key, "event_id"],
        {f"{name}_before": name for name in ("shots", "xg", "goals")},
        block=F.floor(sort_key / _INDEXES_PER_BLOCK),
    )
    return prior_totals.selectExpr(
        *markers.drop("event_index").columns,
        "int(shots_before + 1) AS shot_no",
        "round(xg_before + zeroifnull(xg), 12) AS running_xg",
        "goals_before + goals AS running_goals",
    )


def network_snapshots(events: DataFrame) -> DataFrame:
    """Return cumulative pass network nodes and edges at 15-minute intervals. Nodes have a null ``receiver_id``."""
    step = SNAPSHOT_MINUTES
    half_end = f"{HALF_MINUTES} * match_period"
    next_boundary = f"floor(match_minute / {step} + 1) * {step}"
    cutoff = F.expr(
        f"int(least(greatest({next_boundary}, {half_end} - {HALF_MINUTES - step}), {half_end}))"
    )
    binned = (
        events.filter("match_period IN (1, 2)")
        .dropna(subset=["team_id", "match_minute"])
        .withColumn("mark", cutoff)
    )
    last_cutoffs = binned.groupBy("match_id").agg(F.max("mark").alias("last_mark"))
    # Treat each snapshot as a separate match so the full-network thresholds apply per snapshot.
    passes = (
        lookup(
            get_network_passes(binned, "event_id", "mark"), last_cutoffs, ["match_id"]
        )
        .withColumn(
            "snapshot_minute", F.explode(F.sequence("mark", "last_mark", F.lit(step)))
        )
        .withColumns(
            {
                "match_id": F.struct("match_id", "snapshot_minute"),
                "pass_no": F.col("event_id"),
            }
        )
    )
    nodes = build_network_nodes(passes)
    edges = (
        PassNetworks(passes, nodes).links().withColumnRenamed("passer_id", "player_id")
    )
    return union_by_name(
        [nodes, edges.join(nodes.select(*NODE_KEYS, "mean_x", "mean_y"), NODE_KEYS)]
    ).selectExpr(
        "match_id.match_id",
        "team_id",
        "match_id.snapshot_minute",
        "player_id AS passer_id",
        "receiver_id",
        "mean_x",
        "mean_y",
        "n_passes",
    )


def build_player_reports(
    events: DataFrame, report: PitchReport, matches: DataFrame
) -> DataFrame:
    """Combine the metrics from all pitch report tables into one row per match, team and player."""
    peak_cells = top_k_per_group(
        count_touches_per_cell(events, NODE_KEYS),
        NODE_KEYS,
        [F.desc("touches"), "centre_x", "centre_y"],
        1,
    )
    player_reports = (
        summarize_players(events.filter("team_id IS NOT NULL"), NODE_KEYS)
        .join(
            peak_cells.selectExpr(
                *NODE_KEYS, "centre_x peak_x", "centre_y peak_y", "touches peak_touches"
            ),
            NODE_KEYS,
            "left",
        )
        .join(
            report.nodes.select(*NODE_KEYS, "mean_x", "mean_y", "n_passes"),
            NODE_KEYS,
            "left",
        )
        .join(
            compute_node_degrees(report.nodes, report.links).select(
                *NODE_KEYS, "out_strength", "in_strength"
            ),
            NODE_KEYS,
            "left",
        )
    )
    team_xg = "CASE team_id WHEN home_team_id THEN home_xg WHEN away_team_id THEN away_xg END AS team_xg"
    match_summaries = report.summaries.join(matches, "match_id")
    return player_reports.join(match_summaries, "match_id", "left").selectExpr(
        *player_reports.columns, team_xg
    )


def _filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    return accepted(with_validation_results(deliveries))


@entry_point
def stream_shot_map_xg_line(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update the live shot map and each team's running xG as shots and corrections arrive.

    Shots with a missing xG or location are retained. Away team shots are mirrored once the match
    record is available, even if it arrives while the job is running.
    """
    teams = DimensionSnapshot.of_records(spark, data_dir, match_teams)
    return run_metrics_job(
        StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options),
        XG_TIMELINE,
        lambda events: build_xg_timeline(events, teams.rows),
        [*_PITCH_EVENT_COLUMNS, "event_index", "is_shot", "is_goal", "xg"],
        prepare=lambda deliveries: with_shot_details(
            _filter_valid_deliveries(deliveries)
        ),
        fixtures=teams,
    )


@entry_point
def stream_pass_network_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain snapshots of each team's pass network at 15-minute intervals of a live match.

    Snapshots are cumulative, and stoppage time is included in the last snapshot of its half. Late events
    and corrections update earlier snapshots.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    input_columns = [
        *_PITCH_EVENT_COLUMNS,
        "event_type_name",
        "player_name",
        "raw_json",
    ]
    return run_metrics_job(
        job,
        NETWORK_SNAPSHOTS,
        network_snapshots,
        input_columns,
        prepare=_filter_valid_deliveries,
    )


@entry_point
def live_pitch_analysis(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    match_id: int | None = None,
    team_id: int | None = None,
    player_id: int | None = None,
) -> DataFrame:
    """Run the pitch analysis on the live pitch events, and return a row per match, team and player.

    If the live job maintains ``live.gold_pitch_events`` in this warehouse, that table is read as is;
    otherwise an equivalent table is first refreshed from the feed. ``match_id`` filters the input.
    ``team_id`` and ``player_id`` only filter the output, since their metrics depend on the whole match.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source = (
        PITCH_EVENTS if warehouse.checkpoint(SILVER).exists() else REPORT_PITCH_EVENTS
    )
    if source is REPORT_PITCH_EVENTS:
        job = StreamJob(spark, LIVE_FEED, data_dir, warehouse.root, CATCH_UP)
        deliveries = job.input.withColumn("ingested_at", utc_now())
        EventUpserter(
            job,
            deliveries,
            LATEST_VALID_EVENTS,
            [MaterializedView(source, pitch_events)],
            prepare=_filter_valid_deliveries,
        ).run()

    def write_report_table(table: Table, df: DataFrame) -> DataFrame:
        return warehouse.replace(
            replace(table, name=table.name.replace("gold.", "live.gold_report_")), df
        )

    schema = pitch_events(
        LIVE_FEED.empty(spark).withColumn("ingested_at", utc_now())
    ).schema
    # The source table keeps changing, so materialize it to give the whole report a consistent snapshot.
    events = materialize(of_match(warehouse.read(source, schema), match_id))
    events = events.withColumnRenamed("event_type", "event_type_name")
    matches = materialize_current_matches(
        of_match(RECORDS.read(spark, data_dir), match_id)
    )
    player_reports = build_player_reports(
        events, write_pitch_report(write_report_table, events, matches), matches
    )
    for column, value in {"team_id": team_id, "player_id": player_id}.items():
        if value is not None:
            player_reports = player_reports.filter(F.col(column) == value)
    return player_reports
