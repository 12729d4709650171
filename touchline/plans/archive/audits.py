"""Data quality checks for the bronze archive: profiling and reconciliation of its three tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.events import SHOOTOUT_PERIOD, with_shot_details
from touchline.functions.shapes import extract_field_paths, to_json_shape
from touchline.operators.joins import union_by_name
from touchline.operators.ranking import top_k_per_group
from touchline.plans.teams.results import get_played_matches
from touchline.registry import entry_point
from touchline.sources.tables import EVENTS, LINEUPS, RECORDS, read_events

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


@entry_point
def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three bronze tables in one row: exact row counts, distinct counts and ingestion times.

    Row counts include duplicates and superseded versions, and distinct counts exclude nulls.
    ``carded_rows`` counts the lineup rows with a non-empty cards array.
    """
    match_stats = RECORDS.read_all(spark, data_dir).selectExpr(
        "count(*) AS match_rows",
        "count(DISTINCT match_id) AS n_matches",
        "count(DISTINCT competition_id) AS n_competitions",
        "count(DISTINCT season_id) AS n_seasons",
    )
    event_stats = EVENTS.read_all(spark, data_dir).selectExpr(
        "count(*) AS event_rows",
        "count(DISTINCT match_id) AS event_matches",
        "count(DISTINCT event_type_name) AS event_types",
        "count(player_id) AS player_event_rows",
        "min(ingestion_ts) AS first_ingestion_ts",
        "max(ingestion_ts) AS last_ingestion_ts",
    )
    lineup_stats = LINEUPS.read_all(spark, data_dir).selectExpr(
        "count(*) AS lineup_rows",
        "count(DISTINCT match_id) AS lineup_matches",
        "count(DISTINCT team_id) AS n_teams",
        "count(DISTINCT player_id) AS n_players",
        "count(DISTINCT country_id) AS n_countries",
        "count_if(cards_json != '[]') AS carded_rows",
    )
    profiles = union_by_name([match_stats, event_stats, lineup_stats])
    return profiles.selectExpr(
        *(f"max({metric}) AS {metric}" for metric in profiles.columns)
    )


@entry_point
def bronze_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events, matches and players per load month and overall ('all').

    Only HyperLogLog sketches are shuffled, so this check is cheap for very large loads. The estimates
    are typically within 1%; ``n_rows`` is exact.
    """
    id_columns = {
        "approx_events": "event_id",
        "approx_matches": "match_id",
        "approx_players": "player_id",
    }
    monthly_sketches = (
        EVENTS.read(spark, data_dir)
        .groupBy(F.expr("trunc(date(ingestion_ts), 'month') AS month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in id_columns.items()
            ),
        )
    )
    return (
        monthly_sketches.rollup("month")
        .agg(
            F.expr(
                "IF(grouping(month) = 1, 'all', date_format(month, 'yyyy-MM')) AS load_month"
            ),
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
        .drop("month")
    )


@entry_point
def bronze_top_values(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Rank event types by event count, teams by lineup count and countries by lineup row count.

    Each of the three leaderboards has up to ``size`` rows. Teams are grouped by name, so a renamed team
    appears under each name. Null countries form their own group.
    """
    events = EVENTS.read(spark, data_dir)
    lineups = LINEUPS.read(spark, data_dir)
    team_matches = lineups.select("team_name", "match_id").distinct()
    entries = [
        events.selectExpr("'event_type' AS board", "event_type_name AS label"),
        team_matches.selectExpr("'team' AS board", "team_name AS label"),
        lineups.selectExpr("'country' AS board", "country_name AS label"),
    ]
    counts = (
        union_by_name(entries).groupBy("board", "label").agg(F.count("*").alias("n"))
    )
    ranked = top_k_per_group(
        counts, ["board"], [F.desc("n"), F.asc_nulls_last("label")], size
    )
    return ranked.select("board", "rank_no", "label", "n")


@entry_point
def bronze_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that lack a record, events or exactly two lineups, or have events for unlisted players.

    The silver jobs silently drop rows with these referential integrity issues. A union and group-by
    replaces the full outer joins, and all inputs are pre-aggregated before the shuffle.
    """
    lineups = LINEUPS.read(spark, data_dir)
    player_refs = [
        EVENTS.read(spark, data_dir).selectExpr(
            "match_id", "player_id", "false AS is_listing"
        ),
        lineups.selectExpr("match_id", "player_id", "true AS is_listing"),
    ]
    player_event_counts = (
        union_by_name(player_refs)
        .groupBy("match_id", "player_id")
        .agg(
            F.expr("count_if(NOT is_listing) AS event_rows"),
            F.expr("IF(any(is_listing), 0, count(player_id)) AS unlisted_events"),
        )
    )
    lineup_teams = (
        lineups.select("match_id", "team_id")
        .distinct()
        .selectExpr("match_id", "1 AS lineup_teams")
    )
    match_records = RECORDS.read(spark, data_dir).selectExpr(
        "match_id", "1 AS record_rows"
    )
    count_columns = ("record_rows", "event_rows", "lineup_teams", "unlisted_events")
    return (
        union_by_name([match_records, lineup_teams, player_event_counts])
        .groupBy("match_id")
        .agg(
            *(
                F.expr(f"zeroifnull(sum({column})) AS {column}")
                for column in count_columns
            )
        )
        .filter(
            "record_rows = 0 OR event_rows = 0 OR lineup_teams != 2 OR unlisted_events > 0"
        )
    )


@entry_point
def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose recorded score differs from the goals in their shot events, excluding shoot-outs.

    The training table takes its label from the recorded score and its features from the events.
    Mismatches are usually caused by own goals or missing events.
    """
    goals = (
        with_shot_details(read_events(spark, data_dir))
        .groupBy("match_id", "team_id")
        .agg(F.expr(f"count_if(is_goal AND match_period < {SHOOTOUT_PERIOD}) AS goals"))
    )
    return (
        get_played_matches(RECORDS.read(spark, data_dir))
        .join(goals, "match_id", "left")
        .groupBy("match_id", "home_score", "away_score")
        .agg(
            F.expr("sum(IF(team_id = home_team_id, goals, 0)) AS home_event_goals"),
            F.expr("sum(IF(team_id = away_team_id, goals, 0)) AS away_event_goals"),
            F.expr("count(goals) > 0 AS has_events"),
        )
        .filter("home_score != home_event_goals OR away_score != away_event_goals")
    )


@entry_point
def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event type's payload fields, two levels deep, with their frequency and first-seen time.

    Only non-null fields of JSON object payloads are counted. ``share`` is the fraction of the
    type's events that contain the field.
    """
    paths = F.array_distinct(
        F.filter(extract_field_paths("shape"), lambda field: field["kind"] != "null")[
            "name"
        ]
    )
    return (
        read_events(spark, data_dir)
        .groupBy("event_type_name", to_json_shape("raw_json").alias("shape"))
        .agg(F.count("*").alias("n_events"), F.min("ingestion_ts").alias("first_seen"))
        # Append a null sentinel path that every event has, so its count is the event type's total.
        .withColumn("field_path", F.explode(F.array_append(paths, None)))
        .groupBy("event_type_name", "field_path")
        .agg(
            F.sum("n_events").alias("n_events"), F.min("first_seen").alias("first_seen")
        )
        .withColumn(
            "share",
            F.col("n_events")
            / F.max("n_events").over(Window.partitionBy("event_type_name")),
        )
        .filter("field_path IS NOT NULL")
        .select("event_type_name", "field_path", "n_events", "share", "first_seen")
    )
