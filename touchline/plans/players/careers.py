"""Career totals per player.

Events are pre-aggregated by match and player. This reduces skew by spreading a high-volume player's
events over one group per match, and replaces the distinct count of matches with a plain count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.events import with_pass_details, with_shot_details
from touchline.registry import entry_point
from touchline.sources.tables import read_events
from touchline.sources.warehouse import Table, Warehouse

CAREER_STATS = Table(
    "silver.player_career_stats",
    "silver",
    "Career totals and finishing ratios per player",
    checks=(
        "count(*) AS players",
        "count_if(total_shots > 0) AS players_with_shots",
        "count_if(total_goals > 0) AS players_with_goals",
    ),
)

APPEARANCE_AGGREGATIONS = {
    "events": "count(*)",
    "shots": "count_if(is_shot)",
    "goals": "count_if(is_goal)",
    "xg": "sum(coalesce(xg, 0))",
    "passes": "count_if(is_pass)",
    "assists": "count_if(is_assist)",
    "pressures": "count_if(event_type_name = 'Pressure')",
    "dribbles": "count_if(event_type_name = 'Dribble')",
}


def aggregate_appearances(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate events from all periods by match, player and any ``extra_keys``.

    ``max`` on a string column forces a sort aggregate in Spark. Events are therefore hash-aggregated
    first, with the name in the grouping key, so that only the pre-aggregated rows are sorted.
    """
    group_keys = ["match_id", "player_id", *extra_keys]
    max_ingestion_ts = F.expr("max(ingestion_ts) AS ingestion_ts")
    sum_exprs = (F.sum(name).alias(name) for name in APPEARANCE_AGGREGATIONS)
    return (
        with_pass_details(with_shot_details(events.filter("player_id IS NOT NULL")))
        .groupBy(*group_keys, "player_name")
        .agg(
            max_ingestion_ts,
            *(
                F.expr(f"{agg_sql} AS {name}")
                for name, agg_sql in APPEARANCE_AGGREGATIONS.items()
            ),
        )
        .groupBy(*group_keys)
        .agg(F.max("player_name").alias("player_name"), max_ingestion_ts, *sum_exprs)
    )


def aggregate_career_stats(appearances: DataFrame) -> DataFrame:
    """Aggregate appearances by player id, using ``max(player_name)`` for players with multiple names."""
    return appearances.groupBy("player_id").agg(
        F.expr("max(player_name) AS player_name"),
        F.expr("count(match_id) AS total_matches"),
        F.expr("sum(shots) AS total_shots"),
        F.expr("sum(goals) AS total_goals"),
        F.expr("sum(xg) AS total_xg"),
        F.expr("zeroifnull(try_divide(sum(xg), sum(shots))) AS avg_xg_per_shot"),
        F.expr(
            "zeroifnull(try_divide(100D * sum(goals), sum(shots))) AS shot_conversion_pct"
        ),
        F.expr("sum(pressures) AS total_pressures"),
        F.expr("sum(dribbles) AS total_dribbles"),
    )


def read_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the career table if ``data_dir`` is a warehouse, otherwise compute it from events."""
    return Warehouse(spark, data_dir).read_or(
        CAREER_STATS,
        lambda: aggregate_career_stats(
            aggregate_appearances(read_events(spark, data_dir))
        ),
    )


def write_careers(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite the career table and return it."""
    return warehouse.replace(
        CAREER_STATS,
        aggregate_career_stats(aggregate_appearances(events)),
        stamp="last_updated",
    )


@entry_point
def build_player_career_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``silver.player_career_stats``: matches, shots, goals, xG, pressures and dribbles.

    There is one row per player id with an event. A shot without a readable xG adds 0, and both
    finishing ratios are 0 for a player who never shot.
    """
    return write_careers(Warehouse(spark, warehouse_dir), read_events(spark, data_dir))


@entry_point
def player_passes_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's matches, attempted passes and goal assists.

    Both completed and incomplete passes are counted. A pass is an assist only if its payload flags it
    as leading to a goal.
    """
    return (
        aggregate_appearances(read_events(spark, data_dir))
        .groupBy("player_id")
        .agg(
            F.expr("max(player_name) AS player_name"),
            F.expr("count(match_id) AS total_matches"),
            F.expr("sum(passes) AS total_passes"),
            F.expr("sum(assists) AS total_assists"),
        )
    )
