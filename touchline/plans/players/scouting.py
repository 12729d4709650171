"""Player similarity search based on shot and pass locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.events import is_type
from touchline.functions.pitch import is_on_pitch, count_zones, get_zone_index
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.registry import entry_point
from touchline.sources.tables import EVENTS

ZONE_SIZE = 20


def build_location_profiles(events: DataFrame, min_events: int) -> DataFrame:
    """Build an L2-normalised ``vector`` of shot and pass counts by zone for each player with enough events."""
    num_zones = count_zones(ZONE_SIZE)
    feature_index = get_zone_index(ZONE_SIZE) + F.when(
        is_type("Pass"), num_zones
    ).otherwise(0)
    return (
        events.filter("event_type_name IN ('Shot', 'Pass') AND player_id IS NOT NULL")
        .filter(is_on_pitch())
        .groupBy("player_id", feature_index.alias("slot"))
        .agg(F.expr("double(count(*)) AS n"))
        .groupBy("player_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(slot, n))) AS slots"),
            F.expr("sum(n) AS n_events"),
            F.expr("sqrt(sum(n * n)) AS norm"),
        )
        .filter(F.col("n_events") >= min_events)
        .selectExpr(
            "player_id",
            f"transform(sequence(0, {2 * num_zones - 1}), slot -> coalesce(slots[slot], 0) / norm) AS vector",
        )
    )


@entry_point
def similar_players(
    spark: SparkSession,
    data_dir: str,
    min_events: int = 50,
    size: int = 5,
    recall: float = 0.98,
) -> DataFrame:
    """Find each player's nearest neighbours by cosine similarity of shot and pass locations.

    A profile counts a player's shots and passes in 24 zones, and players with fewer than ``min_events``
    are excluded. Similarity scores are exact, but the search is approximate: it finds about ``recall``
    of the true neighbours.
    """
    profiles = build_location_profiles(EVENTS.read(spark, data_dir), min_events)
    neighbours = find_nearest_neighbours(
        profiles.withColumnRenamed("player_id", "id"), size, recall
    )
    return neighbours.selectExpr(
        "id AS player_id", "rank_no", "neighbour AS similar_player_id", "similarity"
    )
