"""Anomaly detection for events with an unusual player role or location.

A *pattern* is a combination of event type, player role and distance band from the opponent's goal.
Pattern frequencies are estimated from the archive. The model has one row per pattern, regardless of archive size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.pitch import LENGTH, WIDTH
from touchline.operators.joins import lookup
from touchline.plans.players.roles import get_starting_roles
from touchline.registry import entry_point
from touchline.sources.storage import materialize
from touchline.sources.tables import EVENTS, LINEUPS

BAND_WIDTH = 20
UNKNOWN_ROLE = "unlisted player"
PATTERN_KEYS = ["event_type_name", "role", "band"]


def with_patterns(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Filter to events with a player and a location, and add ``role``, ``goal_distance`` and ``band``."""
    located_events = events.dropna(subset=["player_id", "location_x", "location_y"])
    return (
        lookup(located_events, get_starting_roles(lineups), ["match_id", "player_id"])
        .fillna({"role": UNKNOWN_ROLE})
        .withColumn(
            "goal_distance",
            F.expr(f"hypot({LENGTH} - location_x, {WIDTH // 2} - location_y)"),
        )
        .withColumn(
            "band", F.expr(f"floor(least(goal_distance, {LENGTH - 1}) / {BAND_WIDTH})")
        )
    )


def compute_pattern_surprisal(events: DataFrame) -> DataFrame:
    """Compute each pattern's role and location frequencies and their combined surprisal, ``surprise_bits``.

    ``role_share`` is P(role | event type). ``place_share`` is the minimum of P(band | event type) and
    P(band | role). Both are conditional, so a rare event type is not anomalous by itself. Unknown roles
    get a ``role_share`` of 1, so missing lineup data is not treated as an anomaly either.
    """

    def conditional_prob(column: str, given: str) -> Column:
        return F.sum("count").over(Window.partitionBy(given, column)) / F.sum(
            "count"
        ).over(Window.partitionBy(given))

    share_cols = {
        "role_share": F.when(F.col("role") == UNKNOWN_ROLE, 1.0).otherwise(
            conditional_prob("role", "event_type_name")
        ),
        "place_share": F.least(
            conditional_prob("band", "event_type_name"),
            conditional_prob("band", "role"),
        ),
    }
    patterns = events.groupBy(*PATTERN_KEYS).count().withColumns(share_cols)
    return patterns.selectExpr(
        *PATTERN_KEYS, *share_cols, "-log2(role_share * place_share) AS surprise_bits"
    )


@entry_point
def event_anomaly_flags(
    spark: SparkSession, data_dir: str, min_surprise_bits: float = 11
) -> DataFrame:
    """Flag events whose player role and location are anomalous for their type, with a reason for each.

    A typical example is a long-range shot by a goalkeeper. A surprisal of 11 bits corresponds to a probability
    of about 1 in 2,000. ``surprise_bits`` can be used to rank events for review or highlights.
    """
    event_cols = [
        "event_id",
        "match_id",
        "match_minute",
        "team_id",
        "player_id",
        "player_name",
        "location_x",
        "location_y",
    ]
    enriched_events = with_patterns(
        EVENTS.read(spark, data_dir), LINEUPS.read(spark, data_dir)
    )
    events = materialize(
        enriched_events.select(*event_cols, *PATTERN_KEYS, "goal_distance")
    )
    # Materializing the patterns gives Spark size statistics, so it broadcasts them instead of shuffling the events.
    anomalous_patterns = materialize(
        compute_pattern_surprisal(events).filter(
            F.col("surprise_bits") >= min_surprise_bits
        )
    )
    return events.join(anomalous_patterns, PATTERN_KEYS).selectExpr(
        *event_cols,
        "event_type_name",
        "role",
        "role_share",
        "place_share",
        "surprise_bits",
        "format_string('%s by %s, %.0f from goal', event_type_name, role, goal_distance) AS reason",
    )
