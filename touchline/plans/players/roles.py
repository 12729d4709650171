"""Player positions and roles derived from match lineups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import prevent_filter_pushdown, parse_json

GOALKEEPER = "Goalkeeper"
KICK_OFF = "00:00"

# Maps each role to a regex on the position name; the first match takes precedence.
ROLES = {
    "goalkeeper": GOALKEEPER,
    "defender": "Back",
    "midfielder": "Midfield",
    "forward": "Wing|Forward|Striker",
}


def _parse_positions() -> Column:
    return parse_json("positions_json", "array<struct<position: string, from: string>>")


def _first_position() -> Column:
    return F.get(_parse_positions(), 0)


def is_starter() -> Column:
    """Return whether a player in the lineup held any position at kick-off."""
    return F.array_contains(_parse_positions()["from"], KICK_OFF).eqNullSafe(True)


def get_starting_roles(lineups: DataFrame) -> DataFrame:
    """Return each player's ``role`` per match, based on their first position in the lineup."""
    role = F.coalesce(
        *(
            F.when(F.col("position").rlike(pattern), name)
            for name, pattern in ROLES.items()
        )
    )
    return (
        lineups.groupBy("match_id", "player_id")
        .agg(F.max(_first_position()["position"]).alias("position"))
        .select("match_id", "player_id", role.alias("role"))
    )


def get_starting_goalkeepers(lineups: DataFrame) -> DataFrame:
    """Return one row per match, team and starting goalkeeper."""
    return (
        lineups.withColumn("opening", prevent_filter_pushdown(_first_position()))
        .filter(
            (F.col("opening.position") == GOALKEEPER)
            & (F.col("opening.from") == KICK_OFF)
        )
        .groupBy("match_id", "team_id", "player_id")
        .agg(F.max("player_name").alias("player_name"))
    )
