"""Extract shot, pass, card and possession details from an event's ``raw_json``.

Each helper parses only the relevant event type, and Catalyst prunes the parsing entirely when a
job uses none of the resulting columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import parse_json

# Periods 1 and 2 are the halves, 3 and 4 extra time. Shoot-out penalties are recorded as regular shots.
SHOOTOUT_PERIOD = 5
RED_CARD = "Red Card"
XG_FIELD_SETTING = "spark.touchline.xgField"

_NAME_SCHEMA = "struct<name: string>"
_PASS_SCHEMA = "struct<end_location: array<double>, outcome: string, recipient: struct<id: bigint>>"
_ASSIST_SCHEMA = "struct<goal_assist: boolean>"
_FOUL_SCHEMA = f"struct<card: {_NAME_SCHEMA}>"


def is_type(event_type: str) -> Column:
    """Return whether the event has this type; false, not null, if its type is null."""
    return F.col("event_type_name").eqNullSafe(event_type)


def get_xg_field(spark: SparkSession) -> str:
    """Return the name of the expected goals field in a payload's ``shot``, which varies by data provider."""
    return spark.conf.get(XG_FIELD_SETTING, "xg")


def _parse_payload_field(
    event_type: str, field: str, data_type: str, only_with: str | None = None
) -> Column:
    """Parse a top-level payload field for one event type; null for other events.

    For rare values, pass a substring as ``only_with`` to prefilter the payloads. Those without the
    substring are not parsed, unless they contain a Unicode escape that could encode it.
    """
    should_parse = is_type(event_type)
    if only_with:
        should_parse &= F.col("raw_json").contains(only_with) | F.col(
            "raw_json"
        ).contains(r"\u00")
    return F.when(should_parse, parse_json("raw_json", f"{field} {data_type}")[field])


def with_shot_details(events_df: DataFrame) -> DataFrame:
    """Add ``is_shot``, ``is_goal``, ``is_on_target`` and ``xg`` (null if missing or unparseable)."""
    xg_field = get_xg_field(events_df.sparkSession)
    shot = _parse_payload_field(
        "Shot", "shot", f"struct<{xg_field}: double, outcome: {_NAME_SCHEMA}>"
    )
    detail_columns = {
        "is_shot": is_type("Shot"),
        "is_goal": F.expr("_shot.outcome.name <=> 'Goal'"),
        "is_on_target": F.expr("(_shot.outcome.name IN ('Goal', 'Saved')) IS TRUE"),
        "xg": F.col("_shot")[xg_field],
    }
    return events_df.withColumn("_shot", shot).withColumns(detail_columns).drop("_shot")


def with_pass_details(events_df: DataFrame) -> DataFrame:
    """Add ``is_pass``, ``is_assist``, ``is_failed_pass``, ``end_x``, ``end_y`` and ``recipient_id``."""
    detail_columns = {
        "is_pass": is_type("Pass"),
        "is_assist": _parse_payload_field(
            "Pass", "pass", _ASSIST_SCHEMA, only_with="goal_assist"
        )["goal_assist"].eqNullSafe(True),
        "is_failed_pass": F.expr("_pass.outcome IS NOT NULL"),
        "end_x": F.get("_pass.end_location", 0),
        "end_y": F.get("_pass.end_location", 1),
        "recipient_id": F.col("_pass.recipient.id"),
    }
    return (
        events_df.withColumn(
            "_pass", _parse_payload_field("Pass", "pass", _PASS_SCHEMA)
        )
        .withColumns(detail_columns)
        .drop("_pass")
    )


def parse_action_detail(spark: SparkSession) -> Column:
    """Parse the type-specific payload of a pass, shot, carry or dribble into a common struct; null for other events."""
    schema = (
        f"struct<end_location: array<double>, {get_xg_field(spark)}: double, outcome: string, type: {_NAME_SCHEMA}, "
        "recipient: struct<id: bigint>, goal_assist: boolean, shot_assist: boolean>"
    )
    return F.coalesce(
        *(
            _parse_payload_field(event_type, event_type.lower(), schema)
            for event_type in ("Pass", "Shot", "Carry", "Dribble")
        )
    )


def is_sending_off() -> Column:
    """Return whether the event is a foul punished with a straight red card."""
    foul = _parse_payload_field(
        "Foul Committed", "foul_committed", _FOUL_SCHEMA, only_with=RED_CARD
    )
    return foul["card"]["name"].eqNullSafe(RED_CARD)


def is_in_possession() -> Column:
    """Return whether the event's team was in possession."""
    payload = parse_json("raw_json", f"struct<possession_team: {_NAME_SCHEMA}>")
    return (payload["possession_team"]["name"] == F.col("team_name")).eqNullSafe(True)
