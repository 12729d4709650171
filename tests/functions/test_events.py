from tests.support.rows import event
from touchline.functions.events import (
    is_in_possession,
    is_sending_off,
    with_pass_details,
    with_shot_details,
)
from touchline.session import session_setting
from touchline.sources.tables import EVENTS
from touchline.streaming.quality import with_validation_results

PAYLOAD = {
    "possession_team": {"name": "Team 1"},
    "shot": {"xg": 0.5, "outcome": {"name": "Saved"}},
    "pass": {"goal_assist": True, "end_location": [1, "2"]},
    "foul_committed": {"card": {"name": "Red Card"}},
}


def collect_event_details(spark, data_dir):
    events_df = with_pass_details(with_shot_details(EVENTS.read(spark, data_dir)))
    return events_df.select(
        "xg", "is_on_target", "end_y", "is_assist", is_sending_off(), is_in_possession()
    ).collect()


def test_payload_sections_apply_only_to_matching_event_type(spark, make_data):
    events = [
        event(event_type, PAYLOAD) for event_type in ("Shot", "Pass", "Foul Committed")
    ] + [event(None, team_name=None)]
    assert collect_event_details(spark, make_data(match_events=events)) == [
        (0.5, True, None, False, False, True),
        (None, False, 2.0, True, False, True),
        (None, False, None, False, True, True),
        (None, False, None, False, False, False),
    ]


def test_detects_assists_and_red_cards_with_unicode_escapes(spark, make_data):
    escaped_json = (
        event(payload=PAYLOAD)["raw_json"]
        .replace("_", r"\u005f")
        .replace("R", r"\u0052")
    )
    assert "goal_assist" not in escaped_json and "Red Card" not in escaped_json
    events = [
        event(event_type, raw_json=escaped_json)
        for event_type in ("Pass", "Foul Committed")
    ]
    assert [
        row[3:5] for row in collect_event_details(spark, make_data(match_events=events))
    ] == [(True, False), (False, True)]


def test_xg_field_name_is_configurable(spark, make_data):
    events_df = EVENTS.read(
        spark,
        make_data(
            match_events=[event("Shot", {"shot": {"xg": 0.5, "provider_xg": 2}})]
        ),
    )
    with session_setting(spark, "spark.touchline.xgField", "provider_xg"):
        assert with_validation_results(with_shot_details(events_df)).select(
            "xg", "reason"
        ).first() == (2, "invalid_xg")
