from tests.support.rows import event, record, shot
from touchline.ml.states import build_training_match_states


def card(name, **columns):
    return event(
        "Foul Committed", {"foul_committed": {"card": {"name": name}}}, **columns
    )


def test_state_uses_only_events_through_current_minute_and_prior_dates(
    spark, make_data
):
    records = [
        record(1, (1, 2), (0, 1), match_date="2020-02-01"),
        record(2, (3, 1), (0, 4), match_date="2020-01-01"),
        record(3, (2, 3), (1, 1), match_date="2020-01-31"),
        record(0, (1, 3), (5, 0), match_date="2020-02-01"),
    ]
    events = [
        shot(0.5, "Goal", match_minute=10, team_id=2),
        shot(0.25, match_minute=10),
        card("Red Card", match_minute=95),
        card("Second Yellow", match_minute=20),
        shot(1, "Goal", match_minute=96),
        shot(1, "Goal", match_minute=None),
        shot(1, "Goal", team_id=3),
    ]
    states_df = build_training_match_states(
        spark, make_data(match_records=records, match_events=events)
    )

    assert states_df.count() == 4 * 96
    assert sorted(
        states_df.filter("match_id = 1 AND match_minute IN (9, 10, 95)").collect()
    ) == [
        (1, 9, 0, 0.0, 0.0, 0, 0, 0, 0, 3, 1, "away_win"),
        (1, 10, -1, 0.25, 0.5, 1, 1, 0, 0, 3, 1, "away_win"),
        (1, 95, -1, 0.25, 0.5, 1, 1, 1, 0, 3, 1, "away_win"),
    ]
