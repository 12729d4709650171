"""Tests for live match metrics against hand-computed expected results."""

from datetime import timedelta

from tests.support.rows import KICK_OFF, make_feed_event, event, shot
from touchline.streaming import enrichment, match_figures


def test_match_state_counts_latest_version_of_each_event(spark, make_data):
    deliveries = [
        make_feed_event(shot(0.5, "Goal", event_id="a")),
        make_feed_event(shot(0.25, "Saved", event_id="a"), arrived=3),
        *[make_feed_event(shot(0.75, "Goal", match_period=2))] * 2,
        make_feed_event(shot("n/a", period_clock="00:10:05.000")),
        make_feed_event(
            event(
                payload={"possession_team": {"name": "Team 1"}},
                period_clock="00:10:01.000",
            )
        ),
        make_feed_event(event(match_minute=None, team_name=None, raw_json=None)),
    ]
    assert set(
        match_figures.stream_live_match_state(
            spark, make_data(live_feed=deliveries)
        ).collect()
    ) == {
        (1, 10, 1, "Team 1", 4, 3, 1, 2, 0.5, 1, 25.0, "00:10:05.000"),
        (1, None, 1, None, 1, 0, 0, 0, None, 0, 0.0, None),
    }


def test_shot_falls_in_five_sliding_windows_with_exclusive_end(spark, make_data):
    deliveries = [
        make_feed_event(shot(0.5, "Goal"), 0.5),
        make_feed_event(shot(0.25), 4),
        make_feed_event(shot(team_id=None), 1),
    ]
    windows = match_figures.stream_shot_momentum(
        spark, make_data(live_feed=deliveries)
    ).collect()
    assert {
        (row.window_start - KICK_OFF) / timedelta(minutes=1): row[3:] for row in windows
    } == {
        **dict.fromkeys(range(-4, 0), (1, 1, 0.5)),
        0: (2, 1, 0.75),
        **dict.fromkeys(range(1, 5), (1, 0, 0.25)),
    }


def test_career_stats_are_zero_without_shots_and_null_without_history(spark, make_data):
    archive = [shot(0.5, "Goal"), shot("n/a"), event(player_id=12)]
    deliveries = [
        make_feed_event(shot(outcome="Goal", event_id=str(player), player_id=player))
        for player in (11, 11, 12, 13)
    ]
    enriched_df = enrichment.stream_enriched_events(
        spark, make_data(match_events=archive, live_feed=deliveries)
    )
    assert sorted((row.player_id, *row[-5:]) for row in enriched_df.collect()) == [
        *[(11, 1, 2, 0.5, 0.25, 50.0)] * 2,
        (12, 0, 0, 0.0, 0.0, 0.0),
        (13, None, None, None, None, None),
    ]
