"""Tests for player, match and pass network aggregates, using hand-calculated expected results."""

from tests.support.rows import event, make_lineup_entry, record, shot
from touchline.plans.pitch import heatmaps, passing, shots
from touchline.plans.players import careers, defending, matchups, splits


def make_assist(**columns) -> dict:
    return event("Pass", {"pass": {"goal_assist": True}}, **columns)


def passes(
    count: int,
    player_id: int,
    start_x: float,
    end_x: float,
    recipient: int | None = None,
) -> list[dict]:
    """Build `count` pass events along the middle of the pitch (y = 40)."""
    payload = {"pass": {"end_location": [end_x, 40], "recipient": {"id": recipient}}}
    return [
        event("Pass", payload, player_id=player_id, location_x=start_x)
        for _ in range(count)
    ]


# Players 1, 2 and 3 are at x = 20, 50 and 100. Player 4 is one pass below the node threshold.
NETWORK = [
    *passes(3, 1, 20.0, 50, recipient=2),
    *passes(2, 1, 20.0, 100, recipient=2),
    *passes(5, 1, 20.0, 65, recipient=4),
    *passes(10, 2, 50.0, 34),
    *passes(10, 3, 100.0, 101),
    *passes(9, 4, 65.0, 50),
]


def test_edge_requires_three_passes_ending_under_fifteen_units_from_another_node(
    spark, make_data
):
    data_dir = make_data(match_events=NETWORK)
    edges_df = passing.pass_network_edges(spark, data_dir)
    degrees_df = passing.pass_network_degrees(spark, data_dir)
    assert sorted(row[2:] for row in edges_df.collect()) == [
        (1, 2, 3, 1.5),
        (2, 1, 10, 5.0),
    ]
    assert sorted(row[2:] for row in degrees_df.collect()) == [
        (1, 1, 1, 3, 10),
        (2, 1, 1, 10, 3),
        (3, 0, 0, 0, 0),
    ]


def test_thirty_unit_pass_is_short_and_receiver_inference_ignores_labels(
    spark, make_data
):
    accuracy_df = passing.pass_receiver_accuracy(spark, make_data(match_events=NETWORK))
    assert sorted(accuracy_df.collect()) == [
        ("long", 7, 2, 0, 0.0, 0.0, 0.0),
        ("short", 3, 3, 3, 1.0, 1.0, 1.0),
    ]


def test_heatmap_assigns_boundary_touches_to_lower_cell_and_drops_off_pitch_touches(
    spark, make_data
):
    locations = [
        (4.0, 0.0),
        (2.0, 2.5),
        (5.0, 5.0),
        (120.0, 80.0),
        (120.1, 40.0),
        (float("nan"), 1.0),
        (1.0, None),
    ]
    data_dir = make_data(
        match_events=[event(location_x=x, location_y=y) for x, y in locations]
    )
    heatmap_df = heatmaps.player_touch_heatmap(spark, data_dir)
    assert sorted(heatmap_df.collect()) == [
        (11, 0, 0, 2, 0.5),
        (11, 4, 5, 1, 0.25),
        (11, 120, 80, 1, 0.25),
    ]


def test_match_summary_counts_only_shots_with_location_and_xg(spark, make_data):
    events = [
        shot(0.5, "Goal", match_period=5),
        shot(0.25, location_y=None),
        shot("n/a", "Goal"),
        shot(0.125, "Goal", location_x=None),
        event(player_id=None),
    ]
    summary_df = shots.player_match_summary(spark, make_data(match_events=events))
    assert summary_df.collect() == [(1, 11, "Ada Example", 2, 2, 1, 0.75)]


def test_assists_count_only_passes_leading_to_goals(spark, make_data):
    events = [
        make_assist(),
        event("Pass", {"pass": {"shot_assist": True}}, match_id=2),
        event("Pass", raw_json='{"pass": {"goal_assist": true'),
        event("Carry", {"pass": {"goal_assist": True}}, player_id=12, player_name=None),
    ]
    totals_df = careers.player_passes_assists(spark, make_data(match_events=events))
    assert sorted(totals_df.collect()) == [
        (11, "Ada Example", 2, 3, 1),
        (12, None, 1, 0, 0),
    ]


def test_matchup_without_match_record_is_counted_with_null_date(spark, make_data):
    opponents = {1: 2, 2: 2, 3: 3}
    data_dir = make_data(
        match_events=[
            shot(outcome="Goal"),
            shot(match_id=2),
            make_assist(match_id=2),
            event(match_id=3),
        ],
        match_lineups=[
            make_lineup_entry(match, team, 10 * team + 1)
            for match in opponents
            for team in (1, opponents[match])
        ],
        match_records=[
            record(1, match_date="2020-09-09", last_updated="2019"),
            record(1, score=(None, None)),
        ],
    )
    assert sorted(matchups.player_vs_team_extended(spark, data_dir).collect()) == [
        (11, 2, 2, 1, 1, 0.5, 50.0, "2020-01-01"),
        (11, 3, 1, 0, 0, 0.0, None, None),
    ]


def test_career_stats_are_split_by_competition_and_by_venue(spark, make_data):
    records = [record(1), record(2, (2, 1)), record(3, competition_id=2)]
    events = [
        shot(0.5, "Goal"),
        shot(0.25, match_id=2),
        make_assist(match_id=3),
        shot(0.75, "Goal", match_id=4),
    ]
    splits_df = splits.player_career_splits(
        spark, make_data(match_records=records, match_events=events)
    )
    assert {row[1:3]: row[3:] for row in splits_df.collect()} == {
        (1, None): (2, 2, 1, 0.75, 0, 0.5),
        (2, None): (1, 0, 0, 0.0, 1, 0.0),
        (None, "home"): (2, 1, 1, 0.5, 1, 0.5),
        (None, "away"): (1, 1, 0, 0.25, 0, 0.0),
    }


def test_recent_form_orders_by_date_not_match_id(spark, make_data):
    records = [
        record(match, match_date=f"2020-01-0{7 - match}") for match in range(1, 7)
    ]
    events = [
        shot(0.5, "Goal" if match > 3 else "Saved", match_id=match)
        for match in range(1, 7)
    ]
    form_df = splits.player_recent_form(
        spark, make_data(match_records=records, match_events=events)
    )
    assert sorted(form_df.collect()) == [
        (11, 5, "2020-01-02", "2020-01-06", 5, 5, 2, 2.5, 0, 0.4),
        (11, 10, "2020-01-01", "2020-01-06", 6, 6, 3, 3.0, 0, 0.5),
    ]


def test_actions_per_match_includes_matches_without_defensive_actions(spark, make_data):
    events = [
        event("Duel"),
        event("Duel"),
        event("Block"),
        event("Duel", player_id=None),
        event(match_id=2),
    ]
    actions_df = defending.player_defensive_actions(
        spark, make_data(match_events=events)
    )
    assert actions_df.collect() == [(11, "Ada Example", 2, 2, 0, 0, 1, 0, 1.5)]
