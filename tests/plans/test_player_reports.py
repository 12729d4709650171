"""Tests for finishing leaderboards and matchup reports, using hand-calculated results for four players."""

from itertools import count

import pytest

from tests.support.comparison import assert_same_rows
from tests.support.rows import make_lineup_entry, shot, write_tables
from touchline.plans.players import finishing
from touchline.plans.players import matchup_reports as reports

NAMES = {1: "Ivo Zorvane", 2: "Ada  Longfamilyname ", 3: None, 4: "Bo Few"}

# (player, opponent) -> (matches, shots, goals, xG per shot). Player 4 does not qualify as a regular.
MATCHUPS = {
    (1, 2): (4, 32, 9, 0.125),
    (1, 3): (4, 20, 8, 0.1),
    (1, 4): (4, 20, 7, 0.25),
    (1, 5): (4, 20, 6, 0.25),
    (1, 6): (4, 20, 6, 0.0625),
    (2, 2): (3, 50, 30, 0.2),
    (3, 3): (3, 30, 9, 0.5),
    (4, 2): (2, 19, 10, 0.1),
}
MATCHUP_KEY = ("player_id", "opponent_team_id")


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    events, lineups, id_counter = [], [], count()
    for (player, opponent), (appearances, shots, goals, xg) in MATCHUPS.items():
        match_ids = [next(id_counter) for _ in range(appearances)]
        lineups += [
            entry
            for match in match_ids
            for entry in (
                make_lineup_entry(match, 1, player),
                make_lineup_entry(match, opponent, 99),
            )
        ]
        for i in range(shots):
            shot_fields = {
                "match_id": match_ids[i % appearances],
                "player_id": player,
                "player_name": NAMES[player],
            }
            events.append(shot(xg, "Goal" if i < goals else "Saved", **shot_fields))
    data_dir = write_tables(
        tmp_path_factory.mktemp("players"), match_events=events, match_lineups=lineups
    )
    return lambda job, *columns: sorted(
        job(spark, data_dir).select(*columns or ["*"]).collect()
    )


def test_fifty_shots_qualify_for_conversion_leaderboard(report):
    rows = report(
        finishing.best_shot_conversion,
        "rank_no",
        "player_id",
        "conversion_pct",
        "avg_xg_per_shot",
    )
    assert rows == [(1, 2, 60.0, 0.2), (2, 1, 32.1, 0.154)]


def test_goals_above_expected_requires_one_hundred_shots(report):
    assert_same_rows(
        report(finishing.goals_above_expected),
        [(1, 1, NAMES[1], 36, 112, 17.25, 18.75, 16.74)],
    )


def test_player_can_appear_in_both_over_and_underperformer_rankings(report):
    rows = report(
        finishing.xg_over_under_performers,
        "side",
        "rank_no",
        "player_id",
        "finishing_diff",
    )
    expected_order = [(2, 20.0), (1, 18.75), (3, -6.0)]
    assert [row[2:] for row in rows] == expected_order + expected_order[::-1]


def test_thirty_goals_qualify_for_clinical_finishers(report):
    assert report(
        finishing.clinical_finishers, "rank_no", "player_id", "goal_per_xg"
    ) == [(1, 2, 3.0), (2, 1, 2.09)]


def test_top_matchups_break_ties_by_player_and_then_opponent(report):
    expected_order = [(2, 2), (4, 2), (1, 2), (3, 3), (1, 3), (1, 4), (1, 5), (1, 6)]
    rows = report(reports.top_matchups, "board", "rank_no", *MATCHUP_KEY)
    assert [row[2:] for row in rows] == [
        pair for pair in expected_order if pair[0] != 4
    ] + expected_order


def test_favourite_opponent_metrics_round_half_up(report):
    rows = report(
        reports.favourite_opponents,
        *MATCHUP_KEY,
        "opponent_rank",
        "shot_conversion",
        "xg_per_shot",
    )
    expected = [
        (1, 28.13, 0.125),
        (2, 40.0, 0.1),
        (3, 35.0, 0.25),
        (4, 30.0, 0.25),
        (5, 30.0, 0.063),
    ]
    assert [row[2:] for row in rows if row.player_id == 1] == expected


def test_goal_heatmap_cap_changes_ranks_but_not_cell_values(report):
    expected_cells = [
        (1, 2, 9),
        (1, 3, 8),
        (1, 4, 7),
        (1, 5, 6),
        (1, 6, 6),
        (2, 2, 30),
        (3, 3, 9),
    ]
    for job, ranks in [
        (reports.matchup_goal_heatmap, [1, 2, 3]),
        (reports.matchup_goal_heatmap_capped, [2, 1, 3]),
    ]:
        rows = report(job, *MATCHUP_KEY, "goals", "player_rank", "opponent_rank")
        assert [row[:3] for row in rows if row.goals] == expected_cells
        assert [row[3:] for row in rows] == [
            (player, opponent) for player in ranks for opponent in range(1, 6)
        ]


def test_top_combinations_include_four_matchups_for_featured_player(report):
    labels = [
        label
        for _, label in report(reports.matchup_top_combinations, "rank_no", "label")
    ]
    featured_labels = [f"Zorvane vs Team {team}" for team in (2, 3, 4, 5)]
    assert labels == [
        "Longfamilyname vs Team 2",
        featured_labels[0],
        None,
        *featured_labels[1:],
    ]


def test_exactly_five_goals_above_expected_is_not_flagged_as_standout(report):
    rows = report(
        reports.matchup_overperformers, "rank_no", "goals_minus_xg", "is_standout"
    )
    assert rows[:4] == [
        (1, 20.0, True),
        (2, 6.0, True),
        (3, 5.0, False),
        (4, 4.75, False),
    ]


def test_shot_efficiency_requires_thirty_shots_and_truncates_labels(report):
    rows = report(reports.matchup_shot_efficiency, *MATCHUP_KEY, "label")
    assert rows == [(1, 2, "Zorvane"), (2, 2, "Longfami"), (3, 3, None)]


def test_goals_per_match_on_bin_edge_falls_in_upper_bin(report):
    rows = report(reports.goals_per_match_histogram, "cohort", "bin_no", "n_matchups")
    assert len(rows) == 15 + 30
    assert [row[1:] for row in rows if row.n_matchups] == [
        (0, 2),
        (5, 1),
        (10, 1),
        (14, 1),
        (0, 1),
        (29, 1),
    ]


def test_scorers_are_ranked_by_median_across_opponents(report):
    assert report(reports.top_scorer_xg_spread)[:2] == [
        (1, 2, 36, 5, 1, 2, 4.75, 5, 6),
        (2, 1, 30, 1, *[20] * 5),
    ]


def test_opponent_shot_breakdown_counts_only_regular_players(report):
    rows = report(
        reports.opponent_shot_breakdown,
        "rank_no",
        "opponent_team_id",
        "n_players",
        "shots",
        "missed",
    )
    assert rows == [
        (1, 2, 2, 82, 43),
        (2, 3, 2, 50, 33),
        (3, 4, 1, 20, 13),
        (4, 5, 1, 20, 14),
        (5, 6, 1, 20, 14),
    ]


def test_volume_bins_include_upper_bound_and_quartiles_are_interpolated(report):
    expected = [
        ("20-30", 5, 0.063, 0.1, 0.25, 0.25, 0.25, 1),
        ("31-50", 2, 0.125, 0.14375, 0.1625, 0.18125, 0.2, 0),
    ]
    assert_same_rows(report(reports.xg_per_shot_by_volume), expected)
