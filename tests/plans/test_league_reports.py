"""Tests for league and head-to-head reports, using hand-calculated results for a small league."""

import pytest

from tests.support.comparison import assert_same_rows
from tests.support.rows import record, write_tables
from touchline.plans.teams import head_to_head, leagues

# Team pair -> the first team's (1-0 wins, 0-0 draws, 0-2 losses). Team 9 is not in any league.
HEAD_TO_HEAD = {
    (1, 2): (1, 5, 10),
    (1, 3): (4, 3, 1),
    (2, 3): (5, 2, 1),
    (3, 4): (1, 1, 0),
    (1, 9): (3, 0, 2),
    (2, 9): (4, 1, 0),
}


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    matches = [
        (teams, score)
        for teams, counts in HEAD_TO_HEAD.items()
        for score, count in zip([(1, 0), (0, 0), (0, 2)], counts)
        for _ in range(count)
    ]
    home_and_away_matches = matches[::2] + [
        (teams[::-1], score[::-1]) for teams, score in matches[1::2]
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("league"),
        match_records=[
            record(match_id, *match)
            for match_id, match in enumerate(home_and_away_matches)
        ],
        league_teams=[
            {"team_id": team, "league": "North", "league_order": 1}
            for team in (1, 2, 3, 4)
        ],
    )
    return (
        lambda job, *columns: job(spark, data_dir).select(*columns or ["*"]).collect()
    )


def test_win_rate_box_plot_rounds_half_up_and_excludes_outliers_from_whiskers(league):
    # The win rates are 6.25, 50, 60, 62.5 and 80, so the 1.5 * IQR fences are 31.25 and 81.25.
    assert_same_rows(
        league(leagues.league_win_rate_box),
        [("North", 1, 5, 51.76, 22.76, 50.0, 50.0, 60.0, 62.5, 80.0)],
    )


def test_goal_patterns_average_rounded_per_pair_metrics(league):
    assert_same_rows(
        league(leagues.league_goal_patterns),
        [("North", 5, 1.028, 0.518, 0.51, 0.75, 0.88, 1.4)],
    )


def test_goal_extremes_assign_the_maximum_to_the_last_bin(league):
    histogram = [int(bin_no in (0, 4, 7, 14)) for bin_no in range(15)]
    expected = ("North", 4, 0.86, 0.815, 1.31, [1, 2], 0.5, [3, 4], histogram)
    assert_same_rows(league(leagues.league_goal_extremes), [expected])


def test_top_rivalries_break_ties_by_team_id(league):
    assert sorted(
        league(
            leagues.league_top_rivalries,
            "rank_no",
            "rivalry",
            "total_decisive",
            "draw_pct",
        )
    ) == [
        (1, "Team 1 vs Team 2", 11, 31.3),
        (2, "Team 1 vs Team 3", 5, 37.5),
        (3, "Team 2 vs Team 3", 6, 25.0),
    ]


def test_rivalry_with_two_matches_qualifies_as_most_drawn(league):
    rows = league(
        leagues.league_rivalry_breakdown,
        "rank_no",
        "team_a_goals",
        "team_b_goals",
        "is_most_drawn",
    )
    assert sorted(rows) == [
        (1, 1, 20, False),
        (2, 4, 2, False),
        (3, 5, 2, False),
        (4, 1, 0, True),
    ]


def test_most_played_pairs_appear_in_both_directions(league):
    rows = sorted(
        league(leagues.most_played_pairs, "board", "rank_no", "team_a_id", "team_b_id")
    )
    expected_order = [
        (1, 2),
        (2, 1),
        (1, 3),
        (2, 3),
        (3, 1),
        (3, 2),
        (1, 9),
        (2, 9),
        (9, 1),
        (9, 2),
    ]
    assert [row[2:] for row in rows] == expected_order[:5] + expected_order
    assert [row.board for row in rows] == ["league:North"] * 5 + ["overall"] * 10


def test_top_six_matrix_zero_fills_diagonal_unplayed_pairs_and_missing_ranks(league):
    assert [row[2:] for row in sorted(league(leagues.league_top_six_matrix))] == [
        (2, 19, 0, 62.5, 62.5, 0, 0, 0, 0, 19, 3, 0, 0, 0),
        (1, 8, 6.3, 0, 50, 0, 0, 0, -19, 0, 2, 0, 0, 0),
        (3, 3, 12.5, 12.5, 0, 50, 0, 0, -3, -2, 0, 1, 0, 0),
        (4, 0, 0, 0, 0, 0, 0, 0, 0, 0, -1, 0, 0, 0),
    ]


def test_dominance_requires_twenty_matches(league):
    assert sorted(league(head_to_head.team_dominance)) == [
        (1, 2, "Team 2", 29, 19, 8, 2, 65.5, 27.6),
        (2, 1, "Team 1", 29, 8, 8, 13, 27.6, 27.6),
    ]


def test_rate_on_bin_edge_falls_in_upper_bin(league):
    # Win rates range from 0 to 80, so 40 and 60 fall on bin edges.
    rows = league(head_to_head.h2h_rate_histograms, "metric", "bin_no", "n_pairs")
    nonempty_bins = {
        bin_no: n_pairs
        for metric, bin_no, n_pairs in rows
        if metric == "win_rate" and n_pairs
    }
    assert len(rows) == 60 and nonempty_bins == {
        0: 1,
        1: 1,
        3: 2,
        10: 1,
        12: 1,
        15: 3,
        19: 1,
    }
