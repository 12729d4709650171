"""Tests for the team jobs against hand-computed expected results."""

from tests.support.comparison import assert_matches_sql
from tests.support.rows import add_file, event, make_unreadable, record, shot
from touchline.plans.teams import form, head_to_head, performance, refresh, results, sql

# Team 1 results, oldest first: L, D, W, then L and W on the same date, then W. Its last match is annulled.
SEASON = [
    record(9, (1, 2), (0, 1), match_date="2020-01-01"),
    record(8, (2, 1), (2, 2), match_date="2020-01-02"),
    record(7, (1, 3), (0, 5), match_date="2020-01-03", last_updated="2020-01-03"),
    record(7, (1, 3), (3, 0), match_date="2020-01-03", last_updated="2020-01-04"),
    record(5, (1, 2), (0, 1), match_date="2020-01-04"),
    *[record(6, (2, 1), (0, 1), match_date="2020-01-04")] * 2,
    record(4, (1, 2), (2, 0), match_date="2020-01-05", home_team_name="Renamed"),
    record(3, (1, 2), (0, 9), match_date="2020-01-06", last_updated="2020-01-06"),
    record(3, (1, 2), (None, None), match_date="2020-01-06", last_updated="2020-01-07"),
]


def test_form_uses_latest_versions_of_last_five_results(spark, make_data):
    rows = form.build_team_form(spark, make_data(match_records=SEASON)).collect()
    assert rows[0] == (1, "Renamed", 3, 1, 1, 8, 3, "W W L W D")
    assert [row.team_id for row in rows] == [1, 2, 3]


def test_annulled_match_does_not_break_streak(spark, make_data):
    streaks_df = form.team_current_streak(spark, make_data(match_records=SEASON))
    assert streaks_df.filter("team_id = 1").collect() == [
        (1, "Renamed", "W", 2, "2020-01-04")
    ]


def test_head_to_head_rows_are_symmetric(spark, make_data):
    h2h_df = head_to_head.build_h2h_records(spark, make_data(match_records=SEASON))
    assert sorted(h2h_df.filter("team_a_id + team_b_id = 3").collect()) == [
        (1, "Renamed", 2, "Team 2", 5, 2, 1, 2, 5, 4, "A,A,B,D,B"),
        (2, "Team 2", 1, "Renamed", 5, 2, 1, 2, 4, 5, "B,B,A,D,A"),
    ]


def test_home_and_away_form_are_aggregated_separately(spark, make_data):
    form_df = form.team_home_away_form(spark, make_data(match_records=SEASON))
    assert sorted(form_df.filter("team_id = 1").collect()) == [
        (1, "away", 2, 1, 1, 0, 3, 2, "W D"),
        (1, "home", 4, 2, 0, 2, 5, 2, "W L W L"),
    ]


def test_form_history_has_one_row_for_two_matches_on_same_date(spark, make_data):
    rows = sorted(
        form.team_form_history(spark, make_data(match_records=SEASON))
        .filter("team_id = 1")
        .collect()
    )
    assert [rows[0], *rows[3:]] == [
        (1, "2020-01-01", "L", "L", 0.0, 0.0, 0.0, 1.0, -1),
        (1, "2020-01-04", "W L W D L", "W L W D L", 40.0, 40.0, 1.2, 0.8, 2),
        (1, "2020-01-05", "W W L W D", "W W L W D L", 60.0, 50.0, 1.6, 0.6, 5),
    ]


def test_form_points_use_only_earlier_dates(spark, make_data):
    records_df = spark.read.parquet(
        f"{make_data(match_records=SEASON)}/match_records.parquet"
    )
    matches_df = form.with_form_points(
        results.current_matches(records_df), results.get_played_matches(records_df)
    )
    points = {
        row.match_id: (row.home_form_pts, row.away_form_pts)
        for row in matches_df.collect()
    }
    assert points == {
        9: (0, 0),
        8: (3, 0),
        7: (1, 0),
        5: (4, 4),
        6: (4, 4),
        4: (7, 7),
        3: (10, 7),
    }


def test_h2h_streaks_exclude_matches_against_other_teams(spark, make_data):
    streaks_df = head_to_head.h2h_streaks(spark, make_data(match_records=SEASON))
    assert sorted(streaks_df.filter("team_a_id + team_b_id = 3").collect()) == [
        (1, 2, 5, 1.8, ["A", "A", "B", "D", "B"], 2, 1),
        (2, 1, 5, 1.8, ["B", "B", "A", "D", "A"], 1, 2),
    ]


def test_team_directory_lists_all_names_of_teams_with_played_matches(spark, make_data):
    leagues = [
        {"team_id": team, "team_name": "Today", "league": "North", "league_order": 1}
        for team in (1, 9)
    ]
    assert sorted(
        results.team_directory(
            spark, make_data(match_records=SEASON, league_teams=leagues)
        ).collect()
    ) == [
        (1, "Renamed", "North", 1),
        (1, "Team 1", "North", 5),
        (2, "Team 2", "Other", 5),
        (3, "Team 3", "Other", 1),
    ]


def test_competitions_are_grouped_by_name_and_country_with_null_names_last(
    spark, make_data
):
    def make_cup(competition_id, country):
        return {
            "competition_id": competition_id,
            "competition_name": "Cup",
            "country_name": country,
        }

    records = [
        record(1, competition=make_cup(1, "South")),
        record(2, score=(None, None), competition=make_cup(2, "South")),
        record(3, competition=make_cup(1, "South"), last_updated="2019"),
        record(3, competition=make_cup(3, "North")),
        record(4),
    ]
    counts_df = results.competition_match_counts(
        spark, make_data(match_records=records)
    )
    assert sorted(counts_df.collect()) == [
        (1, "Cup", "South", 2),
        (2, "Cup", "North", 1),
        (3, None, None, 1),
    ]


def test_refresh_inserts_updates_and_deletes_team_pairs(
    spark, make_data, warehouse_dir
):
    def run_refresh(records):
        data_dir = make_data(match_records=records)
        h2h_df = refresh.refresh_h2h_records(spark, data_dir, warehouse_dir)
        assert_matches_sql(h2h_df.drop("change_kind"), data_dir, sql.HEAD_TO_HEAD)
        return dict(
            h2h_df.filter("team_a_id = 1").select("team_b_id", "change_kind").collect()
        )

    assert run_refresh(SEASON) == {2: "unchanged", 3: "unchanged"}

    reassigned = record(7, (1, 4), (3, 0), last_updated="2025-01-01")
    corrected = record(9, (1, 2), (1, 1), last_updated="2025-01-02")
    assert run_refresh([*SEASON, reassigned, corrected]) == {
        2: "updated",
        4: "inserted",
    }
    assert run_refresh([*SEASON, reassigned, corrected]) == {
        2: "unchanged",
        4: "unchanged",
    }


def test_refresh_handles_late_and_deleted_files_and_skips_unchanged_input(
    spark, tmp_path, warehouse_dir
):
    def run_refresh():
        h2h_df = refresh.refresh_h2h_records(spark, str(tmp_path), warehouse_dir)
        return sorted(
            h2h_df.filter("team_a_id = 1")
            .select("team_b_id", "total_meetings", "change_kind")
            .collect()
        )

    first_file = add_file(
        tmp_path, "match_records", [record(1, last_updated="2025-01-01")]
    )
    assert run_refresh() == [(2, 1, "inserted")]
    late_file = add_file(
        tmp_path,
        "match_records",
        [record(2, last_updated="2019-01-01"), record(3, (1, 3))],
    )
    assert run_refresh() == [(2, 2, "updated"), (3, 1, "inserted")]
    late_file.unlink()
    assert run_refresh() == [(2, 1, "updated")]
    make_unreadable(first_file)
    assert run_refresh() == [(2, 1, "unchanged")]


def test_rolling_xg_and_possession_averages_ignore_missing_values(spark, make_data):
    records = [
        record(day, score=(day, 0), match_date=f"2020-01-0{day}") for day in (1, 2, 3)
    ]
    possession_events = [
        event(
            payload={"possession_team": {"name": f"Team {team}"}},
            match_id=2,
            team_id=team,
            team_name=f"Team {team}",
        )
        for team in (1, 1, 1, 2)
    ]
    shots = [
        shot(0.75, match_id=1, match_period=5),
        shot(0.5, match_id=2),
        shot(0.25, match_id=3, team_id=2),
    ]
    data_dir = make_data(match_records=records, match_events=possession_events + shots)
    rolling_df = performance.team_rolling_xg_possession(spark, data_dir)
    assert [row[2:] for row in sorted(rolling_df.filter("team_id = 1").collect())] == [
        (1, 0, 1.0, None, None, None),
        (2, 1, 1.5, 0.5, 0.0, 75.0),
        (3, 2, 2.0, 0.25, 0.125, 75.0),
    ]
