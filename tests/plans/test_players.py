"""Tests for the player jobs, using hand-calculated expected results."""

import math
from datetime import datetime
from pathlib import Path

import pytest

from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.rows import (
    add_file,
    event,
    make_lineup_entry,
    make_unreadable,
    make_pass,
    shot,
)
from touchline.plans.players import (
    careers,
    defending,
    history,
    matchups,
    refresh,
    scouting,
    sql,
)
from touchline.sources.partitioned import BucketedTable


def test_career_stats_include_shootouts_and_ignore_fields_of_malformed_payloads(
    spark, make_data
):
    # The truncated payload is synthetic.
    truncated_json = shot(0.9, "Goal")["raw_json"][:-1]
    events = [
        shot(0.25, "Goal", match_period=5, player_name="Ada"),
        shot("0.5", match_id=2, player_name="Åda"),
        shot("n/a", "goal", player_name=None),
        shot(raw_json=truncated_json),
        event("Pressure", player_id=12, player_name="Ada"),
        shot(1, "Goal", player_id=None),
    ]
    assert sorted(
        careers.build_player_career_stats(
            spark, make_data(match_events=events)
        ).collect()
    ) == [
        (11, "Åda", 2, 4, 1, 0.75, 0.1875, 25.0, 0, 0),
        (12, "Ada", 1, 0, 0, 0.0, 0.0, 0.0, 1, 0),
    ]
    assert (
        spark.table("silver.player_career_stats")
        .filter("last_updated IS NOT NULL")
        .count()
        == 2
    )


def test_opponents_are_derived_from_deduplicated_lineups(spark, make_data):
    lineups = [make_lineup_entry(1, 1, 11), make_lineup_entry(1, 2, 21)] * 3 + [
        make_lineup_entry(2, 1, 11),
        make_lineup_entry(3, 2, 11),
        make_lineup_entry(3, 1, 12),
    ]
    events = [shot(0.5, "Goal", match_id=match) for match in (1, 1, 2, 3)] + [
        shot(player_id=99)
    ]
    matchups_df = matchups.build_player_vs_team(
        spark, make_data(match_events=events, match_lineups=lineups)
    )
    assert sorted(matchups_df.drop("player_name").collect()) == [
        (11, 1, "Team 1", 1, 1, 1, 0.5),
        (11, 2, "Team 2", 1, 2, 2, 1.0),
    ]


def test_goalkeeper_stats_count_only_opponent_shots_on_target(spark, make_data):
    lineups = [make_lineup_entry(match, 2, 20, "Goalkeeper") for match in (1, 1, 2, 3)]
    events = [
        shot(0.25, "Goal"),
        shot(0.5, "Saved"),
        shot(0.5, "Off T"),
        shot(0.75, "Goal", match_id=2, match_period=5),
        shot(0.75, "Goal", match_id=2, team_id=2),
    ]
    stats_df = defending.goalkeeper_stats(
        spark, make_data(match_events=events, match_lineups=lineups)
    )
    assert stats_df.collect() == [(20, "Player 20", 2, 1, 1, 1, 50.0, -0.25)]


def test_own_goal_ends_clean_sheet_but_does_not_count_as_shot(spark, make_data):
    lineups = [
        make_lineup_entry(1, 1, 10, "Goalkeeper"),
        make_lineup_entry(1, 2, 20, "Goalkeeper"),
    ]
    events = [
        shot(0.5, "Saved"),
        event("Own Goal Against", team_id=2),
        event("Own Goal For"),
    ]
    stats_df = defending.goalkeeper_stats(
        spark, make_data(match_events=events, match_lineups=lineups)
    )
    assert [row[2:] for row in sorted(stats_df.collect())] == [
        (1, 1, 0, 0, None, 0.0),
        (1, 0, 1, 1, 100, 0.5),
    ]


def test_player_similarity_uses_shot_and_pass_locations(spark, make_data):
    def make_events(player_id, n_shots, n_passes):
        return [shot(player_id=player_id)] * n_shots + [
            make_pass((100.0, 40.0), (), player_id=player_id)
        ] * n_passes

    events = (
        make_events(1, 50, 0)
        + make_events(2, 30, 30)
        + make_events(3, 0, 70)
        + make_events(4, 49, 0)
    )
    cos_45 = math.sqrt(0.5)
    assert_same_rows(
        scouting.similar_players(spark, make_data(match_events=events)).collect(),
        [
            (1, 1, 2, cos_45),
            (1, 2, 3, 0.0),
            (2, 1, 1, cos_45),
            (2, 2, 3, cos_45),
            (3, 1, 2, cos_45),
            (3, 2, 1, 0.0),
        ],
    )


def test_similar_players_returns_no_rows_for_empty_input(spark, empty_dir):
    assert scouting.similar_players(spark, empty_dir).collect() == []


def test_incremental_refresh_resumes_after_crash(
    spark, make_data, warehouse_dir, monkeypatch
):
    def run_refresh(events):
        data_dir = make_data(match_events=events)
        stats_df = refresh.refresh_career_stats(spark, data_dir, warehouse_dir)
        assert_matches_sql(stats_df.drop("change_kind"), data_dir, sql.CAREER_STATS)
        return dict(
            stats_df.filter("change_kind != 'unchanged'")
            .select("player_id", "change_kind")
            .collect()
        )

    def list_data_files():
        return set(
            Path(warehouse_dir, "silver/player_career_stats").glob("*/*.parquet")
        )

    def replace_and_crash(*args, original_replace=BucketedTable.replace):
        original_replace(*args)
        raise InterruptedError

    events = [shot(player_id=player) for player in range(20)] + [
        shot(player_id=50, ingestion_ts=datetime(2024, 7, 1))
    ]
    assert run_refresh(events) == {50: "inserted"}
    files_before = list_data_files()

    events.append(shot(outcome="Goal", player_id=3, ingestion_ts=datetime(2025, 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedTable, "replace", replace_and_crash)
        run_refresh(events)

    assert run_refresh(events) == {3: "updated"}
    assert len(files_before - list_data_files()) == 1
    assert run_refresh(events) == {}


def test_reingested_events_are_not_double_counted(spark, make_data, warehouse_dir):
    for reloaded_at in (datetime(2020, 1, 1), datetime(2025, 1, 1)):
        data_dir = make_data(
            match_events=[shot(match_id=1), shot(match_id=2, ingestion_ts=reloaded_at)]
        )
        assert (
            refresh.refresh_career_stats(spark, data_dir, warehouse_dir)
            .first()
            .total_shots
            == 2
        )


def test_career_refresh_reads_only_new_files(spark, tmp_path, warehouse_dir):
    def run_refresh():
        stats_df = refresh.refresh_career_stats(spark, str(tmp_path), warehouse_dir)
        return stats_df.select("total_matches", "total_shots", "change_kind").collect()

    initial_file = add_file(tmp_path, "match_events", [shot()])
    assert run_refresh() == [(1, 1, "unchanged")]
    make_unreadable(initial_file)
    add_file(tmp_path, "match_events", [shot(ingestion_ts=datetime(2025, 1, 1))])
    assert [run_refresh(), run_refresh()] == [
        [(1, 2, "updated")],
        [(1, 2, "unchanged")],
    ]


def test_career_history_adds_version_only_when_a_tracked_value_changes(
    spark, tmp_path, warehouse_dir
):
    dates = [datetime(2020, month, 1) for month in range(1, 5)]

    def run_batch(*events):
        add_file(tmp_path, "match_events", list(events))
        versions_df = history.player_career_history(
            spark, str(tmp_path), warehouse_dir
        ).orderBy("version_no")
        return versions_df.select(
            "valid_from", "valid_to", "player_name", "total_matches", "total_shots"
        ).collect()

    initial_events = [
        shot(ingestion_ts=dates[0], player_name=None),
        event(ingestion_ts=dates[1], player_name=None),
    ]
    assert run_batch(*initial_events) == [(dates[0], None, None, 1, 1)]
    assert (
        run_batch(
            event(ingestion_ts=dates[2], player_name="Ada"),
            shot(ingestion_ts=dates[3], player_name="A"),
        )
        == run_batch()
    )
    assert run_batch() == [
        (dates[0], dates[2], None, 1, 1),
        (dates[2], dates[3], "Ada", 1, 1),
        (dates[3], None, "Ada", 1, 2),
    ]
