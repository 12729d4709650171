"""Tests for pitch jobs with no SQL equivalent, using brute-force references and synthetic matches."""

import math

import numpy as np
import pytest

from tests.support.comparison import assert_matches_sql, run_sql
from tests.support.rows import event, make_lineup_entry, make_pass, shot
from touchline.plans.pitch import anomalies, passing, report, sql, threat
from touchline.sources.tables import EVENTS


def test_hub_is_the_player_with_highest_betweenness(spark, make_data):
    locations = {
        1: (10.0, 40.0),
        2: (50.0, 40.0),
        3: (90.0, 20.0),
        4: (90.0, 60.0),
        5: (10.0, 5.0),
    }
    out_of_range = (120.0, 0.0)
    targets = {
        1: [locations[2]] * 10,
        2: [locations[3], locations[4]] * 5,
        3: [out_of_range] * 10,
        4: [out_of_range] * 10,
    }
    # Two passes are too few to form an edge, and the 15-unit receiver radius is exclusive.
    targets[5] = [locations[1]] * 2 + [(65.0, 40.0)] * 8
    passes = [
        make_pass(locations[player], end, player_id=player)
        for player, ends in targets.items()
        for end in ends
    ]
    betweenness_df = passing.pass_network_betweenness(
        spark, make_data(match_events=passes)
    )
    assert sorted(betweenness_df.drop("match_id", "team_id").collect()) == [
        (player, 2.0 if player == 2 else 0.0, player == 2) for player in locations
    ]


def test_receiver_inference_handles_grid_cell_boundaries_and_distance_ties(spark):
    nodes = [
        (2, "b", math.nextafter(15, 0), 5.0),
        (3, None, 60.0, 5.0),
        (4, "z", 60.0, 15.0),
        (5, "z", 65.0, 10.0),
    ]
    nodes_df = spark.createDataFrame(
        nodes, "player_id bigint, player_name string, mean_x double, mean_y double"
    )
    passes_df = spark.createDataFrame(
        [(1, 20.0, 5.0), (2, 60.0, 10.0), (3, 60.0, None)],
        ["pass_no", "end_x", "end_y"],
    )
    common_exprs = ["*", "1L AS match_id", "1L AS team_id"]
    receivers_df = passing.with_receivers(
        passes_df.selectExpr(*common_exprs, "1L AS player_id"),
        nodes_df.selectExpr(*common_exprs),
    )
    assert dict(receivers_df.select("pass_no", "receiver_id").collect()) == {
        1: 2,
        2: 4,
        3: None,
    }


def test_expected_threat_matches_converged_value_iteration(spark, data_dir):
    actions = np.zeros(96)
    goals = np.zeros(96)
    transitions = np.zeros((96, 96))
    for start, end, is_goal in run_sql(data_dir, sql.BALL_ACTIONS)[1]:
        actions[start] += 1
        goals[start] += is_goal
        if end is not None:
            transitions[start, end] += 1
    threat_values = np.zeros(96)
    for _ in range(5000):
        threat_values = (goals + transitions @ threat_values) / np.maximum(actions, 1)

    grid = np.array(sorted(threat.expected_threat_grid(spark, data_dir).collect()))
    expected = np.column_stack(
        [
            *np.divmod(np.arange(96), 8),
            actions,
            goals,
            transitions.sum(axis=1),
            threat_values,
        ]
    )
    assert grid == pytest.approx(expected, abs=1e-9)


def test_long_shot_is_anomalous_for_goalkeeper_but_not_forward(spark, make_data):
    baseline_events = [
        make_pass((5.0, 40.0), (30, 40), player_id=1),
        shot(player_id=9, location_x=40.0),
    ] * 400
    events = [*baseline_events, shot(event_id="odd", player_id=1, location_x=40.0)]
    lineups = [make_lineup_entry(1, 1, 1, "Goalkeeper"), make_lineup_entry(1, 1, 9)] * 2
    flags_df = anomalies.event_anomaly_flags(
        spark, make_data(match_events=events, match_lineups=lineups)
    )
    assert flags_df.select("event_id", "reason").collect() == [
        ("odd", "Shot by goalkeeper, 80 from goal")
    ]


def test_rare_event_type_or_missing_lineup_entry_alone_is_not_anomalous(
    spark, make_data
):
    events = [
        *[shot(player_id=9)] * 5000,
        event("Block", player_id=9),
        shot(player_id=99),
    ]
    data_dir = make_data(
        match_events=events, match_lineups=[make_lineup_entry(1, 1, 9)]
    )
    assert anomalies.event_anomaly_flags(spark, data_dir).isEmpty()


def test_sample_anomalies_are_rare_and_goalkeeper_shots_rank_highest(spark, sample_dir):
    goalkeeper_shots_sql = """
        SELECT DISTINCT event_id FROM match_events JOIN match_lineups USING (match_id, player_id)
        WHERE event_type_name = 'Shot' AND location_x + location_y IS NOT NULL AND positions_json LIKE '%Goalkeeper%'
    """
    _, expected = run_sql(sample_dir, goalkeeper_shots_sql)
    flags_df = anomalies.event_anomaly_flags(spark, sample_dir).orderBy(
        "surprise_bits", ascending=False
    )
    assert expected and set(flags_df.select("event_id").take(len(expected))) == set(
        expected
    )
    assert flags_df.count() < EVENTS.read(spark, sample_dir).count() / 200


@pytest.mark.parametrize(
    "job", [anomalies.event_anomaly_flags, passing.pass_network_betweenness]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_pitch_report_writes_all_tables(spark, odd_dir):
    report.match_pitch_report(spark, odd_dir)
    reference_queries = {
        report.NETWORK_NODES: sql.NETWORK_NODES,
        report.NETWORK_EDGES: sql.NETWORK_EDGES,
        report.SHOT_MAPS: sql.SHOT_MAPS,
        report.MATCH_SUMMARIES: sql.MATCH_SUMMARIES,
    }
    for table, query in reference_queries.items():
        assert_matches_sql(spark.table(table.name), odd_dir, query)
    grouped_cells = spark.table(report.TOUCH_HEATMAPS.name).groupBy(
        "player_id", "centre_x", "centre_y"
    )
    career_touches_df = grouped_cells.sum("touches").withColumnRenamed(
        "sum(touches)", "touches"
    )
    assert_matches_sql(
        career_touches_df,
        odd_dir,
        f"SELECT * EXCLUDE (share) FROM ({sql.TOUCH_HEATMAPS})",
    )
