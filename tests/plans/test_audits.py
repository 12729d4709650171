"""Tests for the archive audits, using hand-calculated expected results."""

from datetime import datetime

from tests.support.rows import event, make_lineup_entry, record, shot
from touchline.plans.archive import audits


def test_top_values_count_rows_or_matches_and_break_ties_by_label(spark, make_data):
    events = [event(event_type) for event_type in "ZZABCDEFGHIa"]
    lineups = [
        *[make_lineup_entry(1, 1, 11)] * 2,
        make_lineup_entry(1, 2, 21, country_name="Far"),
        make_lineup_entry(2, 2, 21, country_name="Far"),
    ]
    top_values_df = audits.bronze_top_values(
        spark, make_data(match_events=events, match_lineups=lineups)
    )
    assert sorted(top_values_df.collect()) == [
        ("country", 1, "Far", 2),
        ("country", 2, None, 2),
        ("event_type", 1, "Z", 2),
        *(
            ("event_type", rank, event_type, 1)
            for rank, event_type in enumerate("ABCDEFGHI", 2)
        ),
        ("team", 1, "Team 2", 2),
        ("team", 2, "Team 1", 1),
    ]


def test_link_audit_lists_only_matches_with_referential_integrity_violations(
    spark, make_data
):
    lineups = [
        make_lineup_entry(match, team, 10 * team + 1)
        for match in (1, 1, 2)
        for team in (1, 2)
    ]
    events = [
        event(),
        event(player_id=None),
        event(match_id=2),
        event(match_id=2, player_id=99),
        event(match_id=3),
    ]
    data_dir = make_data(
        match_records=[record(1), record(2), record(2), record(4)],
        match_events=events,
        match_lineups=[*lineups, make_lineup_entry(4, 1, 11)],
    )
    violations_df = audits.bronze_link_audit(spark, data_dir)
    assert sorted(violations_df.collect()) == [
        (2, 2, 2, 2, 1),
        (3, 0, 1, 0, 1),
        (4, 1, 0, 1, 0),
    ]


def test_score_reconciliation_counts_extra_time_but_not_shootouts_or_own_goals(
    spark, make_data
):
    events = [
        shot(outcome="Goal", match_period=4),
        shot(outcome="Goal", match_period=5, team_id=2),
        event("Own Goal Against", match_id=2, team_id=2),
    ]
    records = [
        record(1),
        record(2),
        record(3, score=(0, 0)),
        record(4, score=(0, 2)),
        record(5, score=(None, 1)),
    ]
    mismatches_df = audits.score_reconciliation(
        spark, make_data(match_records=records, match_events=events)
    )
    assert sorted(mismatches_df.collect()) == [
        (2, 1, 0, 0, 0, True),
        (4, 0, 2, 0, 0, False),
    ]


def test_field_census_profiles_two_levels_and_skips_nulls_and_invalid_payloads(
    spark, make_data
):
    earlier_ts = datetime(2019, 1, 1)
    later_ts = datetime(2021, 1, 1)
    events = [
        event("Shot", {"shot": {"xg": None}, "review": None}, ingestion_ts=earlier_ts),
        event(
            "Shot",
            {"shot": {"outcome": {"name": "Goal"}}, "tags": [{"id": 1}]},
            ingestion_ts=later_ts,
        ),
        event("Shot", raw_json="[1]"),
        event("Shot", raw_json='{"shot": '),
    ]
    assert sorted(
        audits.payload_field_census(spark, make_data(match_events=events)).collect()
    ) == [
        ("Shot", "shot", 2, 1.0, earlier_ts),
        ("Shot", "shot.outcome", 1, 0.5, later_ts),
        ("Shot", "tags", 1, 0.5, later_ts),
    ]
