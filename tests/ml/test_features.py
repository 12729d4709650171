"""Test extended features, comeback detection and drift eras against hand-computed results."""

from tests.support.rows import event, make_lineup_entry, record, shot
from touchline.ml import features
from touchline.ml.prediction import find_comebacks
from touchline.ml.retraining import with_era


def test_shot_moves_through_both_rolling_windows_and_h2h_uses_only_prior_matches(
    spark, make_data
):
    records = [record(1), record(2), record(3, (2, 1), (3, 0), match_date="2019-01-01")]
    outcomes = (None, None, None, {"id": 9})
    passes = [
        event("Pass", {"pass": {"outcome": outcome}}, match_minute=14)
        for outcome in outcomes
    ]
    data_dir = make_data(
        match_records=records, match_events=[shot(0.5, "Saved"), *passes]
    )
    states = sorted(
        features.build_extended_match_states(spark, data_dir)
        .filter("match_id = 1")
        .collect()
    )

    def get_home_features(state):
        return (
            state.home_shots_on_target,
            state.home_xg_last5,
            state.home_xg_prev5,
            state.home_pass_completion_pct,
        )

    assert [
        get_home_features(states[minute]) for minute in (9, 10, 14, 15, 19, 20)
    ] == [
        (0, 0, 0, 0),
        (1, 0.5, 0, 0),
        (1, 0.5, 0, 75),
        (1, 0, 0.5, 75),
        (1, 0, 0.5, 75),
        (1, 0, 0, 75),
    ]
    last = states[95]
    assert (
        last.minutes_remaining,
        last.home_possession_pct,
        last.h2h_home_wins,
        last.h2h_away_wins,
    ) == (0, 50, 0, 1)


def test_lineup_features_use_only_prior_dates(spark, make_data):
    records = [
        record(match_id, match_date=f"2020-01-0{match_id}") for match_id in (1, 2, 3, 4)
    ]
    lineups = [
        make_lineup_entry(1, 1, 11),
        make_lineup_entry(2, 1, 11),
        make_lineup_entry(2, 1, 11),
        make_lineup_entry(3, 1, 11, positions_json="[]"),
    ]
    shots = [
        shot(0.5, "Goal"),
        shot(0.25, "Goal", player_id=12),
        shot(0.25, match_id=2),
    ]
    data_dir = make_data(
        match_records=records,
        match_lineups=[*lineups, make_lineup_entry(4, 1, 12)],
        match_events=shots,
    )
    assert [
        row[2:]
        for row in sorted(features.build_lineup_features(spark, data_dir).collect())
    ] == [
        (1, 0, 0, 0.0, None, None),
        (1, 1, 1, 0.5, 11, "starter"),
        (0, 0, 0, 0.0, 11, "bench"),
        (1, 1, 1, 0.25, 11, "absent"),
    ]


def test_comeback_starts_at_first_minute_of_max_deficit(spark):
    timeline = [
        (0, 0.5),
        (-1, 0.25),
        (0, 0.5),
        (-2, 0.125),
        (-2, 0.0),
        (0, 0.375),
        (1, 0.75),
    ]
    rows = [
        (1, minute, "home_win", score_diff, p_home, 0.25, 0.75 - p_home)
        for minute, (score_diff, p_home) in enumerate(timeline)
    ]
    columns = [
        "match_id",
        "match_minute",
        "final_outcome",
        "current_score_diff",
        "p_home_win",
        "p_draw",
        "p_away_win",
    ]
    comebacks_df = find_comebacks(spark.createDataFrame(rows, columns))
    assert comebacks_df.select(
        "side", "max_deficit", "deepest.match_minute", "level.*", "lowest.*"
    ).collect() == [("home", 2, 3, 5, 0.625, 0.25, 4)]


def test_era_boundaries_use_quintiles_unless_cutoff_dates_are_given(spark):
    matches_df = spark.createDataFrame(
        [(day, f"2020-01-{day}") for day in range(10, 21)], ["match_id", "match_date"]
    )

    def get_era_initials(*cutoff_dates):
        return "".join(
            row.era[0]
            for row in with_era(matches_df, *cutoff_dates).orderBy("match_id").collect()
        )

    assert get_era_initials(None, None) == "ooooooonntt"
    assert get_era_initials("2020-01-13", "2020-01-20") == "ooonnnnnnnt"
