"""Tests for event details and xG imputation, using hand-calculated expected results."""

import math

import pytest

from tests.support.rows import event, shot
from touchline.plans.archive import details
from touchline.sources.tables import read_events


def test_details_use_only_the_payload_section_matching_the_event_type(spark, make_data):
    payload = {
        "pass": {
            "end_location": ["7.5"],
            "outcome": {},
            "recipient": {"id": "12"},
            "shot_assist": True,
        },
        "shot": {"xg": "n/a", "outcome": {"name": "Goal"}, "type": {"name": "Penalty"}},
    }
    events = [
        event(event_type, payload, event_id=event_type)
        for event_type in ("Duel", "Pass", "Shot")
    ]
    details_df = details.build_event_details(spark, make_data(match_events=events))
    assert [row[10:] for row in sorted(details_df.collect())] == [
        (None,) * 9,
        (7.5, None, None, None, None, 12, False, False, True),
        (None, None, None, "Goal", "Penalty", None, None, None, None),
    ]


def test_missing_xg_is_imputed_from_the_most_specific_nonempty_group(spark, make_data):
    def make_shot(event_id, xg, shot_type, x):
        return event(
            "Shot",
            {"shot": {"xg": xg, "type": {"name": shot_type}}},
            event_id=event_id,
            location_x=x,
        )

    known = [
        make_shot("a", 0.1, "Open", 101.0),
        make_shot("b", 0.3, "Open", 109.0),
        make_shot("c", 0.8, "Penalty", 108.0),
    ]
    known.append(make_shot("d", 0.0, None, 20.0))
    missing = [make_shot("e", 7, "Open", 100.0), make_shot("f", "n/a", "Corner", 100.0)]
    missing += [
        make_shot("g", None, "Penalty", math.nan),
        make_shot("h", -1, "Corner", math.inf),
    ]
    rows = (
        details.impute_missing_xg(spark, make_data(match_events=known + missing))
        .orderBy("event_id")
        .collect()
    )
    assert [row.xg for row in rows] == pytest.approx(
        [0.1, 0.3, 0.8, 0.0, 0.2, 0.4, 0.8, 0.3]
    )
    assert [row.is_imputed for row in rows] == [False] * 4 + [True] * 4


def test_imputed_xg_defaults_to_zero_without_known_values(spark, make_data):
    assert (
        details.impute_missing_xg(spark, make_data(match_events=[shot(None)]))
        .first()
        .xg
        == 0
    )


def test_imputation_mse_is_no_worse_than_shot_type_and_zone_mean_baseline(
    spark, sample_dir
):
    details_df = details.event_details(read_events(spark, sample_dir)).drop("xg")
    shots = (
        details.impute_missing_xg(spark, sample_dir)
        .where("NOT is_imputed")
        .join(details_df, "event_id")
        .toPandas()
    )
    groups = shots.groupby(
        [shots.subtype_name, shots.location_x // 10, shots.location_y // 10],
        dropna=False,
    )
    predictions = (shots.estimated_xg, groups.given_xg.transform("mean"))
    mean_squared_errors = [
        ((prediction - shots.given_xg) ** 2).mean() for prediction in predictions
    ]
    assert mean_squared_errors[0] <= mean_squared_errors[1]
