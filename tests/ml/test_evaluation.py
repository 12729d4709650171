"""Tests for the model evaluation helpers."""

import numpy as np
import pytest

from tests.support.rows import record
from touchline.ml.evaluation import get_latest_match_ids
from touchline.ml.states import OUTCOMES
from touchline.sources.tables import RECORDS

# Use multiples of 0.1 so that many probabilities tie and all fall on a bin boundary, including 0 and 1.
TENTHS = np.random.default_rng(4).multinomial(10, [0.7, 0.1, 0.2], 300)
FORECASTS = TENTHS / 10
ACTUAL = np.random.default_rng(5).choice(3, 300, p=[0.5, 0.2, 0.3])
PREDICTED = FORECASTS.argmax(axis=1)


def enumerate_by_outcome(df):
    metrics_by_outcome = {outcome: metrics for outcome, *metrics in df.collect()}
    return enumerate(metrics_by_outcome[outcome] for outcome in OUTCOMES)


def test_latest_matches_are_selected_by_date_then_id(spark, make_data):
    dates = {
        1: "2021-01-01",
        2: "2020-06-01",
        3: "2020-06-01",
        **dict.fromkeys(range(4, 15), "2020-01-01"),
    }
    matches_df = RECORDS.read(
        spark,
        make_data(
            match_records=[
                record(match_id, match_date=dates[match_id]) for match_id in dates
            ]
        ),
    )
    assert sorted(get_latest_match_ids(matches_df, 5).collect()) == [(1,), (3,)]
