"""Test win model training, persistence and inference. The baseline predicts the leading team, or a draw if tied."""

import math
import shutil

import numpy as np
import pytest

from tests.support.comparison import run_sql
from touchline.ml import evaluation, prediction, retraining, training
from touchline.ml.states import OUTCOMES, STATE_KEYS, read_training_states
from touchline.plans.teams.sql import matches
from touchline.streaming.match_figures import stream_model_scoring

PROBABILITY_COLUMNS = ["p_home_win", "p_draw", "p_away_win"]


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


def accuracy(predictions):
    return (predictions.predicted_outcome == predictions.final_outcome).mean()


def leader_baseline_accuracy(states):
    return (
        np.take(OUTCOMES, 1 - np.sign(states.current_score_diff))
        == states.final_outcome
    ).mean()


def test_model_generalizes_to_unseen_matches(spark, sample_dir):
    held_out_pdf = evaluation.validate_on_unseen_matches(spark, sample_dir).toPandas()
    _, match_rows = run_sql(
        sample_dir,
        f"WITH {matches()} SELECT match_id FROM played ORDER BY match_date, match_id",
    )

    assert held_out_pdf.match_id.value_counts().to_dict() == {
        match_id: 96 for (match_id,) in match_rows[-(len(match_rows) // 5) :]
    }
    assert accuracy(held_out_pdf) > leader_baseline_accuracy(held_out_pdf) - 0.1


def test_late_lead_win_probability_is_high_and_exceeds_early_lead(
    spark, large_sample_dir, warehouse_dir
):
    scored_df = training.train_win_probability(
        spark, large_sample_dir, warehouse_dir
    ).where("split = 'test'")
    test_pdf = scored_df.join(
        read_training_states(spark, large_sample_dir).drop("final_outcome"), STATE_KEYS
    ).toPandas()
    one_goal_lead_pdf = test_pdf.query("current_score_diff == 1")

    assert (
        training.load_or_train_model(spark, large_sample_dir, warehouse_dir).card[
            "trees"
        ]
        == [200] * 3
    )
    assert (
        test_pdf.query(
            "current_score_diff >= 2 and match_minute >= 90"
        ).p_home_win.mean()
        >= 0.95
    )
    p_early, p_late = (
        one_goal_lead_pdf.query(condition).p_home_win.mean()
        for condition in ("match_minute <= 5", "match_minute >= 90")
    )
    assert p_late > p_early + 0.1
    assert accuracy(test_pdf) > leader_baseline_accuracy(test_pdf)
    ranking = (
        evaluation.model_feature_importance(spark, large_sample_dir, warehouse_dir)
        .orderBy("rank_no")
        .collect()
    )
    assert ranking[0].feature == "current_score_diff"


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (training.train_win_probability, 0),
        (evaluation.validate_win_probability, 3),
        (evaluation.model_probability_scores, 3),
        (evaluation.model_calibration_curve, 30),
        (evaluation.model_feature_importance, 10),
        (evaluation.validate_on_unseen_matches, 0),
        (prediction.win_probability_trajectories, 0),
        (prediction.predict_what_if_states, 672),
        (prediction.model_comeback_review, 0),
        (retraining.retrain_champion_challenger, 0),
        (stream_model_scoring, 0),
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows
