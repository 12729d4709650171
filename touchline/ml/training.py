"""Train and evaluate the win model on a stratified 80/20 split of the match states."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.ml.model import PROBABILITIES, Boosting, WinModel
from touchline.ml.states import FEATURES, OUTCOMES, STATE_KEYS, read_training_states
from touchline.ml.store import ModelStore, SavedModel
from touchline.operators.sampling import (
    is_below_threshold,
    seeded_hash,
    compute_stratified_thresholds,
)
from touchline.registry import entry_point
from touchline.sources.storage import materialize

log = logging.getLogger(__name__)

TEST_FRACTION = 0.2
SPLIT_SEED = 42


def with_train_test_split(states: DataFrame) -> DataFrame:
    """Add a deterministic, stratified ``split`` that assigns exactly 20% of each outcome's states to 'test'."""
    row_hash = seeded_hash(STATE_KEYS, SPLIT_SEED)
    is_test = is_below_threshold(
        "final_outcome",
        row_hash,
        compute_stratified_thresholds(states, "final_outcome", row_hash, TEST_FRACTION),
    )
    return states.withColumn("split", F.when(is_test, "test").otherwise("train"))


def count_samples(split_states: DataFrame) -> dict[str, dict[str, int]]:
    """Return sample counts per split and per outcome, and null counts per feature."""
    counts = split_states.selectExpr(
        *(f"count_if(split = '{split}') AS {split}" for split in ("train", "test")),
        *(
            f"count_if(final_outcome = '{outcome}') AS {outcome}"
            for outcome in OUTCOMES
        ),
        *(f"count_if({feature} IS NULL) AS {feature}" for feature in FEATURES),
    ).first()
    return {
        "samples": {split: counts[split] for split in ("train", "test")},
        "class_balance": {outcome: counts[outcome] for outcome in OUTCOMES},
        "null_counts": {feature: counts[feature] for feature in FEATURES},
    }


def train(
    split_states: DataFrame, store: ModelStore, boosting: Boosting = Boosting()
) -> SavedModel:
    """Fit on the training states, measure accuracy on the test states and save a new version."""
    model = WinModel.fit(split_states.filter("split = 'train'"), boosting)
    test_states = split_states.filter("split = 'test'").drop("split")
    accuracy = model.predict(test_states).selectExpr(
        "avg(int(predicted_outcome = final_outcome))"
    )
    metadata = {
        "parameters": asdict(boosting),
        "trees": [ensemble.getNumTrees for ensemble in model.ensembles],
        **count_samples(split_states),
        "test_accuracy": accuracy.first()[0],
    }
    saved_model = store.save(model, metadata, test_states)
    log.info("saved version %d of the win model: %s", saved_model.version, metadata)
    return saved_model


def _read_split_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_train_test_split(materialize(read_training_states(spark, data_dir)))


def load_or_train_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> SavedModel:
    """Load the latest saved win model, or train one if none exists."""
    store = ModelStore.for_data(spark, data_dir, warehouse_dir)
    return store.latest() or train(_read_split_states(spark, data_dir), store)


def score_match_states(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Score every match state with the latest model. If one must be trained first, the states are built only once."""
    store = ModelStore.for_data(spark, data_dir, warehouse_dir)
    states = read_training_states(spark, data_dir)
    if not (saved_model := store.latest()):
        states = materialize(states)
        saved_model = train(with_train_test_split(states), store)
    return saved_model.model.predict(states)


@entry_point
def train_win_probability(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and save a new version of the win model; return every state with its split and probabilities.

    ``label`` is 0 for a home win, 1 for a draw and 2 for an away win. The model card records the
    hyperparameters, class balance, null counts and test accuracy.
    """
    states = _read_split_states(spark, data_dir)
    saved_model = train(
        states, ModelStore.for_data(spark, data_dir, warehouse_dir), boosting
    )
    return saved_model.model.predict(states).selectExpr(
        *STATE_KEYS,
        "final_outcome",
        f"int(array_position(array{OUTCOMES}, final_outcome) - 1) AS label",
        "split",
        *PROBABILITIES,
        "predicted_outcome",
    )
