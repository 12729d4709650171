"""Champion/challenger retraining: decide whether to promote a win model trained with newer matches."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.ml.evaluation import MIN_PROBABILITY
from touchline.ml.model import Boosting, WinModel
from touchline.ml.states import OUTCOMES, read_training_states
from touchline.ml.store import ModelStore
from touchline.operators.joins import union_by_name
from touchline.operators.sequences import with_global_row_number
from touchline.plans.teams.results import (
    materialize_current_matches,
    filter_matches_with_result,
)
from touchline.registry import entry_point
from touchline.session import run_concurrently
from touchline.sources.storage import materialize
from touchline.sources.tables import RECORDS

CHAMPION = "champion"
# The match eras each candidate model is trained on. Order matters: the first candidate wins a tie.
TRAINING_ERAS = {CHAMPION: ["old"], "challenger": ["old", "new"]}


def with_era(
    played_matches: DataFrame, new_from: str | None, test_from: str | None
) -> DataFrame:
    """Add ``era``: 'new' and 'test' from their cutoff dates (default: 20% of matches each), and 'old' before."""
    default_size = played_matches.count() // 5
    date = F.col("match_date")
    rank = F.col("rank_no")
    test_size = (
        played_matches.filter(date >= test_from).count() if test_from else default_size
    )
    is_new = date >= new_from if new_from else rank <= test_size + default_size
    era = F.when(rank <= test_size, "test").when(is_new, "new").otherwise("old")
    return with_global_row_number(
        played_matches, [F.desc("match_date"), F.desc("match_id")]
    ).withColumn("era", era)


def compute_match_metrics(predictions: DataFrame) -> DataFrame:
    """Return each match's outcome, number of correctly predicted states and mean log loss over all its states."""
    p_actual = F.expr(
        "CASE final_outcome "
        + " ".join(f"WHEN '{outcome}' THEN p_{outcome}" for outcome in OUTCOMES)
        + " END"
    )
    return predictions.groupBy("match_id", "final_outcome").agg(
        F.expr("count_if(predicted_outcome = final_outcome) AS n_correct"),
        F.avg(-F.log(F.greatest(p_actual, F.lit(MIN_PROBABILITY)))).alias("log_loss"),
    )


@entry_point
def retrain_champion_challenger(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    new_from: str | None = None,
    test_from: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train a challenger with the new matches and a champion without, and promote the better on a holdout set.

    By default the latest 20% of matches are the test set and the preceding 20% are new; a weekly run
    passes the two cutoff dates instead. Both models are saved, and the 'champion' alias is set to the one
    with the lower log loss. Returns one row per test match and model.
    """
    played_matches = filter_matches_with_result(
        materialize_current_matches(RECORDS.read(spark, data_dir))
    ).select("match_id", "match_date")
    matches = materialize(with_era(played_matches, new_from, test_from))
    states = materialize(
        read_training_states(spark, data_dir).join(matches, "match_id")
    )

    def train_and_evaluate(role: str) -> tuple[WinModel, dict, DataFrame]:
        is_train = F.col("era").isin(TRAINING_ERAS[role])
        model = WinModel.fit(states.filter(is_train), boosting)
        match_metrics = materialize(
            compute_match_metrics(model.predict(states.filter("era = 'test'")))
        )
        train_summary = matches.filter(is_train).selectExpr(
            "count(*) matches", "min(match_date) first", "max(match_date) last"
        )
        test_summary = match_metrics.selectExpr(
            "count(*) matches",
            "sum(n_correct) correct_states",
            "avg(log_loss) log_loss",
        )
        metadata = {
            "role": role,
            "training": train_summary.first().asDict(),
            "test": test_summary.first().asDict(),
        }
        return model, {**metadata, "parameters": asdict(boosting)}, match_metrics

    candidates = run_concurrently(
        spark, [partial(train_and_evaluate, role) for role in TRAINING_ERAS]
    )
    store = ModelStore.for_data(spark, data_dir, warehouse_dir, "champion_challenger")
    saved_models = [store.save(model, metadata) for model, metadata, _ in candidates]
    best_model = min(
        saved_models, key=lambda saved_model: saved_model.card["test"]["log_loss"] or 0
    )
    store.point(CHAMPION, best_model.version)
    return union_by_name(
        match_metrics.select(
            "match_id",
            F.lit(metadata["role"]).alias("model_role"),
            "final_outcome",
            F.lit(metadata["training"]["matches"])
            .cast("long")
            .alias("n_training_matches"),
            "n_correct",
            "log_loss",
            F.lit(metadata["role"] == best_model.card["role"]).alias("is_winner"),
        )
        for _, metadata, match_metrics in candidates
    )
