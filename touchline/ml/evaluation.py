"""Evaluation metrics for the win model. Every metric is an exact Spark aggregation over all test states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.ml.model import PROBABILITIES, Boosting, WinModel
from touchline.ml.states import OUTCOMES, STATE_KEYS, read_training_states
from touchline.ml.store import SavedModel
from touchline.ml.training import load_or_train_model
from touchline.operators.ranking import top_k_overall
from touchline.operators.sequences import with_global_row_number, sums_before
from touchline.plans.teams.results import get_played_matches
from touchline.registry import entry_point
from touchline.sources.storage import materialize
from touchline.sources.tables import RECORDS

MIN_PROBABILITY = 1e-15


def _build_outcomes_df(spark: SparkSession) -> DataFrame:
    return spark.sql(f"SELECT explode(array{OUTCOMES}) AS outcome")


def _unpivot_predictions(predictions: DataFrame) -> DataFrame:
    """Unpivot to three rows per state: an ``outcome``, its probability ``p`` and whether it ``happened``."""
    renamed = predictions.selectExpr(
        "final_outcome", *(f"p_{outcome} AS {outcome}" for outcome in OUTCOMES)
    )
    unpivoted = renamed.unpivot("final_outcome", list(OUTCOMES), "outcome", "p")
    return unpivoted.selectExpr("outcome", "p", "outcome = final_outcome AS happened")


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Return one confusion matrix row per actual outcome, with precision, recall, F1 and overall accuracy."""
    confusion_matrix = predictions.selectExpr(
        *(
            f"count_if(final_outcome = '{actual}' AND predicted_outcome = '{predicted}') AS {actual}_as_{predicted}"
            for actual in OUTCOMES
            for predicted in OUTCOMES
        ),
        *(
            f"count_if(final_outcome = '{outcome}') AS was_{outcome}"
            for outcome in OUTCOMES
        ),
        *(
            f"count_if(predicted_outcome = '{outcome}') AS said_{outcome}"
            for outcome in OUTCOMES
        ),
        "zeroifnull(avg(int(predicted_outcome = final_outcome))) AS accuracy",
    )

    def build_row_sql(actual: str) -> str:
        true_positives = f"{actual}_as_{actual}"
        cells = ", ".join(
            f"{actual}_as_{predicted} AS predicted_{predicted}"
            for predicted in OUTCOMES
        )
        return f"""struct(
            '{actual}' AS actual_outcome, was_{actual} AS support, {cells},
            zeroifnull(try_divide({true_positives}, said_{actual})) AS precision_score,
            zeroifnull(try_divide({true_positives}, was_{actual})) AS recall_score,
            zeroifnull(try_divide(2 * {true_positives}, said_{actual} + was_{actual})) AS f1_score,
            accuracy)"""

    return confusion_matrix.selectExpr(
        f"inline(array({', '.join(map(build_row_sql, OUTCOMES))}))"
    )


def compute_probability_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, average precision and Brier score per outcome, plus the multiclass log loss.

    The two ranking metrics need the number of states above each probability threshold. These
    cumulative sums are range-partitioned by probability, so no task sorts all rows of an outcome.
    """
    threshold_counts = (
        _unpivot_predictions(predictions)
        .groupBy("outcome", "p")
        .agg(
            F.count_if("happened").alias("hits"),
            F.count_if(~F.col("happened")).alias("misses"),
        )
    )
    cumulative_cols = {"hits_above": "hits", "misses_above": "misses"}
    cumulative_counts = sums_before(
        threshold_counts, ["outcome"], [F.desc("p")], cumulative_cols
    )
    precision = "(hits_above + hits) / (hits_above + hits + misses_above + misses)"
    outcome_metrics = (
        cumulative_counts.unionByName(
            _build_outcomes_df(predictions.sparkSession), allowMissingColumns=True
        )
        .groupBy("outcome")
        .agg(
            F.expr("zeroifnull(sum(hits + misses)) AS n_states"),
            F.expr("zeroifnull(sum(hits)) AS positives"),
            F.expr(
                "try_divide(sum(misses * (hits_above + hits / 2)), 1D * sum(hits) * sum(misses)) AS roc_auc"
            ),
            F.expr(
                f"IF(sum(misses) > 0, try_divide(sum(hits * ({precision})), sum(hits)), NULL) AS average_precision"
            ),
            F.expr(
                "sum(hits * pow(1 - p, 2) + misses * pow(p, 2)) / sum(hits + misses) AS brier"
            ),
            F.expr(
                f"sum(-hits * ln(greatest(p, {MIN_PROBABILITY}))) / sum(hits + misses) AS log_loss"
            ),
        )
    )
    return outcome_metrics.withColumn(
        "log_loss", F.sum("log_loss").over(Window.partitionBy())
    )


def compute_calibration_curve(predictions: DataFrame, bins: int) -> DataFrame:
    """Compute the mean predicted probability and observed rate per outcome and equal-width probability bin."""
    all_bins = _build_outcomes_df(predictions.sparkSession).selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    return (
        _unpivot_predictions(predictions)
        .selectExpr("*", f"int(least(floor(p * {bins}), {bins - 1})) AS bin_no")
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("outcome", "bin_no")
        .agg(
            F.expr("count(p) AS n_states"),
            F.expr("avg(p) AS mean_predicted"),
            F.expr("avg(int(happened)) AS observed_rate"),
        )
    )


def compute_feature_importances(saved_model: SavedModel) -> DataFrame:
    """Return each feature's share of the total split gain across all three ensembles, in descending order."""
    features = list(saved_model.model.features)
    splits = saved_model.splits()
    zero_gains = splits.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id)", "0D"
    )
    gains = (
        splits.union(zero_gains)
        .groupBy(F.get(F.lit(features), "feature_no").alias("feature"))
        .agg(F.sum("gain").alias("gain"))
    )
    normalized_gain = F.zeroifnull(
        F.try_divide("gain", F.sum("gain").over(Window.partitionBy()))
    )
    importances = gains.select("feature", normalized_gain.alias("importance"))
    return top_k_overall(importances, [F.desc("importance"), "feature"], len(features))


def get_latest_match_ids(played_matches: DataFrame, one_in: int) -> DataFrame:
    """Return the ids of the latest ``count // one_in`` matches, ranked by date and then id."""
    ranked = with_global_row_number(
        played_matches.select("match_id", "match_date"),
        [F.desc("match_date"), F.desc("match_id")],
    )
    return ranked.filter(F.col("rank_no") <= played_matches.count() // one_in).select(
        "match_id"
    )


def _predict_test_set(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    saved_model = load_or_train_model(spark, data_dir, warehouse_dir)
    return saved_model.model.predict(saved_model.test_states())


@entry_point
def validate_win_probability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the win model and report its confusion matrix, precision and recall on the test set.

    Returns one row per actual outcome. A metric with a zero denominator is reported as 0.
    """
    return build_classification_report(
        _predict_test_set(spark, data_dir, warehouse_dir)
    )


@entry_point
def model_probability_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate the win model's predicted probabilities on the test set, per outcome.

    ROC AUC and average precision measure ranking quality (higher is better). The Brier
    score and log loss measure probability error (lower is better).
    """
    return compute_probability_metrics(
        _predict_test_set(spark, data_dir, warehouse_dir)
    )


@entry_point
def model_calibration_curve(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, bins: int = 10
) -> DataFrame:
    """Compare the win model's predicted probabilities with the observed outcome rates on the test set.

    In a well-calibrated model ``observed_rate`` is close to ``mean_predicted``. Both are null for an empty
    bin.
    """
    return compute_calibration_curve(
        _predict_test_set(spark, data_dir, warehouse_dir), bins
    )


@entry_point
def model_feature_importance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the win model's ten features by importance.

    Importance is the feature's share of the total gain across all tree splits.
    """
    return compute_feature_importances(
        load_or_train_model(spark, data_dir, warehouse_dir)
    )


@entry_point
def validate_on_unseen_matches(
    spark: SparkSession, data_dir: str, one_in: int = 5, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train on older matches and predict on a holdout of the latest ones (20% by default).

    Splitting by state leaks minutes of every test match into the training data. This out-of-time
    validation estimates performance on future matches.
    """
    played_matches = get_played_matches(RECORDS.read(spark, data_dir))
    holdout_ids = get_latest_match_ids(played_matches, one_in).withColumn(
        "is_held_out", F.lit(True)
    )
    states = materialize(
        read_training_states(spark, data_dir).join(holdout_ids, "match_id", "left")
    )
    model = WinModel.fit(states.filter("is_held_out IS NULL"), boosting)
    return model.predict(states.filter("is_held_out")).select(
        *STATE_KEYS,
        "current_score_diff",
        "final_outcome",
        *PROBABILITIES,
        "predicted_outcome",
    )
