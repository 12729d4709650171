"""Tests for leaderboards and stratified splits."""

from pyspark.sql import functions as F

from touchline.operators.ranking import LeaderboardSpec, build_leaderboards
from touchline.operators.sampling import (
    is_below_threshold,
    seeded_hash,
    compute_stratified_thresholds,
)


def test_each_leaderboard_applies_its_own_limit_and_eligibility_filter(spark):
    df = spark.createDataFrame([(4, 5), (3, 9), (2, 9), (1, 1)], "id int, goals int")
    specs = [
        LeaderboardSpec("best", 1, F.col("goals")),
        LeaderboardSpec("even", 5, -F.col("goals"), eligible="id % 2 = 0"),
    ]
    actual_df = build_leaderboards(df, specs, ["id"]).select("board", "rank_no", "id")
    assert sorted(actual_df.collect()) == [
        ("best", 1, 2),
        ("even", 1, 4),
        ("even", 2, 2),
    ]


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(50_010).selectExpr(
        "id", "CASE WHEN id < 2 THEN 'a' WHEN id < 10 THEN 'b' ELSE 'c' END AS kind"
    )
    sample_hash = seeded_hash(["id"], 42)
    thresholds = compute_stratified_thresholds(df, "kind", sample_hash, 0.2)
    sample_counts_df = df.groupBy("kind").agg(
        F.count_if(is_below_threshold("kind", sample_hash, thresholds))
    )
    assert dict(sample_counts_df.collect()) == {"a": 0, "b": 2, "c": 10_000}
    assert (
        compute_stratified_thresholds(df.repartition(3), "kind", sample_hash, 0.2)
        == thresholds
    )
