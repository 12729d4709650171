"""Tests for optimisations needed on a large, skewed archive: scan pruning, limit pushdown and hot key splitting."""

import re
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import job_name
from touchline.ml.states import read_training_states
from touchline.operators.joins import lookup
from touchline.plans.archive import audits
from touchline.plans.pitch import heatmaps, passing, shots
from touchline.plans.players import finishing, matchup_reports, matchups
from touchline.plans.teams import form, head_to_head, leagues
from touchline.session import session_setting
from touchline.sources.partitioned import BucketedTable
from touchline.sources.warehouse import Table, Warehouse

# These settings make Spark treat the small test tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
}
ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with ExitStack() as stack:
        for key, value in LARGE_SCALE_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(job) -> str:
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain_job


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    ids_df = spark.range(ROW_COUNT, numPartitions=16)
    return ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.bronze_profile,
        audits.bronze_link_audit,
        matchups.player_vs_team_extended,
        matchup_reports.goals_per_match_histogram,
        head_to_head.h2h_streaks,
        leagues.league_top_six_matrix,
        passing.pass_network_edges,
        shots.shot_map,
        read_training_states,
    ],
    ids=job_name,
)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(plan_of, job):
    assert not re.search("Cartesian|Broadcast|Python|InArrow|InPandas", plan_of(job))


def test_unused_payload_column_is_pruned_from_scan(plan_of):
    plan = plan_of(heatmaps.player_touch_heatmap)
    assert (
        "ReadSchema: struct<player_id:bigint,location_x:double,location_y:double>"
        in plan
    )


def test_event_type_and_period_filters_are_pushed_down(plan_of):
    plan = plan_of(passing.pass_network_nodes)
    assert (
        "EqualTo(event_type_name,Pass)" in plan
        and "LessThanOrEqual(match_period,2)" in plan
    )


def test_payloads_are_parsed_with_pruned_schema_before_first_shuffle(plan_of):
    post_shuffle_plan, _, pre_shuffle_plan = plan_of(
        finishing.top_scorer_boards
    ).rpartition("Exchange")
    assert "raw_json" not in post_shuffle_plan
    assert (
        pre_shuffle_plan.count("StructField(xg") == 1
        and "end_location" not in pre_shuffle_plan
    )


def test_raw_events_are_hash_aggregated_without_a_sort(plan_of):
    pre_shuffle_plan = plan_of(finishing.top_scorer_boards).rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_training_states_do_not_recompute_latest_match_records(plan_of):
    assert "last_updated" not in plan_of(read_training_states)


def test_last_five_matches_limit_is_also_applied_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of(form.team_home_away_form)


def test_lookup_splits_hot_key_across_tasks(spark, skewed):
    totals_df = spark.range(1000).groupBy(F.expr("id % 1000 AS key")).count()
    partition_ids = (
        lookup(skewed, totals_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .task
    )
    assert (
        len(partition_ids) == ROW_COUNT
        and partition_ids.value_counts().max() < ROW_COUNT / 10
    )


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, warehouse_dir, skewed):
    table = Table("silver.skewed", "silver", "Rows for the test")
    BucketedTable.by(
        "key", Warehouse(spark, warehouse_dir), table, skewed.schema, 8
    ).overwrite(skewed)
    rows_per_file_df = (
        spark.read.parquet(str(Path(warehouse_dir, "silver/skewed")))
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < ROW_COUNT / 10
