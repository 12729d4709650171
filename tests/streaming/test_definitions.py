"""Compare each streaming job's output with its reference SQL, in a single batch and across batches with a crash."""

import pytest

from tests.support.comparison import assert_matches_sql, job_name
from tests.support.feeds import delete_last_commits
from touchline.streaming import (
    deliveries,
    enrichment,
    feed_files,
    lateness,
    live_pitch,
    live_tables,
    match_figures,
    quality,
    sql,
)
from touchline.streaming.runner import StreamOptions

STREAMS = [
    (feed_files.stream_bronze_ingest, sql.CAPTURED_LINES),
    (feed_files.stream_pitch_events, sql.PITCH_EVENTS),
    (feed_files.stream_schema_drift, sql.FEED_FIELDS),
    (deliveries.stream_dedup_events, sql.FIRST_DELIVERIES),
    (deliveries.stream_upsert_events, sql.CURRENT_EVENTS),
    (quality.stream_quarantine_events, sql.DELIVERY_VALIDATION_RESULTS),
    (quality.stream_health_metrics, sql.HOURLY_HEALTH),
    (enrichment.stream_enriched_events, sql.DELIVERIES_WITH_CAREERS),
    (enrichment.stream_context_enrichment, sql.DELIVERIES_WITH_CONTEXT),
    (match_figures.stream_live_match_state, sql.MATCH_STATE),
    (match_figures.stream_live_scoreboard, sql.SCOREBOARD),
    (match_figures.stream_shot_momentum, sql.SHOT_MOMENTUM),
    (lateness.stream_watermarked_windows, sql.ON_TIME_MINUTE_COUNTS),
    (live_tables.stream_live_match_tables, sql.QUICK_WIN_PROBABILITY),
    (live_tables.stream_live_tables_from_files, sql.QUICK_WIN_PROBABILITY_FROM_FILES),
    (live_pitch.stream_shot_map_xg_line, sql.XG_TIMELINE),
    (live_pitch.stream_pass_network_snapshots, sql.NETWORK_SNAPSHOTS),
]

# Read one file per micro-batch and spread matches across many small cohorts.
SMALL_BATCH_OPTIONS = StreamOptions(
    files_per_batch=1, partitions=2, cohort_hours=1, cohort_buckets=2
)


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
@pytest.mark.parametrize(("job", "statement"), STREAMS, ids=job_name)
def test_single_batch_output_matches_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(("job", "statement"), STREAMS, ids=job_name)
def test_multi_batch_output_matches_sql_after_crash_recovery(
    spark, odd_dir, feed, warehouse_dir, job, statement
):
    feed.deliver_part(0, 3)
    feed.deliver_part(1, 3)
    job(spark, feed.data_dir, warehouse_dir, SMALL_BATCH_OPTIONS)
    delete_last_commits(warehouse_dir)
    feed.deliver_part(2, 3)
    assert assert_matches_sql(
        job(spark, feed.data_dir, warehouse_dir, SMALL_BATCH_OPTIONS),
        odd_dir,
        statement,
    )
