"""Tests for streaming behaviour across micro-batches: corrections, state eviction, auxiliary tables and polling."""

import json
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparison import assert_matches_sql
from tests.support.rows import (
    add_file,
    make_feed_event,
    event,
    make_raw_file,
    make_unreadable,
    shot,
)
from touchline.sources.warehouse import Warehouse
from touchline.streaming import lateness, live_tables, quality, sql
from touchline.streaming.deliveries import EventUpserter
from touchline.streaming.feed_files import FEED_LINES, stream_bronze_ingest
from touchline.streaming.match_figures import SCOREBOARD, stream_live_scoreboard
from touchline.streaming.runner import StreamOptions

SINGLE_FILE_OPTIONS = StreamOptions(files_per_batch=1, partitions=2)


def test_scoreboard_removes_retracted_or_reassigned_goal(spark, feed, warehouse_dir):
    def deliver_and_run(*deliveries):
        feed.deliver(*deliveries)
        scoreboard_df = stream_live_scoreboard(
            spark, feed.data_dir, warehouse_dir, StreamOptions(partitions=4)
        )
        return scoreboard_df.select(
            "match_id", "shots", "goals", "latest_minute"
        ).collect()

    goal = make_feed_event(shot(outcome="Goal", event_id="a", match_minute=80))
    assert deliver_and_run(goal, goal) == [(1, 1, 1, 80)]
    assert deliver_and_run(
        make_feed_event(shot(event_id="a", match_minute=8), arrived=5)
    ) == [(1, 1, 0, 8)]
    assert deliver_and_run(
        make_feed_event(shot(event_id="a", match_id=2, match_minute=8), arrived=90_000),
        goal,
    ) == [(2, 1, 0, 8)]


def test_scoreboard_removes_match_with_no_events_after_crash_recovery(
    spark, feed, warehouse_dir, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    feed.deliver(make_feed_event(shot(event_id="a")))
    stream_live_scoreboard(spark, feed.data_dir, warehouse_dir)
    feed.deliver(make_feed_event(shot(event_id="a", match_id=2), arrived=90_000))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(EventUpserter, "_recompute", simulate_crash)
        stream_live_scoreboard(spark, feed.data_dir, warehouse_dir)
    assert [
        row.match_id
        for row in stream_live_scoreboard(spark, feed.data_dir, warehouse_dir).collect()
    ] == [2]


def test_minute_counts_evict_expired_state_and_log_dropped_rows(
    spark, feed, warehouse_dir, caplog
):
    feed.deliver(
        make_feed_event(shot(), 0), make_feed_event(event(), happened=500, arrived=1)
    )
    feed.deliver(
        make_feed_event(event(), happened=0, arrived=10),
        make_feed_event(event(), happened=0, arrived=10.01),
    )
    feed.deliver(make_feed_event(event(), 60))
    with caplog.at_level(logging.INFO, "touchline"):
        counts_df = lateness.stream_watermarked_windows(
            spark, feed.data_dir, warehouse_dir, SINGLE_FILE_OPTIONS
        )

    assert counts_df.orderBy("window_start").select(
        "total_events", "shots"
    ).collect() == [(2, 1), (1, 0), (1, 0)]
    assert "'dropped_rows': 1" in caplog.text
    checkpoint = Warehouse(spark, warehouse_dir).checkpoint(lateness.MINUTE_COUNTS)
    assert spark.read.format("statestore").load(checkpoint.path).count() == 2


def test_reconciling_streamed_counts_is_idempotent(spark, odd_dir, warehouse_dir):
    lateness.stream_watermarked_windows(
        spark, odd_dir, warehouse_dir, SINGLE_FILE_OPTIONS
    )
    for _ in range(2):
        reconciled_df = lateness.reconcile_recent_match_state(
            spark, odd_dir, warehouse_dir
        )
        assert_matches_sql(reconciled_df, odd_dir, sql.RECONCILED_MINUTE_COUNTS)


def test_rule_counts_are_recorded_per_batch(spark, feed, warehouse_dir):
    feed.deliver(make_feed_event(shot(1)), make_feed_event(shot(1.01, player_id=None)))
    feed.deliver(make_feed_event(shot(raw_json=None)))
    quality.stream_quarantine_events(
        spark, feed.data_dir, warehouse_dir, SINGLE_FILE_OPTIONS
    )
    failed_df = (
        spark.table(quality.RULE_COUNTS.name)
        .filter("failed > 0")
        .select("batch_id", "rule", "passed", "failed")
    )
    assert sorted(failed_df.collect()) == [
        (0, "invalid_xg", 1, 1),
        (0, "missing_player", 1, 1),
        (1, "malformed_json", 0, 1),
    ]


def test_bronze_ingest_reads_json_files_once_and_accepts_new_fields(
    spark, tmp_path, warehouse_dir
):
    live_dir = tmp_path / "landing" / "live"
    live_dir.mkdir(parents=True)
    for file_number, fields in enumerate(
        [{"event_id": "a"}, {"event_id": 7, "referee_view": True}]
    ):
        (live_dir / f"batch_{file_number}.json").write_text(f"{json.dumps(fields)}\n\n")
        lines_df = stream_bronze_ingest(
            spark, str(live_dir.parent), warehouse_dir, SINGLE_FILE_OPTIONS
        )

    assert sorted(
        lines_df.select("file_path", "event_id", "is_malformed").collect()
    ) == [
        ("live/batch_0.json", "a", False),
        ("live/batch_1.json", None, False),
    ]
    assert (
        spark.table(FEED_LINES.name)
        .filter("fields.referee_view = 'true' AND ingested_at IS NOT NULL")
        .count()
        == 1
    )


def test_later_line_supersedes_earlier_line_and_invalid_lines_are_quarantined(
    spark, make_data
):
    events = [
        shot(outcome="Goal", event_id="a"),
        shot(event_id="a"),
        shot(event_id="b", match_id="n/a"),
    ]
    # The plain-text line is synthetic test data.
    body = "\n".join(
        [*(json.dumps(row, default=str) for row in events), "feed restarted"]
    )
    live_tables.stream_live_tables_from_files(
        spark, make_data(feed_files=[make_raw_file("live/batch_1.json", body)])
    )

    assert spark.table(live_tables.LIVE_MATCH_STATE.name).select(
        "shots", "goals"
    ).collect() == [(1, 0)]
    quarantine_df = spark.table(live_tables.QUARANTINE.name).select(
        "reason", "event_id", "unread_line"
    )
    assert sorted(quarantine_df.collect()) == [
        ("malformed_json", None, "feed restarted"),
        ("missing_id", "b", None),
    ]


def test_higher_file_number_breaks_arrival_time_ties(spark, make_data):
    events = (event(), shot(outcome="Goal", event_id="a"), shot(event_id="a"))
    lines = [json.dumps(row, default=str) for row in events]
    files = [
        make_raw_file("live/batch_9.json", "\n".join(lines[:2])),
        make_raw_file("live/batch_10.json", lines[2]),
    ]
    live_tables.stream_live_tables_from_files(spark, make_data(feed_files=files))
    assert spark.table(live_tables.LIVE_MATCH_STATE.name).select(
        "shots", "goals"
    ).collect() == [(1, 0)]


def list_bucket_files(warehouse_dir: str) -> set[Path]:
    return set(Path(warehouse_dir, "live").glob("*/bucket=*/*.parquet"))


def test_lines_without_ids_do_not_rewrite_buckets(spark, tmp_path, warehouse_dir):
    def deliver_and_run(file_number, row):
        add_file(
            tmp_path,
            "feed_files",
            [
                make_raw_file(
                    f"live/batch_{file_number}.json", json.dumps(row, default=str)
                )
            ],
        )
        live_tables.stream_live_tables_from_files(spark, str(tmp_path), warehouse_dir)
        return list_bucket_files(warehouse_dir)

    add_file(tmp_path, "match_events", [])
    assert (
        deliver_and_run(1, shot()) == deliver_and_run(2, shot(event_id=None)) != set()
    )


def test_batch_does_not_read_or_write_historical_buckets(spark, feed, warehouse_dir):
    history = [
        make_feed_event(shot(match_id=100 + i), -1440 * (1 + i % 5)) for i in range(100)
    ]
    feed.deliver(*history, make_feed_event(shot()))
    stream_live_scoreboard(spark, feed.data_dir, warehouse_dir)
    latest_bucket = max(file.parent.name for file in list_bucket_files(warehouse_dir))
    old_files = {
        file
        for file in list_bucket_files(warehouse_dir)
        if file.parent.name != latest_bucket
    }
    for file in old_files:
        make_unreadable(file)

    feed.deliver(make_feed_event(shot(), 5), make_feed_event(shot(match_id=2), 5))
    stream_live_scoreboard(spark, feed.data_dir, warehouse_dir)
    assert (
        len(old_files) == 2 * 5
        and len(list_bucket_files(warehouse_dir) - old_files) == 2
    )
    assert sorted(
        spark.table(SCOREBOARD.name)
        .filter(latest_bucket)
        .select("match_id", "shots")
        .collect()
    ) == [(1, 2), (2, 1)]


def test_health_metrics_do_not_rewrite_earlier_months(spark, feed, warehouse_dir):
    files_per_run = []
    for days in (0, 40):
        feed.deliver(make_feed_event(shot(), 1440 * days))
        hourly_df = quality.stream_health_metrics(spark, feed.data_dir, warehouse_dir)
        files_per_run.append(list_bucket_files(warehouse_dir))
    assert files_per_run[0] < files_per_run[1] and hourly_df.count() == 2


def test_stream_defaults_to_rocksdb_state_store(spark, feed, warehouse_dir):
    default_session = spark.newSession()
    assert (
        default_session.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )
    feed.deliver(make_feed_event(shot()))
    stream_live_scoreboard(default_session, feed.data_dir, warehouse_dir)
    assert (
        "RocksDBStateStoreProvider"
        in next(Path(warehouse_dir).glob("_state/*/checkpoint/offsets/0")).read_text()
    )


def test_batch_limit_defaults_to_ten_files_when_polling():
    assert StreamOptions().batch_limit is None
    assert StreamOptions(interval="5 seconds").batch_limit == 10
    assert StreamOptions(interval="5 seconds", files_per_batch=3).batch_limit == 3


def test_polling_job_propagates_new_files_to_all_tables(spark, feed, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    options = StreamOptions(interval="200 milliseconds", partitions=2)

    def await_batch(batch_id):
        sink_tables = (live_tables.SILVER, live_tables.QUARANTINE)
        commits = [
            Path(warehouse.checkpoint(table).path, "commits", str(batch_id))
            for table in sink_tables
        ]
        deadline = time.monotonic() + 120
        while (
            not all(map(Path.exists, commits))
            and not job.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            live_tables.stream_live_match_tables,
            spark,
            feed.data_dir,
            warehouse_dir,
            options,
        )
        try:
            feed.deliver(
                make_feed_event(shot(event_id="a")),
                make_feed_event(shot(xg=7, event_id="b")),
            )
            await_batch(0)
            feed.deliver(make_feed_event(shot(outcome="Goal", event_id="a"), arrived=1))
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert job.result().select("shots", "win_probability").collect() == [(1, 0.004)]

    assert spark.table(live_tables.BRONZE.name).count() == 3
    assert spark.table(live_tables.QUARANTINE.name).select(
        "event_id", "reason"
    ).collect() == [("b", "invalid_xg")]
    assert spark.table(live_tables.SILVER.name).selectExpr(
        "event_id", "total_shots > 0"
    ).collect() == [("a", True)]
    assert (
        spark.table(live_tables.PITCH_EVENTS.name)
        .filter("contains(raw_json, 'Goal')")
        .count()
        == 1
    )
    assert (
        spark.table(live_tables.LIVE_MATCH_STATE.name)
        .filter("goals = 1 AND computed_at IS NOT NULL")
        .count()
        == 1
    )
    assert (
        warehouse.describe(live_tables.WIN_PROBABILITY)["Table Properties"]
        == "[quality=gold]"
    )
